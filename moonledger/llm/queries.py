"""Queries over a corpus folder with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moonledger.functions.expressions import is_in
from moonledger.llm.decontamination import find_contamination
from moonledger.llm.html_extraction import (
    fit_content_model,
    label_by_markup,
    with_main_text,
)
from moonledger.llm.language import fit_language_model, with_languages
from moonledger.llm.near_duplicates import jaccard_components
from moonledger.llm.packing import pack_documents
from moonledger.llm.quality import fit_quality_classifier, with_quality_score
from moonledger.llm.secret_scan import PATTERN_KINDS, with_secrets
from moonledger.llm.tokens import with_token_counts
from moonledger.llm.toxicity import fit_toxicity, with_toxicity
from moonledger.llm.vector_search import quantize, top_inner_products
from moonledger.sources.tables import DataFolder

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(DataFolder(spark, folder).location(name))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    pattern_findings_expr = (
        f"filter(secrets, found -> {is_in('found.kind', PATTERN_KINDS)})"
    )
    return with_secrets(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_findings_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on labels derived from page markup."""
    pages_df = read_table(spark, sf_dir, "pages")
    extracted_df = with_main_text(
        pages_df, fit_content_model(label_by_markup(pages_df))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the languages of each document, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions_df = with_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(mixture) AS n_languages"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, find the ten others with the highest inner product."""
    vectors_df = quantize(read_table(spark, sf_dir, "embeddings"))
    return top_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the expected toxicity severity of each document and flag the toxic ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored_df = with_quality_score(docs, model).withColumn("held_out", is_held_out)
    return scored_df.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.3d) AS predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and list each piece with a checksum of its token ids."""
    pieces_df = pack_documents(read_table(spark, sf_dir, "documents"), END_OF_DOCUMENT)
    checksum_expr = "crc32(ids) AS ids_crc32"
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), threshold=0.85, shingle_words=4
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over 512 tokens."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "n_bytes", F.expr("bigint(nvl(octet_length(text), 0))")
    )
    return with_token_counts(docs).selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 512 AS over_limit"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
