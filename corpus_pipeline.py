"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All but the last return the columns of ``documents``. See each operator's docstring for edge cases.
In short, null or empty text is never flagged as duplicate, contaminated or containing a secret, and is packed as a
single end-of-document token.

Run as a job with ``spark-submit corpus_pipeline.py CORPUS DESTINATION``. The same command resumes after a failure.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moonledger.llm.decontamination import drop_contaminated
from moonledger.llm.near_duplicates import drop_near_duplicates
from moonledger.llm.packing import pack_documents
from moonledger.llm.queries import END_OF_DOCUMENT, read_table
from moonledger.llm.secret_scan import redact_secrets
from moonledger.llm.toxicity import drop_toxic, fit_toxicity
from moonledger.session import build_session
from moonledger.sources.storage import (
    Folder,
    VersionedTable,
    materialize_state,
    staging,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents, updating ``n_chars`` where the text changes."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment with its token ids and their checksum."""
    return pack_documents(docs, END_OF_DOCUMENT).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging(spark, "corpus") as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return materialize_state(final_transform(spark, docs, sf_dir))


def prepare(spark: SparkSession, sf_dir: str, destination: str) -> dict[str, str]:
    """Like :func:`run`, but persist each stage's table under ``destination`` and return the paths by stage name.

    A stage is skipped if it already completed for the current version of its input, so a second call resumes an
    interrupted run. Changes to the corpus are not detected: use a separate destination for each corpus version.

    Raises:
        ValueError: If the destination was prepared from a different corpus directory.
    """
    output_dir = Folder(spark, destination)
    corpus_path = Folder(spark, sf_dir).path
    output_dir.note("corpus", corpus_path)
    if (recorded_path := output_dir.read_note("corpus")) != corpus_path:
        raise ValueError(
            f"{output_dir.path} was prepared from {recorded_path}; choose another destination"
        )
    docs = read_table(spark, sf_dir, "documents")
    version = "documents"
    locations = {}
    for name, transform in STAGES:
        stage_table = VersionedTable(spark, f"{output_dir.path}/{name}/from-{version}")
        locations[name] = stage_table.current().get(0) or stage_table.replace(
            transform(spark, docs, sf_dir)
        )
        docs = spark.read.parquet(locations[name])
        version = posixpath.basename(locations[name])
    return locations


def main() -> None:
    """Prepare a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("destination", help="the folder for the stages' tables")
    args, spark = parser.parse_args(), build_session()
    for name, location in prepare(spark, args.corpus, args.destination).items():
        print(name, spark.read.parquet(location).count(), location, sep="\t")


if __name__ == "__main__":
    main()
