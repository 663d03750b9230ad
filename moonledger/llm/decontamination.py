"""Detect benchmark items in training documents using size-partitioned MinHash containment search in pure Spark SQL.

The Jaccard similarity of a short item and a long document is tiny even if the document contains the whole item, so the
metric used is *containment*: the fraction of the item's shingles that appear in the document.

1. Partition items by size, in powers of two. A partition's upper size bound sets its bottom-k MinHash sketch length:
   the number of missing shingles allowed for an item of that size, plus two. This rules out false negatives.
2. Sketch each document by keeping its hashes up to the maximum sketch hash of any partition it is long enough to match.
3. Join the sketches. A pair is a candidate if its missing sketch hashes do not exceed the item's total allowed misses.
4. Verify candidates by comparing the exact text of all their shingles.

Documents are scanned twice and never shuffled. Only shingles that pass a Bloom filter of benchmark hashes are shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moonledger.llm.texts import select_keyed_texts, named, row_key, sanitize_text
from moonledger.llm.thresholds import exact_threshold, required_overlap
from moonledger.operators.membership import bloom_might_contain, bloom_anti_join
from moonledger.operators.rows import aggregate, join_salted
from moonledger.sources.storage import materialize_state, staging


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and item (``item_id``, ``text``) with containment of at least ``threshold``.

    Output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``, computed
    over distinct shingles. The full text is tokenised into lowercase runs of letters and digits, so matching ignores
    case, punctuation and layout.

    Documents and items that are null, empty or shorter than a shingle never match, and empty input returns no rows.
    The threshold is inclusive. Duplicate rows count once, rows with the same id but different text are evaluated
    separately, null ids are reported as null, and other columns are ignored.
    """
    matches = _find_matches(
        select_keyed_texts(docs, id_column, text_column),
        items,
        exact_threshold(threshold),
        shingle_words,
    )
    return matches.drop("row_key")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, unchanged. Each row is evaluated on its own text."""
    matches = _find_matches(
        select_keyed_texts(docs, id_column, text_column),
        items,
        exact_threshold(threshold),
        shingle_words,
    )
    return bloom_anti_join(
        docs, row_key(id_column, text_column), matches.select("row_key")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    with staging(docs.sparkSession, "decontamination") as stage:
        index = stage(_build_item_index(items, threshold, shingle_words))
        item_sketches = index.filter("sketched").select(
            "hash", "item_key", "sketch_hits"
        )
        in_sketch = (
            F.col("hash") <= _get_max_sketch_hash(index)
        ) & bloom_might_contain(F.col("hash"), item_sketches.select("hash"))
        doc_sketches = stage(
            _explode_shingles(docs, shingle_words)
            .filter(in_sketch)
            .select("row_key", "hash")
            .distinct()
        )

        hits = join_salted(doc_sketches, item_sketches, ["hash"], "row_key")
        hits = aggregate(hits, ["row_key", "item_key", "sketch_hits"], hits="count(*)")
        candidates = stage(
            hits.filter("hits >= sketch_hits").select("row_key", "item_key")
        )
        return materialize_state(
            _verify_candidates(docs, index, candidates, shingle_words)
        )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle. Codegen indexes the words in place and builds ``shingle`` only where it is needed."""
    words = F.regexp_extract_all(
        F.lower(sanitize_text("text")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    with_words = texts.withColumn("words", F.explode(F.array(words))).withColumn(
        "positions", F.size("words") - shingle_words + 1
    )
    with_positions = with_words.filter("positions > 0").withColumn(
        "position", F.expr("explode(sequence(0, positions - 1))")
    )
    window = [
        F.col("words")[F.col("position") + offset] for offset in range(shingle_words)
    ]
    return with_positions.withColumns(
        {"hash": F.xxhash64(*window), "shingle": F.concat_ws(" ", *window)}
    )


def _build_item_index(
    items: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return one row per item and distinct shingle, with the item's size partition and a sketch membership flag."""
    keyed_items = items.select(
        "item_id", row_key("item_id", "text").alias("item_key"), named("text")
    )
    shingle_sets = aggregate(
        _explode_shingles(keyed_items, shingle_words),
        ["item_id", "item_key"],
        shingles="sort_array(collect_set(struct(hash, shingle)))",
    )
    with_sizes = shingle_sets.selectExpr(
        "*",
        "size(shingles) AS item_shingles",
        f"{required_overlap('item_shingles', threshold)} AS required",
        "shiftleft(1L, length(bin(item_shingles - 1))) AS size_bound",
        f"least(item_shingles, size_bound - {required_overlap('size_bound', threshold)} + 2) AS sketch_length",
        "sketch_length - (item_shingles - required) AS sketch_hits",
    )
    ranked = with_sizes.select("*", F.posexplode("shingles").alias("rank", "entry"))
    output_columns = (
        "item_id",
        "item_key",
        "item_shingles",
        "required",
        "size_bound",
        "sketch_hits",
        "entry.*",
    )
    return ranked.selectExpr(*output_columns, "rank < sketch_length AS sketched")


def _get_max_sketch_hash(index: DataFrame) -> Column:
    """Return the maximum sketch hash over the size partitions (at most 31) that a document is long enough to match."""
    partitions = aggregate(
        index.filter("sketched"),
        ["size_bound"],
        ceiling="max(hash)",
        shortest="min(required)",
    )
    max_hashes = [
        F.when(F.col("positions") >= row.shortest, row.ceiling)
        for row in partitions.collect()
    ]
    return F.greatest(*max_hashes, F.lit(None), F.lit(None)).cast("long")


def _verify_candidates(
    docs: DataFrame, index: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    candidate_docs = docs.filter(
        bloom_might_contain(F.col("row_key"), candidates.select("row_key"))
    )
    doc_shingles = _explode_shingles(candidate_docs, shingle_words).filter(
        bloom_might_contain(F.col("hash"), index.select("hash"))
    )
    candidate_shingles = join_salted(candidates, index, ["item_key"], "row_key")
    matched_shingles = candidate_shingles.join(
        doc_shingles.select("doc_id", "row_key", "shingle").distinct(),
        ["row_key", "shingle"],
    )
    group_columns = [
        "row_key",
        "doc_id",
        "item_key",
        "item_id",
        "item_shingles",
        "required",
    ]
    matches = aggregate(
        matched_shingles, group_columns, shared_shingles="int(count(*))"
    ).filter("shared_shingles >= required")
    return matches.drop("item_key", "required").selectExpr(
        "*", "shared_shingles / item_shingles AS containment"
    )
