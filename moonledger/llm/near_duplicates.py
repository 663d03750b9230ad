"""Link documents whose word shingles have a high Jaccard similarity, and keep one of each connected group.

The join itself is in :mod:`moonledger.llm.token_groups`. Two exact steps spare it most of a corpus: equal sets enter
once, and a set is left out if more of its shingles occur nowhere else than a partner may lack. Texts are never
shuffled. Shingles and sets are told apart by 64-bit hashes; short of a collision, no link is lost or made up.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.llm.segments import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from moonledger.llm.texts import (
    batch_by_bytes,
    select_keyed_texts,
    row_key,
    sanitize_text,
    with_text_fields,
)
from moonledger.llm.thresholds import exact_threshold, required_overlap
from moonledger.llm.token_groups import similar_set_components
from moonledger.llm.words import mix64, shingle_sets
from moonledger.operators.membership import (
    bloom_might_contain,
    bloom_semi_join,
    bloom_anti_join,
)
from moonledger.operators.rows import aggregate, join_salted, with_group_totals
from moonledger.sources.storage import Stage, materialize_state, staging

GROUP_TOKENS = 1 << 18

_SHARED_SET_ID = 0
_MIN_BUCKETS = 64
_SHINGLES_PER_BUCKET = 1 << 20


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are separated by ASCII white space, with A-Z lower-cased. A text's set is its distinct shingles, or its whole
    sequence of words if that is shorter than one. Two rows link when their similarity is at least ``threshold``.

    A text that is null or has no word links with nothing. Repeated rows link like any other copies. A null id never
    names a component, unless the component has no other. An empty table gives no rows, and other columns are ignored.
    """
    rows = select_keyed_texts(docs, id_column, text_column)
    return _assign_components(
        rows, exact_threshold(threshold), shingle_words, group_tokens
    ).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Exactly one row, unchanged, of each component of :func:`jaccard_components`: the one with the smallest id.

    Ties go to the smaller hash of the text, and a repeated row stays once. Rows without words all stay.
    """
    key = row_key(id_column, text_column)
    rows = _assign_components(
        select_keyed_texts(docs, id_column, text_column),
        exact_threshold(threshold),
        shingle_words,
        group_tokens,
    )
    keepers = (
        rows.filter("n_shingles > 0 AND row_key = keeper").groupBy("row_key").count()
    )
    repeated = materialize_state(keepers.filter("count > 1").select("row_key"))
    kept = bloom_anti_join(
        docs, key, rows.filter("row_key != keeper").select("row_key").union(repeated)
    )
    return kept.union(
        bloom_semi_join(docs, key, repeated).dropDuplicates([id_column, text_column])
    )


def _assign_components(
    rows: DataFrame, threshold: Fraction, width: int, group_tokens: int
) -> DataFrame:
    """Each row with its component's smallest id, and the row key of the ``keeper`` that has it."""
    with staging(rows.sparkSession, "near-duplicates") as stage:
        profiles = stage(
            _with_shingle_sets(rows, width, with_tokens=False).drop("text")
        )
        hopeful = stage(_find_candidate_sets(rows, profiles, threshold, width))
        wanted = rows.filter(
            bloom_might_contain(F.col("row_key"), hopeful.select("row_key"))
        )
        # For a key that may be null, the join would add a filter that shingles every text a second time.
        sets = _with_shingle_sets(wanted, width, with_tokens=True).selectExpr(
            "nvl(set_id, 0) AS set_id", "size", "tokens"
        )
        sets = sets.dropDuplicates(["set_id"]).join(hopeful, "set_id", "left_semi")
        roots = similar_set_components(stage(sets), threshold, group_tokens, stage)
        return materialize_state(
            _join_component_labels(profiles, roots.toDF("set_id", "root"), stage)
        )


def _with_shingle_sets(rows: DataFrame, width: int, with_tokens: bool) -> DataFrame:
    def describe(texts: pa.StringArray) -> tuple:
        shingles, bounds = shingle_sets(texts, width)
        summary = (_compute_set_ids(shingles, bounds), np.diff(bounds))
        return (
            (*summary, pa.ListArray.from_arrays(bounds, shingles))
            if with_tokens
            else summary
        )

    fields = {"set_id": "long", "size": "long"} | (
        {"tokens": "array<long>"} if with_tokens else {}
    )
    return with_text_fields(rows, describe, "text", fields)


def _compute_set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix64(segment_sums(shingles.view(np.uint64), bounds)).view(np.int64)


def _find_candidate_sets(
    rows: DataFrame, profiles: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """The distinct sets that may have a partner, each with the key of one row that has it.

    Any private shingles prove the same, so it is enough to look for them in one part of the hash range, twice as wide
    as the share that a partner may lack. They travel in lists, by ranges of hashes of a bounded size.
    """
    share = min(2 * (1 - threshold), 1)
    shingles = profiles.select(F.sum("size")).first()[0] or 0
    buckets = max(_MIN_BUCKETS, int(shingles * share) // _SHINGLES_PER_BUCKET)
    bucket_width = max(int(share * (2**64 - 1)) // buckets, 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _bucket_shingles(batch["text"], width, buckets, bucket_width)

    texts = rows.select(sanitize_text("text").alias("text"))
    dealt = texts.mapInArrow(
        deal, "bucket long, shingles array<int>, holders array<long>"
    )
    private = dealt.groupBy("bucket").applyInArrow(
        _count_exclusive_shingles, "set_id long, private long"
    )
    distinct = aggregate(
        profiles.filter("size > 0"),
        ["set_id"],
        size="max(size)",
        row_key="min(row_key)",
    )
    counted = distinct.join(
        aggregate(private, ["set_id"], private="sum(private)"), "set_id", "left"
    )
    return counted.filter(
        f"size - coalesce(private, 0) >= {required_overlap('size', threshold)}"
    )


def _bucket_shingles(
    texts: pa.Array, width: int, buckets: int, bucket_width: int
) -> pa.RecordBatch:
    """A batch's distinct shingles by bucket, each with the one set that holds it or the mark that several do.

    Only 32 bits of each are sent. A clash makes two shingles look shared, which lets a set through but never stops one.
    """
    parts = []
    for batch in batch_by_bytes(texts):
        shingles, bounds = shingle_sets(batch, width)
        watched = shingles.view(np.uint64) < buckets * bucket_width
        parts.append(
            (
                shingles[watched].view(np.uint64),
                _compute_set_ids(shingles, bounds)[
                    offsets_to_segment_ids(bounds)[watched]
                ],
            )
        )
    shingles, holders = _resolve_shingle_owners(*map(np.concatenate, zip(*parts)))
    bucket = (shingles // bucket_width).view(np.int64)
    bounds = run_offsets(bucket)
    lists = [
        pa.ListArray.from_arrays(bounds, values)
        for values in (shingles.astype(np.int32), holders)
    ]
    return pa.record_batch(
        [bucket[bounds[:-1]], *lists], ["bucket", "shingles", "holders"]
    )


def _count_exclusive_shingles(bucket: pa.Table) -> pa.Table:
    shingles, holders = (
        flatten_lists(bucket[name].combine_chunks())[0].to_numpy()
        for name in ("shingles", "holders")
    )
    holders = _resolve_shingle_owners(shingles, holders)[1]
    holders = np.sort(holders[holders != _SHARED_SET_ID])
    runs = run_offsets(holders)
    return pa.table({"set_id": holders[runs[:-1]], "private": np.diff(runs)})


def _resolve_shingle_owners(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles in ascending order, each with its holder, or ``_SHARED`` where holders differ."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    holders = holders[order]
    runs = run_offsets(shingles)
    changes = lengths_to_offsets(holders[1:] != holders[:-1])
    return shingles[runs[:-1]], np.where(
        changes[runs[:-1]] == changes[runs[1:] - 1], holders[runs[:-1]], _SHARED_SET_ID
    )


def _join_component_labels(
    profiles: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    placed = join_salted(profiles, roots, ["set_id"], "row_key", "left")
    placed = stage(
        placed.selectExpr(
            "doc_id",
            "row_key",
            "size",
            "IF(size = 0, row_key, nvl(root, set_id)) AS class",
        )
    )
    rows = with_group_totals(
        placed, "class", "row_key", first="min(struct(doc_id IS NULL, doc_id, row_key))"
    )
    return rows.selectExpr(
        "doc_id",
        "row_key",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "first.row_key AS keeper",
    )
