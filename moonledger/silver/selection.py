"""Select the canonical bronze bundle for each game.

Byte-identical files are deduplicated, keeping the one with the smallest path. Distinct sources for the same game
conflict, and all of them are excluded because there is no way to determine which is correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.operators.expectations import Expectation, enforce
from moonledger.operators.membership import bloom_anti_join
from moonledger.operators.rows import with_group_totals
from moonledger.sources.storage import truncate_lineage

_IS_SOURCE = "source_path = kept_path"

ONE_SOURCE = Expectation(
    "one_source_per_episode", "episode_sources = 1", applies=_IS_SOURCE
)


def classify_bundles(bundles: DataFrame, strict: bool = False) -> DataFrame:
    """Classify each bundle as ``kept``, ``copy`` or ``conflict``. Strict mode raises on a conflict.

    Only three narrow columns are read. Hot keys, such as a file uploaded a million times or a game with a million
    source files, do not have to be processed by a single task.
    """
    provenance_df = bundles.select("source_path", "episode_id", "source_sha256")
    with_copies_df = with_group_totals(
        provenance_df,
        "source_sha256",
        "source_path",
        kept_path="min(source_path)",
        copies="count(*)",
    )
    totals_df = with_group_totals(
        with_copies_df,
        "episode_id",
        "source_path",
        episode_sources=f"count_if({_IS_SOURCE})",
    )
    classified_df = totals_df.selectExpr(
        *provenance_df.columns,
        "kept_path",
        "copies",
        "episode_sources",
        f"IF({_IS_SOURCE}, IF(episode_sources > 1, 'conflict', 'kept'), 'copy') AS status",
    )
    if strict:
        enforce(classified_df, [ONE_SOURCE])
    return classified_df


def find_excluded_sources(bundles: DataFrame) -> DataFrame:
    """Return the classification rows for bundles excluded from silver (duplicates and conflicts)."""
    return classify_bundles(bundles).filter("status <> 'kept'")


def select_source_bundles(
    bundles: DataFrame, excluded_df: DataFrame | None = None
) -> DataFrame:
    """Return the bundles to load into silver.

    Pass the result of :func:`find_excluded_sources` as ``excluded_df`` if it is already materialized. Regardless of
    its size, only bundles that match its Bloom filter are shuffled for the exact anti join.
    """
    excluded_df = (
        truncate_lineage(find_excluded_sources(bundles))
        if excluded_df is None
        else excluded_df
    )
    return bloom_anti_join(
        bundles, F.col("source_path"), excluded_df.select("source_path")
    )
