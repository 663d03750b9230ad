"""Bounded, deterministic sampling of labelled rows. Used only for model fitting; operators always score all rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moonledger.llm.texts import named, sanitize_text
from moonledger.sources.storage import truncate_lineage

MAX_CLASSES = 256


class Labels(NamedTuple):
    """A sample's sorted class labels, each row's class index, and sample weights normalised to a mean of 1."""

    classes: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by a hash of their values, which is added as the ``draw`` column."""
    hashed_df = df.withColumn("draw", _hash_to_uniform(*map(named, df.columns)))
    return (
        hashed_df.filter(F.col("draw") * df.count() < 2 * max_rows)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def limit_sample_bytes(
    sample_df: DataFrame, row_bytes: Column, max_bytes: int
) -> DataFrame:
    """Materialise a sample and keep rows in ``draw`` order while their cumulative size is within ``max_bytes``."""
    sample_df = truncate_lineage(sample_df.filter(row_bytes <= max_bytes))
    sizes = collect_sample(sample_df, row_bytes.alias("bytes"))
    draws_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return sample_df.filter(F.col("draw") < float(draws_over_limit.min(initial=np.inf)))


def collect_sample(sample_df: DataFrame, *columns: Column | str) -> pa.Table:
    """Collect the given columns to the driver as an Arrow table, sorted by ``draw`` for a deterministic row order."""
    return sample_df.select("draw", *columns).toArrow().sort_by("draw")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    max_rows: int,
    max_bytes: int,
) -> tuple[DataFrame, Labels]:
    """Return a stratified sample of at most ``max_rows`` full texts and ``max_bytes`` bytes, with its integer labels.

    Labels follow the row order of :func:`collect_sample`. Classes get equal quotas so that rare ones are well
    represented, and the weights restore the original class distribution. Null ids and labels are ignored. Rows are
    deduplicated by id, keeping the highest label and the first text in sort order.
    """
    labels_df = labels.select(
        named(id_column).alias("doc_id"),
        named(label_column).cast("long").alias("label"),
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    class_counts = dict(labels_df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_column} has more than {MAX_CLASSES} different values")

    class_count_expr = F.coalesce(
        *(
            F.when(F.col("label") == label, count)
            for label, count in class_counts.items()
        ),
        F.lit(0),
    )
    sampled_labels_df = labels_df.withColumn(
        "draw", _hash_to_uniform(F.col("doc_id")) * class_count_expr
    ).filter(F.col("draw") < max_rows)
    texts_df = docs.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    sample_df = texts_df.join(
        F.broadcast(sampled_labels_df.orderBy("draw", "doc_id").limit(max_rows)),
        "doc_id",
    )
    sample_df = sample_df.groupBy("doc_id", "label", "draw").agg(
        F.min(sanitize_text("text")).alias("text")
    )
    sample_df = limit_sample_bytes(sample_df, F.octet_length("text"), max_bytes)

    classes, targets, sample_counts = np.unique(
        collect_sample(sample_df, "label")["label"],
        return_inverse=True,
        return_counts=True,
    )
    weights = (np.array([class_counts[label] for label in classes]) / sample_counts)[
        targets
    ]
    return sample_df, Labels(classes, targets, weights * len(weights) / weights.sum())


def _hash_to_uniform(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
