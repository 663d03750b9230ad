"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.functions.expressions import alias_expressions, record

_SALT_BUCKETS = 1024


def select_deduplicated(
    df: DataFrame, key_columns: Sequence[str], *expressions: str
) -> DataFrame:
    """Select the key columns and expressions, then drop duplicate rows.

    Projecting first keeps unused text out of the shuffle, and heavily duplicated rows are combined map-side.
    """
    return df.selectExpr(*key_columns, *expressions).distinct()


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(measures)))


def with_group_totals(
    df: DataFrame, key: str, row_id: str, /, **measures: str
) -> DataFrame:
    """Add group aggregates to every row, as a skew-tolerant alternative to a window partitioned by a non-null ``key``.

    Rows are salted by ``row_id``. Each group's totals are replicated only to the salts it uses, then joined back.
    """
    salted = df.selectExpr("*", f"pmod(hash({row_id}), {_SALT_BUCKETS}) AS _salt")
    totals = aggregate(salted, [key], **measures, _salts="collect_set(_salt)")
    return salted.join(
        totals.selectExpr(key, *measures, "explode(_salts) AS _salt"), [key, "_salt"]
    ).drop("_salt")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table, using salting to handle skewed join keys.

    Rows are salted by ``salt_expr``, and each lookup row is replicated only to the salts that occur for its key.
    Finding those salts scans the keys of ``df`` a second time.
    """
    salted = df.selectExpr("*", f"pmod(hash({salt_expr}), {_SALT_BUCKETS}) AS _salt")
    salts_by_key = aggregate(salted, join_keys, _salts="collect_set(_salt)")
    salted_lookup = (
        lookup_df.join(salts_by_key, [*join_keys])
        .withColumn("_salt", F.explode("_salts"))
        .drop("_salts")
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns that are computed once per row even when a later step filters on them.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a document for every
    reference. Spark does not push down filters on the output of a generator.
    """
    return df.selectExpr("*", f"inline(array({record(columns)}))")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table to one partition per core for CPU-heavy work, if it would use under half the cores.

    Spark divides a few small files into one split per core, but a split with no row group reads nothing. With so
    few splits, the file count is needed to estimate the effective parallelism.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    effective_parallelism = (
        num_splits
        if num_splits >= 2 * num_cores
        else min(num_splits, len(df.inputFiles()))
    )
    return df.repartition(num_cores) if 2 * effective_parallelism < num_cores else df
