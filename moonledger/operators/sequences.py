"""Skew-tolerant window operations over sequences of any length.

A window partitioned by a key sorts all of that key's rows in one task. Here each key is split into chunks of
:func:`get_chunk_size` consecutive values of its leading order column. Windows run per chunk, and state carried
between chunks is derived from one summary row per chunk. The results match those of an unchunked window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moonledger.operators.rows import union_by_name
from moonledger.sources.storage import truncate_lineage

DEFAULT_CHUNK_SIZE = 4096
CHUNK_SIZE_CONF_KEY = "spark.moonledger.sequence_span"


def get_chunk_size(spark: SparkSession) -> int:
    """Return the chunk size configured for the Spark session."""
    return int(spark.conf.get(CHUNK_SIZE_CONF_KEY, str(DEFAULT_CHUNK_SIZE)))


@dataclass(frozen=True)
class Ordering:
    """A partitioning and sort order that defines one sequence of rows per value of ``keys``.

    Attributes:
        keys: Columns that identify a sequence; nulls compare as equal.
        order: Sort columns. The first must be a non-null integer index.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def number_rows(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add consecutive row numbers within each sequence, starting at 1."""
        df = self._chunked(df)
        # Each chunk gets a carry row with the row count of all earlier chunks. Its null order columns sort it first.
        chunk_counts = df.groupBy(*self._chunk_keys).count()
        carry_rows = chunk_counts.select(
            *self._chunk_keys,
            F.sum("count").over(self._earlier_chunks()).alias("_carry"),
        )
        return _apply_window_with_carry(
            df,
            carry_rows,
            output_column,
            F.expr("sum(coalesce(_carry, 1))").over(
                _cumulative_window(self._within_chunk())
            ),
        )

    def with_next(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the order columns of the next row as a struct, null on the last row of a sequence."""
        position = F.struct(*self.order)
        next_position = F.lead(position).over(self._within_chunk())
        df = self._chunked(df)
        # Append a sentinel row to each chunk with the first position of the next chunk.
        chunk_starts = df.groupBy(*self._chunk_keys).agg(
            F.min(position).alias("opening")
        )
        sentinel_rows = chunk_starts.select(
            *self._chunk_keys,
            F.lead("opening").over(self._across_chunks()).alias("_carry"),
        )
        return _apply_window_with_carry(
            df, sentinel_rows.select("*", "_carry.*"), output_column, next_position
        )

    def count_wraps(
        self, df: DataFrame, slot_column: str, output_column: str
    ) -> DataFrame:
        """Add an inclusive running count of rows where ``slot_column`` did not increase. A null slot never wraps."""
        window = self._within_chunk()
        counted = self._chunked(df).withColumn(
            "_wraps", F.col(slot_column) <= F.lag(slot_column).over(window)
        )
        window_columns = {
            output_column: F.count_if("_wraps").over(_cumulative_window(window)),
            "_opening": F.first(slot_column).over(_cumulative_window(window)),
            "_closes": F.lead(self.order[0]).over(window).isNull(),
        }
        counted = truncate_lineage(counted.withColumns(window_columns).drop("_wraps"))
        # Use the last row of each chunk as its summary.
        wraps_at_boundary = F.col("_opening") <= F.lag(slot_column).over(
            self._across_chunks()
        )
        chunks = counted.filter("_closes").withColumn("_seam", wraps_at_boundary)
        running_total = F.expr(f"sum({output_column} + IF(_seam, 1, 0))").over(
            _cumulative_window(self._across_chunks())
        )
        carry_rows = chunks.select(
            *self._chunk_keys, (running_total - F.col(output_column)).alias("_carry")
        ).filter("_carry > 0")

        # Chunk 0 needs no carry, so short sequences avoid another shuffle.
        rows = counted.drop("_opening", "_closes")
        carry = F.max("_carry").over(Window.partitionBy(*self._chunk_keys))
        later_chunks = _apply_window_with_carry(
            rows.filter(f"{self._chunk} > 0"),
            carry_rows,
            output_column,
            F.col(output_column) + F.coalesce(carry, F.lit(0)),
        )
        return rows.filter(f"{self._chunk} = 0").unionByName(later_chunks)

    def look_back(
        self,
        probes: DataFrame,
        records: DataFrame,
        latest: Sequence[str] = (),
        totals: Sequence[str] = (),
    ) -> DataFrame:
        """As-of join: enrich each probe with aggregates of the records strictly before it in its sequence.

        Probes and records are unioned and sorted instead of joined pairwise, so the work is linear in both.

        Args:
            probes: Rows to enrich; all their columns are kept.
            records: Rows with the key and order columns and the columns named below.
            latest: Struct columns that start with the record's position. A probe gets the last non-null value.
            totals: Numeric columns to sum. Both ``latest`` and ``totals`` are null without an earlier record.
        """
        agg_funcs = {**dict.fromkeys(latest, F.max), **dict.fromkeys(totals, F.sum)}
        records = self._chunked(records.select(*self.keys, *self.order, *agg_funcs))
        rows = truncate_lineage(
            union_by_name(
                [self._chunked(probes).withColumn("_probe", F.lit(True)), records]
            )
        )

        # Each chunk gets a carry row that aggregates all earlier chunks. Its null position sorts it first.
        chunks = rows.filter(f"_probe IS NULL OR {self._chunk} > 0").groupBy(
            *self._chunk_keys
        )
        chunks = chunks.agg(
            F.max("_probe").alias("entered"),
            *[func(c).alias(c) for c, func in agg_funcs.items()],
        )
        carry_rows = chunks.withColumns(
            {c: func(c).over(self._earlier_chunks()) for c, func in agg_funcs.items()}
        )
        combined = union_by_name([rows, carry_rows.filter("entered").drop("entered")])
        window = Window.partitionBy(*self._chunk_keys).orderBy(
            *self.order, F.asc_nulls_last("_probe")
        )
        aggregated = combined.withColumns(
            {
                c: func(c).over(_cumulative_window(window))
                for c, func in agg_funcs.items()
            }
        )
        return aggregated.filter("_probe").drop("_probe")

    @property
    def _chunk(self) -> str:
        return f"_{self.order[0]}_chunk"

    @property
    def _chunk_keys(self) -> list[str]:
        return [*self.keys, self._chunk]

    def _chunked(self, df: DataFrame) -> DataFrame:
        """Add the chunk column. It is kept in the output so downstream operators can reuse the partitioning."""
        if self._chunk in df.columns:
            return df
        chunk_size = get_chunk_size(df.sparkSession)
        return df.selectExpr(
            "*", f"greatest({self.order[0]} DIV {chunk_size:d}, 0) AS {self._chunk}"
        )

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self._chunk_keys).orderBy(*self.order)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._chunk)

    def _earlier_chunks(self) -> WindowSpec:
        return self._across_chunks().rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _apply_window_with_carry(
    df: DataFrame, carry_rows: DataFrame, output_column: str, window_expr: Column
) -> DataFrame:
    """Union in the rows with a non-null ``_carry``, compute the window column, then drop those rows."""
    combined = union_by_name([df, carry_rows.filter("_carry IS NOT NULL")])
    return (
        combined.withColumn(output_column, window_expr)
        .filter("_carry IS NULL")
        .drop("_carry")
    )
