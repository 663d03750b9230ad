"""Export silver tables as JSON Lines for non-Spark consumers, and verify the files against the source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moonledger.functions.expressions import identifier, literal, record
from moonledger.operators.membership import distinct_rows
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.schemas import SILVER_KEYS
from moonledger.session import run_concurrently
from moonledger.sources.storage import VersionedTable
from moonledger.sources.tables import Silver, read_silver

_JSONL_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "maxStringLen": "2147483647",
    "mode": "FAILFAST",
}
# Gzip files are not splittable, so cap the rows per file to keep reads parallel.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_EMPTY_VALUE = {
    "string": "''",
    "array<string>": "array()",
    "boolean": "false",
    "bigint": "0",
    "double": "0",
}


def export_silver(
    spark: SparkSession, silver_location: str, destination: str, gzip: bool = False
) -> dict[str, DataFrame]:
    """Write the distinct rows of the four tables in ``catalog.schema`` and return them, read back from the files.

    A dataset goes to a new numbered folder in ``<destination>/<table>``, which supersedes any earlier export there.
    With ``gzip`` the same lines are stored as ``*.json.gz``, in a fraction of the space.

    Raises:
        RuntimeError: If what is read back differs from the table.
    """

    def export_table(name: str, df: DataFrame) -> DataFrame:
        versioned_table = _versions(spark, destination, name, gzip)
        versioned_table.replace(distinct_rows(df, SILVER_KEYS[name]))
        exported = versioned_table.read(df.schema.toDDL())
        if _checksum(_row_hashes(exported)) != _checksum(_row_hashes(df).distinct()):
            raise RuntimeError(
                f"The export of {name} does not read back as the table's rows"
            )
        return exported

    tables = read_silver(spark, silver_location)._asdict()
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(export_table, *item) for item in tables.items()]
            ),
        )
    )


def latest_export_folders(spark: SparkSession, destination: str) -> dict[str, str]:
    """Return the latest export folder for each table that has been exported."""
    return {
        name: path
        for name in Silver._fields
        for path in _versions(spark, destination, name).current().values()
    }


def profile_columns(datasets: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and empty counts, text bytes and latest timestamp per column, scanning each dataset once."""
    profiles = (
        aggregate(
            df,
            [],
            profile=f"array({', '.join(record(_profile_exprs(name, *column)) for column in df.dtypes)})",
        )
        for name, df in datasets.items()
    )
    return union_by_name(profiles).selectExpr("inline(profile)")


def _versions(
    spark: SparkSession, destination: str, name: str, gzip: bool = False
) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{destination}/{name}",
        "json",
        {**_JSONL_OPTIONS, **(_GZIP_OPTIONS if gzip else {})},
    )


def _row_hashes(df: DataFrame) -> DataFrame:
    """Hash each row, including a null flag per column because ``xxhash64`` skips nulls."""
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(identifier, df.columns)
    )
    return df.selectExpr("episode_id", f"xxhash64({hash_inputs}) AS row_hash")


def _checksum(hashes: DataFrame) -> tuple:
    return tuple(hashes.selectExpr("count(*)", "bit_xor(row_hash)").first())


def _profile_exprs(dataset: str, column_name: str, dtype: str) -> dict[str, str]:
    column = identifier(column_name)
    text_expr = {"string": column, "array<string>": f"array_join({column}, '')"}.get(
        dtype
    )
    return {
        "dataset": literal(dataset),
        "column_name": literal(column_name),
        "row_count": "count(*)",
        "null_count": f"count_if({column} IS NULL)",
        "empty_count": (
            f"count_if({column} = {_EMPTY_VALUE[dtype]})"
            if dtype in _EMPTY_VALUE
            else "0L"
        ),
        "text_bytes": (
            f"coalesce(sum(octet_length({text_expr})), 0)" if text_expr else "0L"
        ),
        "latest_at": f"max({column})" if dtype == "timestamp" else "timestamp(NULL)",
    }
