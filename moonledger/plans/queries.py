"""Predefined runs of the publishing jobs, each writing to a new lakehouse in the checkpoint directory.

Each function takes a session and a folder of exported tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.plans.export import profile_columns, export_silver
from moonledger.plans.gold_refresh import refresh_gold
from moonledger.plans.silver_refresh import SILVER_TABLES
from moonledger.plans.update import table_inventory, run_update
from moonledger.settings import Settings
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.landing import restore_files
from moonledger.sources.tables import DataFolder


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files, run a full update on them, and return the row count of each published table."""
    lakehouse = Lakehouse.temporary(spark)
    layers = run_update(restore_files(DataFolder(spark, data_dir).files), lakehouse)
    return table_inventory(lakehouse, layers).select("layer", "dataset", "row_count")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from exported silver, republish it with ``min_games=5``, and return the table inventory."""
    lakehouse = _build_silver_lakehouse(DataFolder(spark, data_dir))
    refresh_gold(lakehouse.schema("silver"), lakehouse)
    gold = refresh_gold(lakehouse.schema("silver"), lakehouse, Settings(min_games=5))
    return table_inventory(lakehouse, {"gold": gold}).drop("layer")


def silver_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver tables as gzipped JSON Lines, read them back, and profile every column."""
    lakehouse = _build_silver_lakehouse(DataFolder(spark, data_dir))
    return profile_columns(
        export_silver(
            spark, lakehouse.schema("silver"), f"{lakehouse.root}/export", gzip=True
        )
    )


def _build_silver_lakehouse(data_folder: DataFolder) -> Lakehouse:
    lakehouse = Lakehouse.temporary(data_folder.spark)
    for name, df in data_folder.silver._asdict().items():
        lakehouse.register(
            "silver",
            name,
            data_folder.location(f"game_{name}"),
            df.schema,
            SILVER_TABLES[name],
        )
    return lakehouse
