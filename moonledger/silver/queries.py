"""Predefined queries over bronze.

Each function takes a session and a folder of exported tables, and returns the result as a DataFrame. Queries that
publish a table write it to a new lakehouse in the checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.plans.silver_refresh import refresh_silver
from moonledger.silver.selection import classify_bundles
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.tables import DataFolder


def silver_source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bundle as its game's selected source, a duplicate or a conflicting source."""
    return classify_bundles(DataFolder(spark, data_dir).bundles)


def silver_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.episodes`` from bronze, with one source per game."""
    return _publish(spark, data_dir, "episodes")


def silver_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.players`` from bronze, flagging players who both survived and won."""
    return _publish(spark, data_dir, "players")


def silver_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.actions`` from bronze, with full text fields and archive pointers."""
    return _publish(spark, data_dir, "actions")


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.events`` from bronze, with both raw and parsed timestamps."""
    return _publish(spark, data_dir, "events")


def _publish(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return refresh_silver(
        DataFolder(spark, data_dir).bundles, Lakehouse.temporary(spark), tables=[name]
    ).tables[name]
