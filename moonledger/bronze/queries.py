"""Predefined queries over the archived files and the legacy moderator log.

Each function takes a Spark session and a directory of exported tables, and returns a DataFrame. Queries that publish
tables write them to a new lakehouse in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.bronze import contract, moderator_log
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.tables import DataFolder


def file_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each landed file is one completed, consistent game, and report rejection reasons."""
    return contract.get_file_validation_results(DataFolder(spark, data_dir).files)


def event_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored wrappers that fail strict decoding, with their event keys."""
    return moderator_log.get_decode_errors(
        moderator_log.decode_wrappers(DataFolder(spark, data_dir).moderator_log)
    )


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text compaction removes per event type."""
    return moderator_log.compaction_savings(DataFolder(spark, data_dir).moderator_log)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types per event type to detect schema drift and new audit text."""
    return moderator_log.payload_field_census(DataFolder(spark, data_dir).moderator_log)
