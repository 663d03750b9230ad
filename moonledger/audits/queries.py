"""Predefined acceptance checks.

Each function takes a Spark session and a directory of exported tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.audits import actions, events, keys, tables, timeline
from moonledger.game import AUDIT_KEYS, RULE_KEYS
from moonledger.settings import Settings
from moonledger.sources.tables import DataFolder
from moonledger.timeline.assembly import game_timeline


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checked and failed row counts for each silver and gold layer expectation."""
    data = DataFolder(spark, data_dir)
    return tables.expectation_report(data.bundles, data.episodes, data.players)


def episode_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per game in each silver table."""
    return tables.episode_row_counts(DataFolder(spark, data_dir).silver)


def duplicate_logical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logical keys that occur more than once in a silver table."""
    return tables.duplicate_logical_keys(DataFolder(spark, data_dir).silver)


def event_action_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile action counts with logged event counts per game and action type."""
    data = DataFolder(spark, data_dir)
    return actions.event_action_reconciliation(data.actions, data.events)


def errored_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed actions with their models."""
    data = DataFolder(spark, data_dir)
    return actions.errored_actions(data.actions, data.players, data.episodes)


def action_identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions whose actor is missing from the roster or is listed with a different seat index."""
    data = DataFolder(spark, data_dir)
    return actions.action_identity_mismatches(data.actions, data.players)


def unresolved_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions whose target does not match any player in the same game."""
    data = DataFolder(spark, data_dir)
    return actions.unresolved_targets(data.actions, data.players)


def final_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's stored role, win and survival with the log."""
    data = DataFolder(spark, data_dir)
    return events.final_result_reconciliation(data.players, data.events)


def election_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each announced election result with the submitted votes."""
    data = DataFolder(spark, data_dir)
    return events.election_reconciliation(data.actions, data.events)


def event_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each game's time range and how far its timestamps deviate from log order."""
    return events.event_clock_audit(DataFolder(spark, data_dir).events)


def timeline_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each game's timeline shows every action exactly once and without overlap."""
    data = DataFolder(spark, data_dir)
    timeline_df = game_timeline(data.actions, data.events, data.players)
    return timeline.timeline_acceptance(timeline_df, data.actions)


def rule_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of rule, audit and unlisted keys, including one candidate rule key and one candidate audit key."""
    data = DataFolder(spark, data_dir)
    extended_settings = Settings(
        rule_keys=(*RULE_KEYS, "tie_break_protocol"),
        audit_keys=(*AUDIT_KEYS, "system_prompt"),
    )
    return keys.compute_key_coverage(
        data.episodes, data.moderator_log, extended_settings
    )
