"""Predefined queries for the timeline pipeline stages and the timeline chart.

Each function takes a SparkSession and a directory of exported tables, and returns a DataFrame. Queries that publish
their result write to a new lakehouse in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moonledger.operators.rows import union_by_name
from moonledger.plans.gold_refresh import publish_timeline
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.tables import DataFolder
from moonledger.timeline import (
    assembly,
    chart,
    groups,
    markers,
    matching,
    outcomes,
    sessions,
    turn_orders,
)

# Columns of the detail table shown below the chart.
_DETAIL_COLUMNS = (
    "episode_id",
    "marker_id",
    "marker_kind",
    "group_order",
    "group_label",
    "phase_label",
    "display_seat_index",
    "player_label",
    "action_label",
    "target_label",
    "outcome_type",
    "created_at",
    "message",
    "reasoning",
)


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timeline of every game."""
    data = DataFolder(spark, data_dir)
    return publish_timeline(
        data.actions, data.events, data.players, Lakehouse.temporary(spark)
    )


def action_event_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each action to the single event that provides its timestamp and log position."""
    data = DataFolder(spark, data_dir)
    return matching.action_event_matches(data.actions, data.events)


def turn_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded speaking and voting orders with their validity intervals in the log."""
    data = DataFolder(spark, data_dir)
    return turn_orders.turn_order_intervals(data.events)


def action_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's slot in the active turn order and the round inferred from it."""
    data = DataFolder(spark, data_dir)
    return sessions.action_rounds(data.actions, data.events)


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated elections, saves and eliminations."""
    return outcomes.game_outcomes(DataFolder(spark, data_dir).events)


def timeline_action_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled marker for each action, grouped by session and round."""
    data = DataFolder(spark, data_dir)
    return markers.action_markers(data.actions, data.events)


def timeline_outcome_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a marker for each outcome on the affected player's row, linked to its ballot."""
    data = DataFolder(spark, data_dir)
    return markers.outcome_markers(data.events)


def timeline_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's marker groups, numbered and labelled in log order."""
    return _build_marker_groups(DataFolder(spark, data_dir)).drop(
        "day", "phase", "steps"
    )


def timeline_roster_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invisible markers that keep every player on the chart in every phase."""
    data = DataFolder(spark, data_dir)
    return assembly.roster_anchors(
        assembly.chart_rows(data.actions, data.events, data.players)
    )


def episode_timeline_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest game's timeline with full text, as a union of the unfiltered and Day 1 views."""
    data = DataFolder(spark, data_dir)
    latest_id = data.actions.selectExpr("max(episode_id)").first()[0]
    timeline = assembly.episode_timeline(
        data.actions, data.events, data.players, latest_id
    )
    return union_by_name(
        assembly.timeline_view(timeline, latest_id, phase).select(
            F.lit(selection).alias("selection"), *_DETAIL_COLUMNS
        )
        for selection, phase in (("all", None), ("Day 1", "Day 1"))
    )


def timeline_phase_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game and phase filter options for the timeline."""
    data = DataFolder(spark, data_dir)
    return chart.phase_choices(_build_marker_groups(data), data.episodes)


def timeline_phase_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the x-axis of each game's chart, with its day and night shading."""
    data = DataFolder(spark, data_dir)
    return chart.phase_bands(
        assembly.chart_rows(data.actions, data.events, data.players)
    )


def timeline_player_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the y-axis of each game's chart."""
    data = DataFolder(spark, data_dir)
    return chart.player_axis(data.actions, data.events, data.players)


def timeline_vote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target labels shown above the vote markers in each game's chart."""
    data = DataFolder(spark, data_dir)
    return chart.vote_labels(
        assembly.chart_rows(data.actions, data.events, data.players)
    )


def _build_marker_groups(data: DataFolder) -> DataFrame:
    return groups.marker_groups(
        markers.to_markers(
            markers.sessionize_actions_and_outcomes(data.actions, data.events)
        )
    )
