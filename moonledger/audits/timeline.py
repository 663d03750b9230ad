"""Acceptance checks for the published timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY
from moonledger.timeline.markers import GAME_ROW
from moonledger.timeline.matching import UNMATCHED


def timeline_acceptance(timeline: DataFrame, actions: DataFrame) -> DataFrame:
    """Count each game's markers by kind and check that every action appears exactly once, at a unique position."""
    is_action = "marker_kind = 'action'"
    # A FILTER clause would only drop the positions of non-action markers after the shuffle.
    action_position_expr = ", ".join(
        f"IF({is_action}, {column}, NULL)"
        for column in ("group_id", "display_player_id")
    )
    marker_stats = aggregate(
        timeline,
        ["episode_id"],
        actions=f"count_if({is_action})",
        elections="count_if(marker_kind = 'vote_result')",
        saves="count_if(marker_kind = 'save')",
        eliminations="count_if(marker_kind = 'elimination')",
        anchors="count_if(marker_kind = 'roster')",
        marker_groups="count(DISTINCT group_id)",
        unmatched=f"count_if({is_action} AND timestamp_status = '{UNMATCHED}')",
        without_round=f"count_if({is_action} AND action_round IS NULL)",
        abstentions=f"count_if({is_action} AND target_id = '-1')",
        undecided=f"count_if(marker_kind = 'vote_result' AND display_player_id = '{GAME_ROW}')",
        unique_markers="count(DISTINCT marker_id) = count(*)",
        no_overlap=f"count(DISTINCT {action_position_expr}) = count_if({is_action})",
    )
    action_counts = aggregate(
        select_deduplicated(actions, ACTION_KEY), ["episode_id"], submitted="count(*)"
    )
    return marker_stats.join(action_counts, "episode_id", "left").selectExpr(
        "* EXCEPT (submitted, unique_markers, no_overlap)",
        "actions = coalesce(submitted, 0) AS actions_kept_once",
        "unique_markers",
        "no_overlap",
    )
