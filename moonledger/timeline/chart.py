"""Axes and labels for the timeline chart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate, select_deduplicated, union_by_name
from moonledger.operators.sequences import Ordering
from moonledger.schemas import ACTION_KEY
from moonledger.timeline.assembly import ANCHOR_LABEL, PLAYER_LABEL, UNKNOWN_SEAT_INDEX
from moonledger.timeline.groups import roster
from moonledger.timeline.markers import OUTCOME_ROW
from moonledger.timeline.outcomes import extract_outcomes


def phase_choices(groups: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the options for the game and phase pickers: each phase that has markers, with its range of groups."""
    phases = aggregate(
        groups,
        ["episode_id", "phase_label"],
        first_group_order="min(group_order)",
        last_group_order="max(group_order)",
        markers="sum(markers)",
    )
    return phases.join(
        select_deduplicated(episodes, ["episode_id"], "title", "winner_team"),
        "episode_id",
        "left",
    )


def phase_bands(timeline: DataFrame) -> DataFrame:
    """Build each game's horizontal axis: one band per group label and phase, numbered from 1 in log order."""
    band_key = ["episode_id", "group_label", "phase"]
    bands = aggregate(
        timeline,
        band_key,
        group_order="min(group_order)",
        visible_markers="count_if(marker_kind <> 'roster')",
        roster_markers="count_if(marker_kind = 'roster')",
    )
    numbered_bands = Ordering(["episode_id"], ["group_order"]).number_rows(
        bands, "number"
    )
    position_expr = "int(number) AS axis_position"
    return numbered_bands.selectExpr(
        *band_key, "group_order", position_expr, "visible_markers", "roster_markers"
    )


def player_axis(actions: DataFrame, events: DataFrame, players: DataFrame) -> DataFrame:
    """Build each game's vertical axis: players ordered by seat, then unknown players and the game outcome row.

    A marker's chart row does not depend on when it occurs, so this skips the timeline's ordering steps.
    """
    row_key = ["episode_id", "display_player_id"]
    action_rows = select_deduplicated(
        actions, ACTION_KEY, "actor_id AS display_player_id"
    ).select(*row_key)
    outcome_rows = extract_outcomes(events).selectExpr(
        "episode_id", f"{OUTCOME_ROW} AS display_player_id"
    )
    marker_counts = aggregate(
        action_rows.union(outcome_rows), row_key, markers="count(*)"
    ).join(roster(players), row_key, "left")
    visible_rows = marker_counts.fillna(
        {"display_seat_index": UNKNOWN_SEAT_INDEX}
    ).selectExpr("*", f"{PLAYER_LABEL} AS player_label")
    anchor_rows = roster(players).selectExpr(
        "*", f"{ANCHOR_LABEL} AS player_label", "0L AS markers"
    )
    axis_rows = aggregate(
        union_by_name([visible_rows, anchor_rows]),
        ["episode_id", "player_label"],
        display_seat_index="min(display_seat_index)",
        visible_markers="sum(markers)",
    )
    seat_window = (
        "PARTITION BY episode_id ORDER BY display_seat_index, player_label NULLS LAST"
    )
    numbered_rows = axis_rows.selectExpr(
        "* EXCEPT (visible_markers)",
        f"row_number() OVER ({seat_window}) AS axis_position",
        "visible_markers",
        "sum(visible_markers) OVER (PARTITION BY episode_id) > 0 AS has_chart",
    )
    return numbered_rows.filter("has_chart").drop("has_chart")


def vote_labels(timeline: DataFrame) -> DataFrame:
    """Return the target label displayed above each vote marker."""
    votes = timeline.filter(
        "marker_kind = 'action' AND is_vote AND target_label IS NOT NULL"
    )
    return votes.select(
        "episode_id",
        "marker_id",
        "group_order",
        "group_label",
        "player_label",
        "action_label",
        "target_label",
    )
