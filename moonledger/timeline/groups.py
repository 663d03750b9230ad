"""Marker groups, which form the chart's columns, numbered and labelled in log order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.operators.sequences import Ordering
from moonledger.schemas import PLAYER_KEY
from moonledger.sources.storage import truncate_lineage

# Tie-break order for markers from the same event.
_KIND_RANK = (
    "array_position(array('action', 'vote_result', 'save', 'elimination'), marker_kind)"
)


def marker_groups(markers: DataFrame) -> DataFrame:
    """Return one row per group of visible markers, numbered from 0 within its game by its earliest marker.

    The number in ``group_label`` is padded or truncated to three digits, so labels repeat in very long games. Always
    sort by ``group_order``. ``steps`` lists the steps that the group's markers belong to.
    """
    sort_struct = f"""struct(step_index, coalesce(entry_index, -1) AS log_entry, {_KIND_RANK} AS kind_rank,
                         day, phase, action_label, action_round)"""
    agg_exprs = {
        "opening": f"min({sort_struct})",
        "markers": "count(*)",
        "steps": "sort_array(collect_set(step_index))",
    }
    groups = truncate_lineage(
        aggregate(markers, ["episode_id", "group_id"], **agg_exprs)
    )
    log_order = Ordering(
        ["episode_id"], ["step_index", "log_entry", "kind_rank", "group_id"]
    )
    numbered_groups = log_order.number_rows(
        groups.selectExpr("* EXCEPT (opening)", "opening.*"), "number"
    )
    phase_label_expr = "nvl(phase, 'Unknown') || ' ' || nvl(string(day), '?')"
    round_label_expr = "concat_ws(' ', action_label, action_round + 1)"
    return numbered_groups.selectExpr(
        "episode_id",
        "group_id",
        "int(number - 1) AS group_order",
        f"concat_ws(' · ', lpad(number, 3, '0'), {phase_label_expr}, {round_label_expr}) AS group_label",
        f"{phase_label_expr} AS phase_label",
        "markers",
        "day",
        "phase",
        "steps",
    )


def roster(players: DataFrame) -> DataFrame:
    """Deduplicate players and rename their columns to match the timeline schema."""
    unique_players = select_deduplicated(
        players, PLAYER_KEY, "seat_index", "model_name", "role", "team"
    )
    return unique_players.withColumnsRenamed(
        {"player_id": "display_player_id", "seat_index": "display_seat_index"}
    )


def phase_start_markers(groups: DataFrame) -> DataFrame:
    """Build an invisible marker in each phase's first group. Per-player rows and IDs are generated downstream."""
    first_group_expr = (
        "min(struct(group_order, group_id, steps[0] AS step_index, day, phase))"
    )
    return aggregate(
        groups, ["episode_id", "phase_label"], opener=first_group_expr
    ).selectExpr(
        "episode_id",
        *(f"opener.{name}" for name in ("group_id", "step_index", "day", "phase")),
        "concat_ws(':', 'roster', episode_id, phase_label) AS marker_id",
        "'roster' AS marker_kind",
        "'Roster' AS action_label",
        "false AS is_vote",
        "'Roster anchor' AS grouping_status",
    )
