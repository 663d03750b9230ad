"""Visible chart markers, one per action and one per outcome. Action text is not included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import alias_expressions, lookup
from moonledger.game import HAS_TARGET
from moonledger.operators.rows import union_by_name
from moonledger.timeline.sessions import (
    UNRECORDED,
    assign_rounds,
    assign_sessions,
    actions_with_position,
    outcomes_with_position,
)

# The chart row for outcomes that affect no player.
GAME_ROW = "__game__"
OUTCOME_ROW = f"IF({HAS_TARGET}, target_id, '{GAME_ROW}')"

# Display labels for action categories and outcome kinds.
_ACTION_LABELS = {
    "discussion": "Discussion",
    "village_vote": "Village vote",
    "wolf_vote": "Wolf vote",
    "heal": "Heal",
    "inspect": "Inspect",
}
_OUTCOME_LABELS = {
    "vote_result": "Elected target",
    "save": "Saved",
    "elimination": "Eliminated",
}


def _passthrough_columns(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


_ACTION_MARKER = {
    "episode_id": "episode_id",
    "marker_id": "concat_ws(':', 'action', episode_id, step_index, seat_index)",
    "marker_kind": "'action'",
    "group_id": """concat_ws(':', 'group', episode_id, nvl(string(day), '?'), nvl(phase, '?'), action_category,
                             session_key, nvl(string(action_round), 'step-' || step_index))""",
    "display_player_id": "actor_id",
    **_passthrough_columns("actor_id", "target_id", "action_type", "action_category"),
    "action_label": lookup("action_category", _ACTION_LABELS, "action_type"),
    "is_vote": "action_category IN ('village_vote', 'wolf_vote')",
    **_passthrough_columns("day", "phase", "detailed_phase", "action_round"),
    **_passthrough_columns("step_index", "batch_index", "entry_index", "created_at"),
    "grouping_status": """IF(action_round IS NULL, 'No protocol order; individual step',
                             'Recorded order; round inferred from order wrap')""",
    "timestamp_status": "timestamp_status",
}

_OUTCOME_MARKER = {
    "episode_id": "episode_id",
    "marker_id": "concat_ws(':', 'event', episode_id, batch_index, entry_index, marker_kind)",
    "marker_kind": "marker_kind",
    "group_id": "concat_ws(':', 'result', episode_id, batch_index, entry_index, marker_kind)",
    "display_player_id": OUTCOME_ROW,
    "target_id": "target_id",
    "action_type": "event_name",
    "action_category": "action_category",
    "action_label": lookup("marker_kind", _OUTCOME_LABELS),
    "is_vote": "false",
    **_passthrough_columns("day", "phase", "detailed_phase"),
    **_passthrough_columns(
        "step_index", "batch_index", "entry_index", "created_at", "outcome_type"
    ),
    "outcome_description": "description",
    "grouping_status": f"""IF(session_key = '{UNRECORDED}', 'Outcome event; no matching vote order',
                              'Outcome for vote order ' || session_key)""",
    "timestamp_status": "'Recorded outcome event'",
}


def action_markers(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Build one marker per action, grouped by round, or by step when the action has no round."""
    return assign_rounds(actions_with_position(actions, events), events).selectExpr(
        *alias_expressions(_ACTION_MARKER)
    )


def outcome_markers(events: DataFrame) -> DataFrame:
    """Build one marker per outcome, on its target's chart row and in its own group, referencing its voting session."""
    return assign_sessions(outcomes_with_position(events), events).selectExpr(
        *alias_expressions(_OUTCOME_MARKER)
    )


def sessionize_actions_and_outcomes(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Assign actions and outcomes to sessions in a single pass. The resulting rows are much narrower than markers."""
    positioned = union_by_name(
        [actions_with_position(actions, events), outcomes_with_position(events)]
    )
    sessionized = assign_rounds(positioned, events, apart=["marker_kind"])
    return sessionized.select(*positioned.columns, "session_key", "action_round").drop(
        "log_entry"
    )


def to_markers(sessionized: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the output of :func:`sessionize_actions_and_outcomes` to action and outcome markers.

    Input rows with a null ``marker_kind`` are actions. Roster anchors are already markers and pass through unchanged,
    as do ``extra_columns``.
    """
    marker_exprs = {
        name: f"""CASE WHEN marker_kind IS NULL THEN {_ACTION_MARKER.get(name, "NULL")}
                       WHEN marker_kind = 'roster' THEN {name if name in sessionized.columns else "NULL"}
                       ELSE {_OUTCOME_MARKER.get(name, "NULL")} END"""
        for name in _ACTION_MARKER | _OUTCOME_MARKER
    }
    return sessionized.selectExpr(
        *alias_expressions(marker_exprs), "seat_index", *extra_columns
    )
