"""Match each action to the event that logs it, which provides its timestamp and position within its step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import lookup, is_in
from moonledger.functions.json_values import extract_payload_fields
from moonledger.game import EVENT_NAME_BY_ACTION_TYPE
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.schemas import ACTION_KEY

MATCH_KEY = ["episode_id", "step_index", "signature"]

UNMATCHED = "No matching action event"


def actions_with_signature(actions: DataFrame, *columns: str) -> DataFrame:
    """Select each action's key, the given columns, and the ``signature`` used to match it to events."""
    signature = _signature_expr(
        lookup("action_type", EVENT_NAME_BY_ACTION_TYPE),
        "actor_id",
        "target_id",
        "message",
    )
    return actions.selectExpr(*ACTION_KEY, *columns, f"{signature} AS signature")


def events_with_signature(events: DataFrame) -> DataFrame:
    """Select the events that may log an action, keyed by that action's step and ``signature``."""
    event_columns = [
        "episode_id",
        "batch_index AS step_index",
        "entry_index",
        "data_type",
        "created_at",
        "detailed_phase",
    ]
    action_events = events.filter(
        is_in("event_name", EVENT_NAME_BY_ACTION_TYPE.values())
    ).selectExpr(
        "*",
        f"{extract_payload_fields('actor_id string, target_id string, message string')} AS move",
    )
    signature = _signature_expr(
        "event_name", "move.actor_id", "move.target_id", "move.message"
    )
    return action_events.selectExpr(*event_columns, f"{signature} AS signature")


def match_actions_to_events(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return deduplicated actions, without text, with the position and time of their best event (null if unmatched).

    Private telemetry is preferred over public copies, with ties broken by the earliest entry. Both tables are unioned
    and aggregated by signature, so partial aggregation removes duplicates from either side before the shuffle.
    """
    priority_expr = "struct(data_type IS DISTINCT FROM 'dict' AS is_copy, entry_index, created_at, detailed_phase)"
    keyed_events = events_with_signature(events).selectExpr(
        *MATCH_KEY, f"{priority_expr} AS event"
    )
    keyed_actions = actions_with_signature(
        actions,
        "struct(seat_index, actor_id, action_type, day, phase, target_id) AS move",
    )
    matches = aggregate(
        union_by_name([keyed_actions, keyed_events]),
        MATCH_KEY,
        moves="collect_set(move)",
        event="min(event)",
    )
    return matches.selectExpr(
        "episode_id",
        "step_index",
        "inline(moves)",
        "IF(event IS NULL, NULL, step_index) AS batch_index",
        "event.entry_index",
        "event.created_at",
        "event.detailed_phase",
        f"IF(event IS NULL, '{UNMATCHED}', 'Matched action event') AS timestamp_status",
    )


def action_event_matches(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each action's identifying columns with the log position and timestamp of its matching event."""
    return match_actions_to_events(actions, events).drop("day", "phase", "target_id")


def _signature_expr(event_name: str, actor: str, target: str, message: str) -> str:
    """Build the action-event join key. Struct equality is null-safe, and hashing avoids shuffling message text."""
    return f"""struct({event_name} AS event_name, {actor} AS actor_id, {target} AS target_id,
                      IF({event_name} = 'discussion', unhex(sha2({message}, 256)), NULL) AS message_hash)"""
