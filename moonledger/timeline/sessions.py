"""Sessionization and round assignment. A session spans one recorded turn order; a round is one pass through it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moonledger.functions.expressions import lookup
from moonledger.game import IS_WOLF_VOTE
from moonledger.operators.sequences import Ordering
from moonledger.schemas import ACTION_KEY
from moonledger.timeline.matching import match_actions_to_events
from moonledger.timeline.outcomes import extract_outcomes
from moonledger.timeline.turn_orders import (
    POSITION_COLUMNS,
    SCOPE_KEY,
    VOTE_CATEGORY,
    extract_turn_orders,
)

UNRECORDED = "unrecorded"

# Category for each action type. Night votes are handled separately, and unknown types fall back to the type name.
_CATEGORY_BY_ACTION = {
    "ChatAction": "discussion",
    "VoteAction": "village_vote",
    "HealAction": "heal",
    "InspectAction": "inspect",
}


def actions_with_position(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each action with its matched event, scope key and log position."""
    category_expr = f"IF({IS_WOLF_VOTE}, 'wolf_vote', {lookup('action_type', _CATEGORY_BY_ACTION, 'action_type')})"
    matched = match_actions_to_events(actions, events)
    return matched.selectExpr(
        "*",
        f"{category_expr} AS action_category",
        "coalesce(entry_index, -1) AS log_entry",
    )


def outcomes_with_position(events: DataFrame) -> DataFrame:
    """Return each outcome with its log position and the scope key of the ballot that would have produced it."""
    return extract_outcomes(events).selectExpr(
        "*",
        "batch_index AS step_index",
        "entry_index AS log_entry",
        f"{VOTE_CATEGORY} AS action_category",
    )


def assign_sessions(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``session_key`` and ``player_order`` via an as-of join to the turn orders on scope key and log position."""
    orders = extract_turn_orders(events).selectExpr(
        "*", "struct(step_index, log_entry, player_order) AS in_force"
    )
    joined = Ordering(SCOPE_KEY, POSITION_COLUMNS).look_back(
        df, orders, latest=["in_force"]
    )
    return joined.selectExpr(
        "* EXCEPT (in_force)",
        f"nvl(in_force.step_index || ':' || in_force.log_entry, '{UNRECORDED}') AS session_key",
        "in_force.player_order",
    )


def assign_rounds(
    df: DataFrame, events: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Add ``session_key``, ``protocol_slot`` and ``action_round`` to actions that have a scope key and log position.

    The log has no round numbers. A new round starts for all players when the slot (the actor's index in the turn
    order) decreases, which keeps players aligned when one is skipped. Actors missing from the turn order get a null
    slot and round. ``apart`` lists extra partition columns; rounds are counted independently in each partition.
    """
    with_slots = assign_sessions(df, events).selectExpr(
        "* EXCEPT (player_order)",
        "int(nullif(array_position(player_order, actor_id), 0)) - 1 AS protocol_slot",
    )
    ordering = Ordering(
        [*SCOPE_KEY, "session_key", *apart], [*POSITION_COLUMNS, "seat_index"]
    )
    with_wraps = ordering.count_wraps(with_slots, "protocol_slot", "wraps")
    return with_wraps.selectExpr(
        "* EXCEPT (wraps)", "IF(protocol_slot IS NULL, NULL, wraps) AS action_round"
    )


def action_rounds(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each action's category, session, slot and round."""
    with_rounds = assign_rounds(actions_with_position(actions, events), events)
    return with_rounds.select(
        *ACTION_KEY, "action_category", "session_key", "protocol_slot", "action_round"
    )
