"""Validate actions against the roster and the moderator log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import lookup, is_in
from moonledger.game import (
    EVENT_NAME_BY_ACTION_TYPE,
    HAS_ERROR,
    IS_PUBLIC_CHAT,
    HAS_TARGET,
)
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY, EVENT_KEY
from moonledger.silver.roster import join_by_chunk, join_player_by_chunk
from moonledger.sources.storage import truncate_lineage

# The payload variant that is logged exactly once per action. For chat, the public copy is counted.
_COUNTED_DATA_TYPE_BY_EVENT = {
    "vote_action": "dict",
    "eliminate_proposal_action": "dict",
    "heal_action": "DoctorHealActionDataEntry",
    "inspect_action": "SeerInspectActionDataEntry",
    "no_op_action": "dict",
}


def event_action_reconciliation(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile action counts with logged event counts per game and action type.

    Counting events by name alone double-counts most of them, because private and public copies share a name.
    """
    group_keys = ["episode_id", "action_type"]
    action_counts = aggregate(
        select_deduplicated(actions, ACTION_KEY, "action_type"),
        group_keys,
        action_count="count(*)",
    )
    action_type_by_event = {
        event: action for action, event in EVENT_NAME_BY_ACTION_TYPE.items()
    }
    action_events = select_deduplicated(
        events.filter(is_in("event_name", action_type_by_event)),
        EVENT_KEY,
        f"{lookup('event_name', action_type_by_event)} AS action_type",
        f"{IS_PUBLIC_CHAT} OR data_type = {lookup('event_name', _COUNTED_DATA_TYPE_BY_EVENT)} AS is_counted",
    )
    event_counts = aggregate(
        action_events, group_keys, named="count(*)", counted="count_if(is_counted)"
    )
    is_known_type = is_in("action_type", EVENT_NAME_BY_ACTION_TYPE)
    joined_counts = action_counts.join(event_counts, group_keys, "left").selectExpr(
        *action_counts.columns,
        f"IF({is_known_type}, coalesce(named, 0), NULL) AS named_events",
        f"IF({is_known_type}, coalesce(counted, 0), NULL) AS variant_events",
    )
    return joined_counts.selectExpr("*", "variant_events = action_count AS balanced")


def errored_actions(
    actions: DataFrame, players: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return each failed action with its model and whether the game terminated with an agent error."""
    failed_actions = select_deduplicated(
        actions.filter(HAS_ERROR), ACTION_KEY, "actor_id", "action_type", "error"
    )
    termination_flags = select_deduplicated(
        episodes, ["episode_id"], "terminated_with_agent_error"
    )
    with_model = truncate_lineage(
        join_player_by_chunk(failed_actions, players, "actor_id", "model_name")
    )
    with_termination = join_by_chunk(
        with_model, termination_flags, ["episode_id"], "left"
    )
    return with_termination.select(
        *failed_actions.columns, "model_name", "terminated_with_agent_error"
    )


def action_identity_mismatches(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Return actions whose actor is missing from the roster or is listed with a different seat index."""
    deduplicated_actions = select_deduplicated(actions, ACTION_KEY, "actor_id")
    with_roster_seat = join_player_by_chunk(
        deduplicated_actions, players, "actor_id", "seat_index AS player_seat_index"
    )
    return with_roster_seat.filter(
        "seat_index IS DISTINCT FROM player_seat_index"
    ).selectExpr(
        *deduplicated_actions.columns,
        "player_seat_index",
        "IF(player_seat_index IS NULL, 'no_player', 'wrong_seat') AS problem",
    )


def unresolved_targets(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Return actions whose target does not match any player in the same game."""
    targeted_actions = select_deduplicated(
        actions.filter(HAS_TARGET), ACTION_KEY, "actor_id", "action_type", "target_id"
    )
    with_target_seat = join_player_by_chunk(
        targeted_actions, players, "target_id", "seat_index AS target_seat"
    )
    return with_target_seat.filter("target_seat IS NULL").select(
        *targeted_actions.columns
    )
