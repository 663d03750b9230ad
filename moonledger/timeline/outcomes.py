"""Extract vote results, saves and eliminations from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import lookup
from moonledger.functions.json_values import extract_payload_fields
from moonledger.game import HAS_TARGET
from moonledger.operators.rows import aggregate, with_columns_no_pushdown

# The marker kind for each outcome event, and its effect on the target.
_KIND_BY_EVENT = {
    "vote_result": "vote_result",
    "heal_result": "save",
    "elimination": "elimination",
}
_EFFECT_BY_KIND = {
    "vote_result": "Elected",
    "save": "Saved",
    "elimination": "Eliminated",
}

NO_TARGET = "No target selected"

_IS_EXILE = "data_type <=> 'DayExileElectedDataEntry'"

_TARGET_FIELDS = """
    elected_target_player_id string, elected_player_id string, eliminated_player_id string, saved_player_id string"""
_TARGET = f"""CASE event_name
    WHEN 'vote_result' THEN named.elected_target_player_id
    WHEN 'elimination' THEN IF({_IS_EXILE}, named.elected_player_id, named.eliminated_player_id)
    WHEN 'heal_result' THEN IF({_IS_EXILE}, named.elected_player_id, named.saved_player_id)
END"""


def extract_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per outcome, with the details of its event.

    Outcomes are logged both privately and publicly; deduplication prefers the public entry. A daytime exile yields both
    a vote result and an elimination. A night vote yields only a vote result: a separate event records whether its
    target was eliminated or saved.
    """
    outcome_events = with_columns_no_pushdown(
        events.filter(events.event_name.isin(*_KIND_BY_EVENT)),
        {"named": extract_payload_fields(_TARGET_FIELDS)},
    )
    unique_outcomes = aggregate(
        outcome_events.selectExpr("*", f"{_TARGET} AS target_id"),
        [
            "episode_id",
            "batch_index",
            "day",
            "phase",
            "event_name",
            "target_id",
            "data_json",
        ],
        telling=f"""min(struct(public IS NOT TRUE AS is_private, entry_index, {_IS_EXILE} AS is_exile,
                               description, detailed_phase, created_at))""",
    )
    kinds_expr = f"IF(telling.is_exile, array('vote_result', 'elimination'), array({lookup('event_name', _KIND_BY_EVENT)}))"
    no_target_expr = f"IF(target_id IS NULL, 'Outcome has no structured player target', '{NO_TARGET}')"
    return unique_outcomes.selectExpr(
        "*", f"explode({kinds_expr}) AS marker_kind"
    ).selectExpr(
        "episode_id",
        "batch_index",
        "telling.entry_index",
        "marker_kind",
        "event_name",
        "day",
        "phase",
        "target_id",
        f"IF({HAS_TARGET}, {lookup('marker_kind', _EFFECT_BY_KIND)}, {no_target_expr}) AS outcome_type",
        "telling.description",
        "telling.detailed_phase",
        "telling.created_at",
    )


def game_outcomes(events: DataFrame) -> DataFrame:
    """Return deduplicated vote results, saves and eliminations."""
    return extract_outcomes(events).drop("detailed_phase", "created_at")
