"""Data quality checks that silver player records must pass before performance metrics are computed.

Rules reference the player as ``seat`` and its game as ``episode``, so the same conditions work both on one row per
player and on the array of seats in one row per game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moonledger.functions.expressions import let, literal, record
from moonledger.functions.json_values import (
    to_canonical_json,
    is_text,
    parse_json_strict,
    cast_parsed_value,
)
from moonledger.game import IS_COMPLETED
from moonledger.operators.expectations import Expectation, failed_rules_expr, enforce
from moonledger.operators.rows import aggregate

# The top-level fields of an episode's configuration, or null if it does not strictly parse as a JSON object.
CONFIGURATION_EXPR = cast_parsed_value(
    parse_json_strict("configuration_json"), "map<string, variant>"
)


def _all_not_null(*columns: str) -> str:
    return " AND ".join(f"isnotnull({column})" for column in columns)


PLAYER_RULES = (
    Expectation("unique_player", "player_rows = 1"),
    Expectation("unique_episode", "episode_rows = 1"),
    Expectation("episode_exists", _all_not_null("episode.game_version")),
    Expectation(
        "identity_present", _all_not_null("seat.model_name", "seat.role", "seat.team")
    ),
    Expectation(
        "outcome_present", _all_not_null("seat.is_winner", "seat.is_alive_final")
    ),
    Expectation(
        "alive_winner_consistent",
        "seat.is_alive_winner = (seat.is_alive_final AND seat.is_winner)",
    ),
    Expectation(
        "winner_matches_faction",
        "seat.is_winner = (seat.team = episode.winner_team)",
        applies="completed",
    ),
)

TEAM_RULE = Expectation(
    "consistent_team_outcomes", "array_min(outcomes) = array_max(outcomes)"
)


def select_seat_facts(players: DataFrame) -> DataFrame:
    """Project each player row into a ``seat`` struct. The structs sort by model, then role, then team."""
    return players.selectExpr(
        "episode_id",
        """struct(model_name, role, team, player_id, seat_index, role_params_json, score, is_winner, is_alive_final,
                  is_alive_winner, eliminated_during_day, eliminated_during_phase) AS seat""",
    )


def select_episode_facts(
    episodes: DataFrame, rule_keys: Sequence[str] = ()
) -> DataFrame:
    """Project each episode row into ``completed`` and ``episode``, with the selected config keys as its ``rules``."""
    return episodes.selectExpr(
        "episode_id",
        f"{IS_COMPLETED} AS completed",
        f"""struct(winner_team, final_day, game_version, module_version, schema_version,
                   {_build_rules_struct(rule_keys) if rule_keys else "struct()"} AS rules) AS episode""",
    )


def _build_rules_struct(rule_keys: Sequence[str]) -> str:
    """Build a SQL struct of game rules: strings unchanged, other values as canonical JSON, missing values as null."""
    values_expr = let(
        "fields",
        CONFIGURATION_EXPR,
        f"array({', '.join(f'fields[{literal(key)}]' for key in rule_keys)})",
    )
    serialized_expr = f"IF({is_text('rule')} OR is_variant_null(rule), string(rule), {to_canonical_json('rule')})"
    struct_expr = record(
        {key: f"texts[{index}]" for index, key in enumerate(rule_keys)}
    )
    return let(
        "texts", f"transform({values_expr}, rule -> {serialized_expr})", struct_expr
    )


def join_players_to_episodes(episodes: DataFrame, players: DataFrame) -> DataFrame:
    """Left join deduplicated players to their episodes, with the source row counts of both, for ``PLAYER_RULES``."""
    games = aggregate(
        select_episode_facts(episodes),
        ["episode_id", "completed", "episode"],
        episode_rows="count(*)",
    )
    seats = aggregate(
        select_seat_facts(players), ["episode_id", "seat"], player_rows="count(*)"
    )
    return seats.join(games, "episode_id", "left").fillna(
        {"episode_rows": 0, "completed": False}
    )


def validated_players(
    episodes: DataFrame, players: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the failed rules for each player. In strict mode, any failure raises an error naming the rules."""
    seats = join_players_to_episodes(episodes, players)
    if strict:
        enforce(seats, PLAYER_RULES)
    failures_expr = f"{failed_rules_expr(PLAYER_RULES)} AS failed_rules"
    return seats.selectExpr(
        "episode_id",
        "seat.player_id",
        "player_rows",
        "episode_rows",
        "completed",
        failures_expr,
    )


def aggregate_team_outcomes(seats: DataFrame) -> DataFrame:
    """Collect distinct outcomes per team and completed game from :func:`join_players_to_episodes` for ``TEAM_RULE``."""
    members = seats.filter("completed AND seat.team IS NOT NULL")
    return aggregate(
        members, ["episode_id", "seat.team"], outcomes="collect_set(seat.is_winner)"
    )
