"""Select games eligible for ranking and fingerprint their rules to group them into comparable cohorts.

The result has one row per game with a nested ``seats`` array. The number of players per game is bounded, so game, team
and pair metrics are all derived within that row. Aggregations on the heavily skewed cohort and model keys are then
plain sums, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moonledger.functions.expressions import identifier, record
from moonledger.game import RULE_KEYS
from moonledger.gold.validation import (
    PLAYER_RULES,
    TEAM_RULE,
    select_episode_facts,
    select_seat_facts,
)
from moonledger.operators.expectations import Expectation, failed_rules_expr
from moonledger.operators.rows import aggregate, union_by_name, with_columns_no_pushdown

COHORT_COLUMNS = ("cohort_id", "cohort_rules_json")

_OUTCOMES_PER_TEAM = """transform(array_compact(array_distinct(seats.team)),
    side -> filter(seats, seat -> seat.team = side).is_winner)"""

# Game-level versions of the validation rules. Inconsistent team outcomes imply that a player rule also failed.
_SEAT_RULES = tuple(
    Expectation(rule.name, f"NOT exists(seats, seat -> {rule.broken})")
    for rule in PLAYER_RULES
)
_TEAM_CONSISTENCY_RULE = Expectation(
    TEAM_RULE.name,
    f"forall({_OUTCOMES_PER_TEAM}, outcomes -> {TEAM_RULE.holds})",
    "completed",
)
GAME_RULES = (*_SEAT_RULES, _TEAM_CONSISTENCY_RULE)


def validate_games(
    episodes: DataFrame, players: DataFrame, rule_keys: Sequence[str] = RULE_KEYS
) -> DataFrame:
    """Return one row per game that has players, with its sorted ``seats`` and any ``failed_rules``.

    The two tables are combined in a single shuffle by game; partial aggregation merges duplicates beforehand.
    """
    games = aggregate(
        union_by_name(
            [select_seat_facts(players), select_episode_facts(episodes, rule_keys)]
        ),
        ["episode_id"],
        completed="count_if(completed) > 0",
        episode="any_value(episode) IGNORE NULLS",
        episode_rows="count(episode)",
        seats="sort_array(collect_set(seat))",
        stored_seats="count(seat)",
    )
    # The mean row count per player is 1 if and only if no player row is duplicated.
    games_with_players = games.filter("stored_seats > 0").selectExpr(
        "*", "try_divide(stored_seats, size(seats)) AS player_rows"
    )
    validated_games = with_columns_no_pushdown(
        games_with_players, {"failed_rules": failed_rules_expr(GAME_RULES)}
    )
    return validated_games.select(
        "episode_id", "completed", "episode", "seats", "failed_rules"
    )


def get_invalid_games(validated_games: DataFrame) -> DataFrame:
    """Return the games from :func:`validate_games` that fail at least one expectation."""
    return validated_games.filter("size(failed_rules) > 0").select(
        "episode_id", "completed", "failed_rules"
    )


def get_rankable_games(validated_games: DataFrame) -> DataFrame:
    """Return the completed, valid games from :func:`validate_games`, each assigned to a cohort.

    A cohort is defined by the game's versions, rule values and multiset of roles, regardless of models, names or seats.
    """
    roles = (
        "transform(seats, seat -> struct(seat.team, seat.role, seat.role_params_json))"
    )
    cohort_fields = {
        **{
            version: f"episode.{version}"
            for version in ("game_version", "module_version", "schema_version")
        },
        "roster_rules_json": "roster_rules_json",
        **{
            key: f"episode.rules.{identifier(key)}"
            for key in validated_games.select("episode.rules.*").columns
        },
    }
    return (
        validated_games.filter("completed AND size(failed_rules) = 0")
        .selectExpr("*", f"to_json(sort_array({roles})) AS roster_rules_json")
        .selectExpr(
            "episode_id",
            "episode.winner_team",
            "episode.final_day",
            "episode.rules",
            "seats",
            "roster_rules_json",
            f"to_json({record(cohort_fields)}, map('ignoreNullFields', 'false')) AS cohort_rules_json",
        )
        .selectExpr("*", "sha2(cohort_rules_json, 256) AS cohort_id")
    )


def cohort_games(
    episodes: DataFrame, players: DataFrame, rule_keys: Sequence[str] = RULE_KEYS
) -> DataFrame:
    """Build rankable games from the silver tables. The result is the ``games`` input to all performance functions."""
    return get_rankable_games(validate_games(episodes, players, rule_keys))


def game_cohorts(games: DataFrame) -> DataFrame:
    """Return each rankable game's winner, player count and rule fingerprints."""
    return games.selectExpr(
        "episode_id",
        "winner_team",
        "bigint(size(seats)) AS player_count",
        "roster_rules_json",
        "cohort_rules_json",
        "cohort_id",
    )
