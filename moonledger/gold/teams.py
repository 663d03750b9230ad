"""Team performance at game granularity, aggregated by model, model pair or exact lineup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.gold.cohorts import COHORT_COLUMNS
from moonledger.operators.rows import aggregate
from moonledger.settings import MIN_GAMES


def team_episode_results(games: DataFrame) -> DataFrame:
    """Return one result per team and game, with its models and a lineup hash that ignores seats and player names."""
    results = _explode_teams(games).selectExpr(
        "cohort_id",
        "episode_id",
        "team",
        "cohort_rules_json",
        "bigint(size(members)) AS team_size",
        "team_win",
        "bigint(size(array_remove(members.is_alive_final, false))) AS survivors",
        "models",
        "to_json(transform(members, member -> struct(member.model_name, member.role))) AS lineup_json",
    )
    return results.selectExpr("*", "sha2(lineup_json, 256) AS lineup_id")


def model_team_performance(
    team_results: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute team win rates per model from :func:`team_episode_results`, counting a model once per team and game."""
    return _aggregate_win_loss(
        team_results.selectExpr("*", "explode_outer(models) AS model_name"),
        ["model_name"],
        min_games,
    )


def team_lineup_performance(
    team_results: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute win rates per exact lineup from :func:`team_episode_results`."""
    return _aggregate_win_loss(team_results, ["lineup_id", "lineup_json"], min_games)


def model_pair_performance(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute team win rates per model pair. A model pairs with itself if it holds at least two seats on the team.

    Pairs are generated from a team's distinct models rather than its seats. Each model is paired with those after it
    in the array, so a pair appears once per team and game and no deduplication is needed.
    """
    models = _explode_teams(games).selectExpr(
        "*", "posexplode_outer(models) AS (place, model_a)"
    )
    has_one_seat = "size(array_remove(members.model_name, model_a)) = size(members) - 1"
    partners_expr = f"slice(models, place + IF({has_one_seat}, 2, 1), size(models))"
    return _aggregate_win_loss(
        models.selectExpr("*", f"explode({partners_expr}) AS model_b"),
        ["model_a", "model_b"],
        min_games,
    )


def _explode_teams(games: DataFrame) -> DataFrame:
    """Return one row per team and game. ``members`` and ``models`` keep the seats' sort order (model, then role)."""
    teams_expr = "transform(array_distinct(seats.team), side -> filter(seats, seat -> seat.team = side))"
    return games.selectExpr(
        *COHORT_COLUMNS, "episode_id", f"explode({teams_expr}) AS members"
    ).selectExpr(
        "*",
        "members[0].team AS team",
        "bigint(members[0].is_winner) AS team_win",
        "array_distinct(members.model_name) AS models",
    )


def _aggregate_win_loss(
    team_games: DataFrame, group_columns: list[str], min_games: int
) -> DataFrame:
    return aggregate(
        team_games,
        ["cohort_id", "team", *group_columns, "cohort_rules_json"],
        games_played="count(*)",
        wins="sum(team_win)",
        losses="count_if(team_win = 0)",
        win_rate="sum(team_win) / count(*)",
        eligible_for_ranking=f"count(*) >= {min_games:d}",
    )
