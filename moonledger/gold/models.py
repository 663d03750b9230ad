"""Per-model performance metrics, aggregated over player appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import group_array_by
from moonledger.gold.cohorts import COHORT_COLUMNS
from moonledger.operators.rows import aggregate
from moonledger.settings import MIN_GAMES

_GAME_COLUMNS = (*COHORT_COLUMNS, "episode_id", "final_day")

# Additive measures over player appearances, which can be summed to roll up to a coarser grain.
_AGGREGATES = {
    "player_appearances": "count(*)",
    "wins": "count_if(is_winner)",
    "survivors": "count_if(is_alive_final)",
    "surviving_wins": "count_if(is_alive_winner)",
    "score_total": "sum(score)",
    "scores": "count(score)",
}


def group_seats_by_model(games: DataFrame) -> DataFrame:
    """Return one row per game and model, with the model's seats in the ``held`` array."""
    return games.selectExpr(
        *_GAME_COLUMNS, f"explode({group_array_by('seats', 'model_name')}) AS held"
    )


def explode_player_appearances(games: DataFrame) -> DataFrame:
    """Explode games to one row per seat, with helper columns for counting distinct games.

    ``opens_model`` flags a model's first seat in a game and ``opens_role`` its first seat per (role, team) in a game,
    so counting either flag gives a distinct game count. ``model_seats`` is the model's number of seats in that game.
    """
    exploded_seats = group_seats_by_model(games).selectExpr(
        "*", "posexplode(held) AS (place, seat)"
    )
    return exploded_seats.selectExpr(
        *_GAME_COLUMNS,
        "seat.*",
        "place = 0 AS opens_model",
        "IF(place = 0, true, held[place - 1].role <> seat.role OR held[place - 1].team <> seat.team) AS opens_role",
        "size(held) AS model_seats",
    )


def model_role_performance(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute win, survival and score metrics per cohort, model, role and team."""
    return _aggregate_by_role(games).selectExpr(
        "cohort_id", "model_name", "role", "team", *_build_metric_exprs(min_games)
    )


def model_overall_performance(
    games: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute metrics per cohort and model, including win rates weighted by seat, by game and by role."""
    model_stats = aggregate(
        _aggregate_by_role(games),
        [*COHORT_COLUMNS, "model_name"],
        **{measure: f"sum({measure})" for measure in _AGGREGATES},
        games_played="sum(model_games)",
        episode_equal_win_rate="least(sum(game_shares_won) / sum(model_games), 1)",
        role_balanced_win_rate="avg(wins / player_appearances)",
        roles_observed="sort_array(collect_set(role))",
        min_games_in_observed_role="min(games_played)",
    )
    return model_stats.selectExpr(
        "cohort_id",
        "model_name",
        *_build_metric_exprs(min_games),
        "episode_equal_win_rate",
        "role_balanced_win_rate",
        "roles_observed",
        "min_games_in_observed_role",
    )


def _aggregate_by_role(games: DataFrame) -> DataFrame:
    return aggregate(
        explode_player_appearances(games),
        [*COHORT_COLUMNS, "model_name", "role", "team"],
        **_AGGREGATES,
        games_played="count_if(opens_role)",
        model_games="count_if(opens_model)",
        game_shares_won="sum(int(is_winner) / model_seats)",
    )


def _build_metric_exprs(min_games: int) -> list[str]:
    return [
        "cohort_rules_json",
        "player_appearances",
        "games_played",
        "wins",
        "survivors",
        "surviving_wins",
        "try_divide(score_total, scores) AS average_score",
        "player_appearances - wins AS losses",
        "wins / player_appearances AS win_rate",
        "survivors / player_appearances AS survival_rate",
        "surviving_wins / player_appearances AS surviving_win_rate",
        f"games_played >= {min_games:d} AS eligible_for_ranking",
    ]
