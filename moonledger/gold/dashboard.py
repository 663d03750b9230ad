"""Performance dashboard datasets: rankings, seats, opponents, pairs and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.timestamps import utc_week
from moonledger.gold.models import explode_player_appearances, model_overall_performance
from moonledger.gold.teams import model_pair_performance
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.settings import MIN_GAMES


def model_leaderboard(overall_performance: DataFrame, games: DataFrame) -> DataFrame:
    """Rank each cohort's eligible models by win rate. Ineligible models are included with a null rank."""
    cohort_sizes = aggregate(games, ["cohort_id"], cohort_games="count(*)")
    rank = "rank() OVER (PARTITION BY cohort_id ORDER BY eligible_for_ranking DESC, win_rate DESC)"
    return overall_performance.join(cohort_sizes, "cohort_id").selectExpr(
        "cohort_id",
        "model_name",
        "games_played",
        "win_rate",
        "role_balanced_win_rate",
        "eligible_for_ranking",
        "cohort_games",
        "count_if(eligible_for_ranking) OVER (PARTITION BY cohort_id) AS ranked_models",
        f"IF(eligible_for_ranking, {rank}, NULL) AS win_rank",
    )


def seat_performance(games: DataFrame) -> DataFrame:
    """Aggregate wins and survival by seat index and model. Rows with a null ``model_name`` roll up all models."""
    appearances = explode_player_appearances(games).selectExpr(
        "* EXCEPT (model_name)", "explode(array(model_name, NULL)) AS model_name"
    )
    return aggregate(
        appearances,
        ["cohort_id", "seat_index", "model_name"],
        player_appearances="count(*)",
        wolf_appearances="count_if(team = 'Werewolves')",
        wins="count_if(is_winner)",
        survivors="count_if(is_alive_final)",
        win_rate="count_if(is_winner) / count(*)",
        survival_rate="count_if(is_alive_final) / count(*)",
    )


def model_head_to_head(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute head-to-head results for each pair of village model and wolf model, per cohort."""

    def get_team_models(team: str) -> str:
        return f"array_distinct(filter(seats, seat -> seat.team = '{team}').model_name)"

    wolf_model_games = games.selectExpr(
        "cohort_id",
        "winner_team = 'Villagers' AS village_won",
        f"{get_team_models('Villagers')} AS village",
        f"explode({get_team_models('Werewolves')}) AS wolf_model",
    )
    return aggregate(
        wolf_model_games.selectExpr("*", "explode(village) AS village_model"),
        ["cohort_id", "village_model", "wolf_model"],
        games_played="count(*)",
        village_wins="count_if(village_won)",
        wolf_wins="count_if(NOT village_won)",
        village_win_rate="count_if(village_won) / count(*)",
        eligible_for_ranking=f"count(*) >= {min_games:d}",
    )


def pair_synergy(pair_stats: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Compare each pair's win rate with the mean of its two models' individual win rates on that team."""
    for model_col in ("model_a", "model_b"):
        model_rates = model_stats.selectExpr(
            "cohort_id",
            "team",
            f"model_name AS {model_col}",
            f"win_rate AS {model_col}_rate",
        )
        pair_stats = pair_stats.join(model_rates, ["cohort_id", "team", model_col])
    expected_win_rate = "(model_a_rate + model_b_rate) / 2"
    return pair_stats.selectExpr(
        "cohort_id",
        "team",
        "model_a",
        "model_b",
        "games_played",
        "win_rate",
        f"{expected_win_rate} AS expected_win_rate",
        f"try_divide(win_rate, {expected_win_rate}) AS lift",
        "eligible_for_ranking",
    )


def model_weekly_trend(games: DataFrame, events: DataFrame) -> DataFrame:
    """Compute weekly and cumulative results per model. Each game is assigned to the UTC week of its last event."""
    game_weeks = aggregate(
        events.filter("created_at IS NOT NULL"),
        ["episode_id"],
        week_start=utc_week("max(created_at)"),
    )
    weekly_stats = aggregate(
        explode_player_appearances(games).join(game_weeks, "episode_id"),
        ["cohort_id", "model_name", "week_start"],
        games_played="count_if(opens_model)",
        player_appearances="count(*)",
        wins="count_if(is_winner)",
    )
    cumulative_window = "OVER (PARTITION BY cohort_id, model_name ORDER BY week_start)"
    return weekly_stats.selectExpr(
        "*",
        "wins / player_appearances AS win_rate",
        f"sum(games_played) {cumulative_window} AS cumulative_games",
        f"sum(wins) {cumulative_window} / sum(player_appearances) {cumulative_window} AS cumulative_win_rate",
    )


def dashboard_datasets(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Build a single dataset for the ``overall``, ``seats``, ``model_seats`` and ``pairs`` dashboard pages.

    Each row is one bar or cell on a page. ``sample_size`` is the denominator of its rates (games on the pairs page,
    player appearances elsewhere). Dimensions that a page does not use are null.
    """
    seat_metrics = [
        "player_appearances AS sample_size",
        "wins",
        "win_rate",
        "survival_rate",
    ]
    page_datasets = [
        model_overall_performance(games, min_games).selectExpr(
            "'overall' AS page",
            "cohort_id",
            "model_name",
            *seat_metrics,
            "eligible_for_ranking",
        ),
        seat_performance(games).selectExpr(
            "IF(model_name IS NULL, 'seats', 'model_seats') AS page",
            "cohort_id",
            "model_name",
            "seat_index",
            *seat_metrics,
            f"player_appearances >= {min_games:d} AS eligible_for_ranking",
        ),
        model_pair_performance(games, min_games).selectExpr(
            "'pairs' AS page",
            "cohort_id",
            "team",
            "model_a AS model_name",
            "model_b AS partner_model",
            "games_played AS sample_size",
            "wins",
            "win_rate",
            "eligible_for_ranking",
        ),
    ]
    dimensions = [
        "page",
        "cohort_id",
        "model_name",
        "partner_model",
        "team",
        "seat_index",
    ]
    return union_by_name(page_datasets).select(
        *dimensions,
        "sample_size",
        "wins",
        "win_rate",
        "survival_rate",
        "eligible_for_ranking",
    )
