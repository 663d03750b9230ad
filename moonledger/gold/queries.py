"""Predefined performance queries.

Each function takes a Spark session and a directory of exported tables, and returns the result as a DataFrame. Queries
that publish a table write it to a new lakehouse in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.gold import cohorts, dashboard, models, teams, validation
from moonledger.gold.cohorts import cohort_games
from moonledger.plans.gold_refresh import admit_games, refresh_performance
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.storage import truncate_lineage
from moonledger.sources.tables import DataFolder


def validated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver player record with its failed expectations."""
    data = DataFolder(spark, data_dir)
    return validation.validated_players(data.episodes, data.players)


def game_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver-to-gold quality checks and return the accepted games with their cohorts."""
    data = DataFolder(spark, data_dir)
    games, _ = admit_games(data.episodes, data.players, Lakehouse.temporary(spark))
    return cohorts.game_cohorts(games)


def model_role_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish win and survival metrics per model and role."""
    return _refresh_gold_table(spark, data_dir, "model_role_performance")


def model_overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish overall performance metrics per model."""
    return _refresh_gold_table(spark, data_dir, "model_overall_performance")


def team_episode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one result per team and game."""
    return _refresh_gold_table(spark, data_dir, "team_episode_results")


def model_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish team win rates per model."""
    return _refresh_gold_table(spark, data_dir, "model_team_performance")


def model_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish team win rates per pair of models on the same team."""
    return _refresh_gold_table(spark, data_dir, "model_pair_performance")


def team_lineup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish win rates per exact lineup."""
    return _refresh_gold_table(spark, data_dir, "team_lineup_performance")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models in each cohort, ranking those that meet the minimum game count."""
    data = DataFolder(spark, data_dir)
    games = truncate_lineage(cohort_games(data.episodes, data.players))
    return dashboard.model_leaderboard(models.model_overall_performance(games), games)


def seat_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and survival metrics by seat position."""
    data = DataFolder(spark, data_dir)
    return dashboard.seat_performance(cohort_games(data.episodes, data.players))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head results for models on opposing teams (village vs. wolves)."""
    data = DataFolder(spark, data_dir)
    return dashboard.model_head_to_head(cohort_games(data.episodes, data.players))


def pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model pair's win rate with the two models' individual win rates."""
    data = DataFolder(spark, data_dir)
    games = truncate_lineage(cohort_games(data.episodes, data.players))
    model_performance = teams.model_team_performance(teams.team_episode_results(games))
    return dashboard.pair_synergy(
        teams.model_pair_performance(games), model_performance
    )


def model_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's weekly win rate and cumulative record."""
    data = DataFolder(spark, data_dir)
    return dashboard.model_weekly_trend(
        cohort_games(data.episodes, data.players), data.events
    )


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets for the overall, seat and pair pages of a performance dashboard."""
    data = DataFolder(spark, data_dir)
    return dashboard.dashboard_datasets(
        truncate_lineage(cohort_games(data.episodes, data.players))
    )


def _refresh_gold_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    return refresh_performance(
        data.episodes, data.players, lakehouse, tables=[table_name]
    ).tables[table_name]
