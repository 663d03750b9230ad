"""Query entry points that fit statistical and ML models.

Each function takes a SparkSession and a directory of exported tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.estimation import (
    bootstrap,
    classifiers,
    costs,
    ratings,
    styles,
    survival,
)
from moonledger.gold.cohorts import cohort_games
from moonledger.sources.tables import DataFolder


def role_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for each model and role."""
    data = DataFolder(spark, data_dir)
    return survival.role_survival_curves(cohort_games(data.episodes, data.players))


def state_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the village win probability by number of living wolves and villagers."""
    data = DataFolder(spark, data_dir)
    return survival.state_win_probability(cohort_games(data.episodes, data.players))


def model_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's strength, adjusted for teammates, opponents and side."""
    data = DataFolder(spark, data_dir)
    return ratings.model_strength_ratings(cohort_games(data.episodes, data.players))


def win_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's win rate."""
    data = DataFolder(spark, data_dir)
    return bootstrap.win_rate_bootstrap(cohort_games(data.episodes, data.players))


def wolf_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each player is to be a wolf based on their public behaviour."""
    data = DataFolder(spark, data_dir)
    return classifiers.wolf_detection_model(data.actions, data.players)


def game_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the village win probability for each game after its first day."""
    data = DataFolder(spark, data_dir)
    return classifiers.game_winner_model(cohort_games(data.episodes, data.players))


def action_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's token prices and the cost of its unpriced actions."""
    data = DataFolder(spark, data_dir)
    return costs.action_cost_model(data.actions, data.players)


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player in each game to one of five play style clusters."""
    data = DataFolder(spark, data_dir)
    return styles.play_style_clusters(data.actions, data.players)
