"""Predefined queries on model behaviour.

Each function takes a Spark session and a directory of exported tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.behaviour import chat, knowledge, usage, vote_graphs, votes
from moonledger.sources.tables import DataFolder


def model_usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token usage, reported cost and failures per model and action type."""
    data = DataFolder(spark, data_dir)
    return usage.model_usage_cost(data.actions, data.players)


def token_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-action token usage and cost for each model."""
    data = DataFolder(spark, data_dir)
    return usage.token_usage_quantiles(data.actions, data.players)


def public_chat_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's public chat transcript, one row per message."""
    data = DataFolder(spark, data_dir)
    return chat.public_chat_transcript(data.events, data.players)


def distinct_message_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct chat messages per model."""
    data = DataFolder(spark, data_dir)
    return chat.distinct_message_estimates(data.actions, data.players)


def frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that make up at least 0.5% of all chat."""
    return chat.frequent_messages(DataFolder(spark, data_dir).actions)


def vote_session_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally the votes in each voting session."""
    data = DataFolder(spark, data_dir)
    return votes.vote_session_tallies(data.actions, data.events)


def village_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each model's day votes target a werewolf."""
    data = DataFolder(spark, data_dir)
    return votes.village_vote_accuracy(data.actions, data.players)


def night_action_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's success rate for heals, inspections and attacks."""
    data = DataFolder(spark, data_dir)
    return votes.night_action_success(data.actions, data.events, data.players)


def player_knowledge_at_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the information available to the acting player before each action."""
    data = DataFolder(spark, data_dir)
    return knowledge.player_knowledge_at_action(data.actions, data.events)


def player_suspicion_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player suspicion scores using PageRank on each game's vote graph."""
    data = DataFolder(spark, data_dir)
    return vote_graphs.player_suspicion_rank(data.actions, data.players)


def voting_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players in each game who repeatedly vote for the same target."""
    data = DataFolder(spark, data_dir)
    return vote_graphs.voting_blocs(data.actions, data.players)
