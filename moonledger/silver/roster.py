"""Joins that look up player attributes by player ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.operators.rows import join_salted, select_deduplicated
from moonledger.operators.sequences import get_chunk_size
from moonledger.schemas import PLAYER_KEY


def join_player(
    df: DataFrame,
    players: DataFrame,
    id_column: str,
    *attributes: str,
    how: str = "left",
) -> DataFrame:
    """Add player attributes by joining on ``episode_id`` and the player ID in ``id_column``.

    Intended for data aggregated to a few rows per player. For actions or events, see :func:`join_player_by_chunk`.
    """
    return df.join(
        _roster(players, id_column, attributes), ["episode_id", id_column], how
    )


def join_player_by_chunk(
    log_df: DataFrame,
    players: DataFrame,
    id_column: str,
    *attributes: str,
    how: str = "left",
    step: str = "step_index",
) -> DataFrame:
    """Like :func:`join_player`, but salted for actions or events, where one very long game can skew the join key."""
    return join_by_chunk(
        log_df,
        _roster(players, id_column, attributes),
        ["episode_id", id_column],
        how,
        step,
    )


def join_by_chunk(
    log_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    step: str = "step_index",
) -> DataFrame:
    """Join log rows to a per-game lookup, salting by step chunk and replicating lookup rows to chunks that need them."""
    return join_salted(
        log_df,
        lookup_df,
        keys,
        f"{step} DIV {get_chunk_size(log_df.sparkSession)}",
        how,
    )


def _roster(
    players: DataFrame, id_column: str, attributes: tuple[str, ...]
) -> DataFrame:
    return select_deduplicated(players, PLAYER_KEY, *attributes).withColumnRenamed(
        "player_id", id_column
    )
