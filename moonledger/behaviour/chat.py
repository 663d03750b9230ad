"""Chat transcripts and message statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.functions.json_values import extract_payload_fields
from moonledger.game import IS_PUBLIC_CHAT
from moonledger.operators.rows import aggregate, select_deduplicated, union_by_name
from moonledger.operators.sequences import Ordering
from moonledger.schemas import ACTION_KEY, EVENT_KEY
from moonledger.silver.roster import join_player_by_chunk
from moonledger.sources.storage import materialize_state

IS_MESSAGE = "action_type = 'ChatAction' AND message IS NOT NULL"

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def public_chat_transcript(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return each game's deduplicated public chat events, numbered in log order, with the speaker's model."""
    payload_expr = extract_payload_fields(
        "actor_id string, message string, mentioned_player_ids array<string>"
    )
    chat_events = events.filter(IS_PUBLIC_CHAT)
    messages = materialize_state(
        select_deduplicated(
            chat_events,
            EVENT_KEY,
            "day",
            "created_at",
            f"inline(array({payload_expr}))",
        )
    )
    with_speaker = join_player_by_chunk(
        messages, players, "actor_id", "model_name", "role", step="batch_index"
    )
    return (
        Ordering(["episode_id"], ["batch_index", "entry_index"])
        .number_rows(with_speaker, "line_number")
        .selectExpr(
            "episode_id",
            "line_number",
            "batch_index",
            "entry_index",
            "day",
            "created_at",
            "actor_id AS speaker_id",
            "model_name",
            "role",
            "message",
            "mentioned_player_ids",
        )
    )


def distinct_message_estimates(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate each model's distinct message count and the number of games it chatted in, using HyperLogLog sketches.

    The row with a null ``model_name`` merges the sketches of all models.
    """
    message_hashes = select_deduplicated(
        actions.filter(IS_MESSAGE),
        ACTION_KEY,
        "actor_id",
        "xxhash64(message) AS message_hash",
    )
    with_model = join_player_by_chunk(
        message_hashes,
        players.filter("model_name IS NOT NULL"),
        "actor_id",
        "model_name",
        how="inner",
    )
    per_model = aggregate(
        with_model,
        ["model_name"],
        messages="count(*)",
        texts=f"hll_sketch_agg(message_hash, {_HLL_LG_CONFIG_K})",
        games=f"hll_sketch_agg(episode_id, {_HLL_LG_CONFIG_K})",
    )
    overall = aggregate(
        per_model,
        [],
        messages="coalesce(sum(messages), 0)",
        texts="hll_union_agg(texts)",
        games="hll_union_agg(games)",
    )
    return union_by_name([per_model, overall]).selectExpr(
        "model_name",
        "messages",
        "least(hll_sketch_estimate(texts), messages) AS distinct_messages",
        "least(hll_sketch_estimate(games), messages) AS distinct_games",
    )


def frequent_messages(actions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return messages that make up at least ``min_share`` of all chat, with their exact counts.

    Messages are counted by hash. Text is joined back only for the frequent hashes (at most ``1 / min_share``).
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 1e-5 and 1, got {min_share}")
    messages = actions.filter(IS_MESSAGE).selectExpr(
        "*", "unhex(sha2(message, 256)) AS message_hash"
    )
    counts = aggregate(
        select_deduplicated(messages, ACTION_KEY, "message_hash"),
        ["message_hash"],
        estimated_count="count(*)",
    )
    total = aggregate(
        select_deduplicated(messages, ACTION_KEY), [], total="count(*)"
    ).scalar()
    frequent_hashes = counts.withColumn("total_messages", total).filter(
        f"estimated_count >= {min_share:f} * total_messages"
    )
    return (
        messages.join(F.broadcast(frequent_hashes), "message_hash")
        .select("message", *frequent_hashes.columns[1:])
        .distinct()
    )
