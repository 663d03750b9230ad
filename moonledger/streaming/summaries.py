"""Streaming aggregations that deduplicate their input and accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.json_values import extract_payload_fields
from moonledger.functions.timestamps import utc_hour
from moonledger.game import IS_COMPLETED
from moonledger.operators.rows import aggregate
from moonledger.schemas import EVENT_KEY
from moonledger.sources.lakehouse import Lakehouse
from moonledger.streaming.runner import run_available_now, stateful_conf

STANDINGS_INPUT = ("source_sha256", "episodes", "players")
ACTIVITY_INPUT = (*EVENT_KEY, "event_name", "public", "data_json", "created_at")


def update_model_standings(bundles: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Update ``gold.model_standings`` from a stream of bundles and return the table.

    The standings are provisional: conflicting files for one game are each counted, and all cohorts are pooled.
    """
    episodes = bundles.selectExpr(
        "source_sha256 AS content", "players", "inline(slice(episodes, 1, 1))"
    )
    seats_expr = "transform(players, p -> struct(struct(p.model_name, p.team) AS side, p.is_winner, p.is_alive_final))"
    games = (
        episodes.filter(IS_COMPLETED)
        .selectExpr("content", f"{seats_expr} AS seats")
        .dropDuplicates(["content"])
    )
    appearances = games.selectExpr(
        "seats", "posexplode(seats) AS (place, seat)"
    ).selectExpr(
        "seat.side.*",
        "seat.*",
        "array_position(seats.side, seat.side) = place + 1 AS opens_game",
    )
    standings = aggregate(
        appearances.filter("model_name IS NOT NULL AND team IS NOT NULL"),
        ["model_name", "team"],
        player_appearances="count(*)",
        games_played="count_if(opens_game)",
        wins="count_if(is_winner)",
        survivors="count_if(is_alive_final)",
        win_rate="count_if(is_winner) / count(*)",
    )
    return _overwrite_each_batch(
        standings,
        lakehouse,
        "model_standings",
        "Provisional wins and survival per model and team.",
    )


def update_event_activity(events: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Update ``gold.event_activity`` (counts per UTC hour and event name) from a stream and return the table."""
    timestamped_events = events.filter("created_at IS NOT NULL").selectExpr(
        *EVENT_KEY,
        "event_name",
        "public",
        "created_at",
        f"{extract_payload_fields('has_error boolean')}.has_error AS has_error",
    )
    activity = aggregate(
        timestamped_events.dropDuplicates(list(EVENT_KEY)).selectExpr(
            "*", f"{utc_hour('created_at')} AS hour_start"
        ),
        ["hour_start", "event_name"],
        events="count(*)",
        public_events="count_if(public)",
        error_events="count_if(has_error)",
        latest_at="max(created_at)",
    )
    return _overwrite_each_batch(
        activity,
        lakehouse,
        "event_activity",
        "Play and agent failures per hour of event time.",
    )


def _overwrite_each_batch(
    aggregates: DataFrame, lakehouse: Lakehouse, table_name: str, comment: str
) -> DataFrame:
    """Overwrite a small gold table with a stream's complete-mode output after each batch. The write is idempotent."""

    def write_batch(batch_df: DataFrame, _batch_id: int | None = None) -> DataFrame:
        return lakehouse.replace("gold", table_name, batch_df, comment)

    spark = lakehouse.spark
    writer = aggregates.writeStream.outputMode("complete").foreachBatch(write_batch)
    run_available_now(
        spark,
        writer,
        f"{lakehouse.root}/live/{table_name}/progress",
        stateful_conf(spark),
    )
    if lakehouse.has("gold", table_name):
        return lakehouse.read("gold", table_name)
    return write_batch(spark.createDataFrame([], aggregates.schema))
