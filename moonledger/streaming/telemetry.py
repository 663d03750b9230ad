"""Match actions to the events that log them with a stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.schemas import ACTION_KEY, EVENT_KEY
from moonledger.sources.lakehouse import Lakehouse
from moonledger.streaming.runner import run_available_now, stateful_conf
from moonledger.timeline.matching import (
    MATCH_KEY,
    actions_with_signature,
    events_with_signature,
)

ACTION_INPUT = (*ACTION_KEY, "action_type", "actor_id", "target_id", "message")
EVENT_INPUT = (
    *EVENT_KEY,
    "event_name",
    "data_type",
    "detailed_phase",
    "data_json",
    "created_at",
)


def update_action_telemetry(
    actions: DataFrame, events: DataFrame, lakehouse: Lakehouse
) -> DataFrame:
    """Append new action-event matches to ``silver.action_telemetry`` and return the table.

    Either side of the join may arrive arbitrarily late. The state store holds keys and hashes, never message text, and
    both inputs are deduplicated before the join to prevent fan-out from duplicates.
    """
    unique_actions = actions_with_signature(actions, "action_type").dropDuplicates(
        list(ACTION_KEY)
    )
    unique_events = (
        events_with_signature(events)
        .drop("detailed_phase")
        .dropDuplicates(["episode_id", "step_index", "entry_index"])
    )
    matches = unique_actions.join(unique_events, MATCH_KEY).select(
        *ACTION_KEY, "entry_index", "action_type", "data_type", "created_at"
    )

    spark = lakehouse.spark
    base_path = f"{lakehouse.root}/live/action_telemetry"
    writer = matches.writeStream.format("parquet").option("path", f"{base_path}/data")
    run_available_now(spark, writer, f"{base_path}/progress", stateful_conf(spark))
    comment = "Each action with every event that logs it."
    lakehouse.register(
        "silver", "action_telemetry", f"{base_path}/data", matches.schema, comment
    )
    return spark.table(lakehouse.table_name("silver", "action_telemetry"))
