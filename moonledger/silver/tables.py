"""Flatten bronze bundles into the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger import schemas
from moonledger.functions.timestamps import iso_timestamp
from moonledger.operators.expectations import Expectation
from moonledger.sources.tables import Silver

VALID_TIMESTAMP = Expectation(
    "valid_event_timestamp", "created_at IS NOT NULL OR created_at_raw IS NULL"
)

_DERIVED_COLUMNS = {
    "players": ["(is_alive_final AND is_winner) IS TRUE AS is_alive_winner"],
    "events": [f"{iso_timestamp('created_at_raw')} AS created_at"],
}


def silver_table(bundles: DataFrame, name: str) -> DataFrame:
    """Explode bundles into the rows of one silver table: ``episodes``, ``players``, ``actions`` or ``events``."""
    fields = [
        f"element.{column}"
        for column in schemas.RECORDS[name]
        if column != "episode_id"
    ]
    records_df = bundles.selectExpr(
        "episode_id", f"explode({name}) AS element"
    ).selectExpr("episode_id", *fields)
    return records_df.selectExpr("*", *_DERIVED_COLUMNS.get(name, []))


def silver_tables(bundles: DataFrame) -> Silver:
    """Build all four silver tables from the given bundles."""
    return Silver(*(silver_table(bundles, name) for name in Silver._fields))


def event_times(bundles: DataFrame) -> DataFrame:
    """Return the raw and parsed timestamp of every event without reading any other event fields."""
    raw_df = bundles.selectExpr(
        "source_path", "episode_id", "explode(events.created_at_raw) AS created_at_raw"
    )
    return raw_df.selectExpr("*", *_DERIVED_COLUMNS["events"])
