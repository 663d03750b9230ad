"""Incremental update whose cost scales with the new games only, unlike the full update, which processes all games."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from moonledger.session import run_concurrently
from moonledger.settings import DEFAULTS, Settings
from moonledger.silver.tables import silver_table
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.tables import Silver
from moonledger.streaming.episode_tables import live_silver, live_timeline
from moonledger.streaming.ingest import BronzeTable
from moonledger.streaming.summaries import update_event_activity, update_model_standings


def live_lakehouse(lakehouse: Lakehouse) -> Lakehouse:
    """Return the lakehouse for live tables, stored under the current bronze location so a full refresh resets them."""
    return Lakehouse(
        lakehouse.spark,
        f"{BronzeTable(lakehouse).location()}/derived",
        f"{lakehouse.prefix}live_",
    )


def run_live_update(
    source: str,
    lakehouse: Lakehouse,
    settings: Settings = DEFAULTS,
    compact: bool = False,
    subfolders: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Ingest new files and incrementally update the live silver, timeline, standings and activity tables.

    Tables published by the full update are not modified. If ``compact`` is set, the small writes from earlier runs
    are compacted after the update.
    """
    bronze = BronzeTable(lakehouse)
    bronze.update(source, settings, subfolders=subfolders)
    live = live_lakehouse(lakehouse)
    silver = live_silver(live)
    timeline = live_timeline(live)
    standings_df, activity_df, _, _ = run_concurrently(
        lakehouse.spark,
        [
            partial(update_model_standings, bronze.stream(), live),
            partial(
                update_event_activity, silver_table(bronze.stream(), "events"), live
            ),
            partial(silver.update, bronze.stream()),
            partial(timeline.update, bronze.stream()),
        ],
    )
    if compact:
        run_concurrently(lakehouse.spark, [silver.compact, timeline.compact])
    return {
        **{name: silver.read(name) for name in Silver._fields},
        "game_timeline": timeline.read("game_timeline"),
        "model_standings": standings_df,
        "event_activity": activity_df,
    }
