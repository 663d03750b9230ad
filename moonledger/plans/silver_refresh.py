"""Rebuild the silver tables from bronze."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from moonledger.plans.results import PublishResult, publish_gated
from moonledger.settings import DEFAULTS, Settings
from moonledger.silver.selection import (
    ONE_SOURCE,
    select_source_bundles,
    find_excluded_sources,
)
from moonledger.silver.tables import VALID_TIMESTAMP, event_times, silver_table
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.storage import truncate_lineage

SILVER_TABLES = {
    "episodes": "One row per game: its rules, its outcome and the file it came from.",
    "players": "One row per game and player, in the seat and role that the observations show.",
    "actions": "One row per game, step and acting seat. Prompts and completions stay in the archived file.",
    "events": "One row per entry of a game's moderator log, with a compacted payload.",
}


def refresh_silver(
    bundles: DataFrame,
    lakehouse: Lakehouse,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = tuple(SILVER_TABLES),
) -> PublishResult:
    """Validate the bundles, then replace the silver tables with the records from one source per game.

    Duplicate and conflicting sources are listed in ``quarantine.bundles``. Unparseable event timestamps are listed in
    ``quarantine.event_times``, but their rows remain in silver. In strict mode, a conflict or an unparseable timestamp
    fails the job before any silver table is replaced.
    """
    excluded_df = truncate_lineage(find_excluded_sources(bundles))
    selected_df = select_source_bundles(bundles, excluded_df)
    gates = [
        partial(
            lakehouse.quarantine, "bundles", excluded_df, [ONE_SOURCE], settings.strict
        )
    ]
    if "events" in tables:
        invalid_times_df = event_times(selected_df).filter(VALID_TIMESTAMP.broken)
        gates.append(
            partial(
                lakehouse.quarantine,
                "event_times",
                invalid_times_df,
                [VALID_TIMESTAMP],
                settings.strict,
            )
        )

    def write_table(name: str) -> dict[str, DataFrame]:
        return {
            name: lakehouse.replace(
                "silver", name, silver_table(selected_df, name), SILVER_TABLES[name]
            )
        }

    return publish_gated(
        lakehouse.spark,
        gates,
        [partial(write_table, name) for name in tables],
        settings.strict,
    )
