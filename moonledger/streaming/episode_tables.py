"""Incrementally maintain per-game tables from a stream of bronze bundles.

A micro-batch inserts new games, replaces a game when a duplicate of its file arrives with a lexicographically smaller
path, and deletes a game when a conflicting file arrives. The cost of rewriting Parquet files would scale with table
size, so the tables use merge-on-read: a batch appends its new rows plus retractions for the games whose earlier rows
are obsolete, and readers filter those rows out. Write cost then scales with batch size, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from moonledger import schemas
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.session import run_concurrently
from moonledger.silver.tables import silver_tables
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.storage import VersionedTable, truncate_lineage
from moonledger.streaming.runner import run_available_now
from moonledger.timeline.assembly import TIMELINE, cluster_by_game, game_timeline

# One row whenever a batch contains a new content hash, or a lexicographically smaller path for an existing hash.
_LEDGER_SCHEMA = "episode_id bigint, source_sha256 string, source_path string, publishes boolean, withdraws boolean"
_RETRACTION_SCHEMA = "episode_id bigint, batch_id bigint"


class EpisodeTables:
    """A set of tables updated together, in which each game's rows derive from a single source file.

    Args:
        lakehouse: The lakehouse that stores the tables, their ledger and the streaming checkpoint.
        job_name: The name of the job's directory in the lakehouse.
        columns: The schema of each table, keyed by table name.
        transform: Converts bundles, at most one per game, into the rows of each table.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        job_name: str,
        columns: Mapping[str, Mapping[str, str]],
        transform: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> None:
        self._spark = lakehouse.spark
        self._home = f"{lakehouse.root}/live/{job_name}"
        self._columns = columns
        self._derive = transform
        self._ledger = VersionedTable(self._spark, f"{self._home}/ledger")
        self._withdrawals = VersionedTable(self._spark, f"{self._home}/withdrawals")
        self._tables = {
            name: VersionedTable(self._spark, f"{self._home}/{name}")
            for name in columns
        }

    def update(self, bundles: DataFrame) -> None:
        """Merge all unprocessed bundles from a stream."""
        run_available_now(
            self._spark,
            bundles.writeStream.foreachBatch(self.merge),
            f"{self._home}/progress",
        )

    def merge(self, bundles: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. This is idempotent, even after a partial failure."""
        if batch_id <= self._last_merged(*self._tables):
            return
        bundles.persist()
        try:
            self._ledger.append(self._changes(bundles, batch_id), batch_id)
            changes = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
                self._ledger.current()[batch_id]
            )
            derived_tables = self._derive(
                bundles.join(changes.filter("publishes"), "source_path", "left_semi")
            )
            appends = [(self._tables[name], df) for name, df in derived_tables.items()]
            appends.append(
                (self._withdrawals, changes.filter("withdraws").select("episode_id"))
            )
            jobs = [
                partial(table.append, _with_batch_id(df, batch_id), batch_id)
                for table, df in appends
            ]
            run_concurrently(self._spark, jobs)
        finally:
            bundles.unpersist()

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table as of its last merged batch.

        Retractions are rare and stored separately, so Spark can use their size to decide whether to broadcast them.
        """
        columns = self._columns[name]
        next_batch_id = self._last_merged(name) + 1
        rows = self._tables[name].read(
            schemas.to_ddl({**columns, "batch_id": "bigint"}), before=next_batch_id
        )
        retractions = self._withdrawals.read(_RETRACTION_SCHEMA, before=next_batch_id)
        latest_retractions = aggregate(
            retractions, ["episode_id"], void_before="max(batch_id)"
        )
        current_rows = rows.join(latest_retractions, "episode_id", "left").filter(
            "batch_id >= coalesce(void_before, 0)"
        )
        return current_rows.selectExpr(*columns)

    def status(self) -> DataFrame:
        """Return each game's status: ``published`` from its ``source_path``, or ``conflict`` if its sources differ."""
        games = aggregate(
            self._ledger.read(_LEDGER_SCHEMA),
            ["episode_id"],
            sources="count(DISTINCT source_sha256)",
            path="min(source_path)",
        )
        return games.selectExpr(
            "episode_id",
            "IF(sources = 1, 'published', 'conflict') AS status",
            "sources",
            "IF(sources = 1, path, NULL) AS source_path",
        )

    def compact(self) -> None:
        """Compact all merged batches into one write per table, dropping retracted rows. Run this between updates."""
        last_batch_id = self._last_merged(*self._tables)
        if last_batch_id != self._ledger.latest():
            raise ValueError(
                "The last batch was interrupted; finish it with another update first"
            )
        if len(self._withdrawals.current()) < 2:
            return
        for name, table in self._tables.items():
            table.replace(_with_batch_id(self.read(name), last_batch_id), last_batch_id)
        self._ledger.replace(self._ledger.read(_LEDGER_SCHEMA), last_batch_id)
        self._withdrawals.replace(
            self._withdrawals.read(_RETRACTION_SCHEMA).limit(0), last_batch_id
        )

    def _last_merged(self, *table_names: str) -> int:
        return min(
            table.latest()
            for table in (self._withdrawals, *map(self._tables.get, table_names))
        )

    def _changes(self, bundles: DataFrame, batch_id: int) -> DataFrame:
        """Compute a batch's ledger rows from its bundles and the earlier ledger rows of the affected games."""
        content_key = ["episode_id", "source_sha256"]
        incoming = bundles.selectExpr(*content_key, "source_path")
        existing = self._ledger.read(_LEDGER_SCHEMA, before=batch_id).selectExpr(
            *content_key, "source_path AS known_path"
        )
        # Populate the batch's cache with one scan. Two scans in one plan run concurrently and may each read the full source.
        affected = truncate_lineage(
            existing.join(
                incoming.select("episode_id").distinct(), "episode_id", "left_semi"
            )
        )
        min_path_exprs = {"source_path": "min(source_path)", "known": "min(known_path)"}
        sources = truncate_lineage(
            aggregate(
                union_by_name([incoming, affected]), content_key, **min_path_exprs
            )
        )
        games = aggregate(
            sources,
            ["episode_id"],
            publishes="count(*) = 1",
            withdraws="count(known) = 1",
        )
        return (
            sources.filter("known IS NULL OR source_path < known")
            .drop("known")
            .join(games, "episode_id")
        )


def live_silver(lakehouse: Lakehouse) -> EpisodeTables:
    """Return the four silver tables, maintained incrementally."""
    return EpisodeTables(
        lakehouse,
        "silver",
        schemas.SILVER,
        lambda bundles: silver_tables(bundles)._asdict(),
    )


def live_timeline(lakehouse: Lakehouse) -> EpisodeTables:
    """Return the ``game_timeline`` table, recomputed only for the games that a batch publishes."""
    return EpisodeTables(
        lakehouse, "timeline", {"game_timeline": TIMELINE}, _build_timeline_tables
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id:d}L AS batch_id")


def _build_timeline_tables(bundles: DataFrame) -> dict[str, DataFrame]:
    silver = silver_tables(bundles)
    timeline = game_timeline(silver.actions, silver.events, silver.players)
    return {"game_timeline": cluster_by_game(timeline)}
