"""Readers for the input tables."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moonledger import schemas
from moonledger.functions.expressions import identifier
from moonledger.operators.rows import ensure_parallelism


class Silver(NamedTuple):
    """The four silver tables."""

    episodes: DataFrame
    players: DataFrame
    actions: DataFrame
    events: DataFrame


def read_silver(spark: SparkSession, namespace: str) -> Silver:
    """Open the silver tables in ``catalog.schema``. Both names are quoted, never interpreted as SQL."""
    catalog, _, schema = namespace.partition(".")
    if not catalog or not schema or "." in schema:
        raise ValueError(
            f"The silver location must have the form catalog.schema, got {namespace!r}"
        )
    return Silver(
        *(spark.table(identifier(catalog, schema, name)) for name in Silver._fields)
    )


class DataFolder:
    """A directory of exported tables, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.path}/{table_name}.parquet"

    @cached_property
    def files(self) -> DataFrame:
        """The archive of episode files, one row per file."""
        return ensure_parallelism(self._read("episode_files", schemas.ARCHIVED_FILE))

    @cached_property
    def moderator_log(self) -> DataFrame:
        """Moderator wrappers stored before payloads were compacted."""
        return ensure_parallelism(self._read("moderator_log", schemas.WRAPPER))

    @cached_property
    def bundles(self) -> DataFrame:
        """The bronze bundles table, one row per ingested file."""
        return self._read("episode_bundles", schemas.BUNDLE)

    @cached_property
    def episodes(self) -> DataFrame:
        """The silver episodes table, one row per game."""
        return self._read("game_episodes", schemas.SILVER["episodes"])

    @cached_property
    def players(self) -> DataFrame:
        """The silver players table, one row per game and player."""
        return self._read("game_players", schemas.SILVER["players"])

    @cached_property
    def actions(self) -> DataFrame:
        """The silver actions table, one row per game, step and acting seat."""
        return self._read("game_actions", schemas.SILVER["actions"])

    @cached_property
    def events(self) -> DataFrame:
        """The silver events table, one row per game and position in the moderator log."""
        return self._read("game_events", schemas.SILVER["events"])

    @property
    def silver(self) -> Silver:
        """All four silver tables."""
        return Silver(self.episodes, self.players, self.actions, self.events)

    def _read(self, table_name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(
            self.location(table_name)
        )
