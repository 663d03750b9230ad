"""Run streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from moonledger.session import overridden_conf

_START_LOCK = threading.Lock()

# A plain rename is atomic on a mounted file system. Spark's default manager spawns several processes per rename.
_POSIX_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    conf: Mapping[str, object] | None = None,
) -> None:
    """Process all available data in micro-batches, checkpointing to ``checkpoint_path``."""
    query_conf = {
        **(_POSIX_CHECKPOINT_CONF if checkpoint_path.startswith("file:") else {}),
        **(conf or {}),
    }
    # A streaming query copies the session config when it starts, so the overrides are only needed during startup.
    with _START_LOCK, overridden_conf(spark, query_conf):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stateful_conf(spark: SparkSession) -> dict[str, object]:
    """Return the Spark config for a stateful streaming query.

    These jobs accept arbitrarily late data, so they have no watermark and their state grows with the data; RocksDB
    keeps it on disk instead of on the heap. The number of state partitions is fixed by the query's first run: one per
    core, unless overridden by ``spark.moonledger.state_partitions``.
    """
    default_partitions = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": spark.conf.get(
            "spark.moonledger.state_partitions", default_partitions
        ),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
