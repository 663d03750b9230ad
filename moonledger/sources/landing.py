"""Access to the landing folder, where each finished game arrives as one JSON file.

Executors list and read files through PyArrow's file systems. Spark's built-in file readers would skip empty files and
names that start with ``_`` or ``.``, fail on names containing a colon, and hold every path in driver memory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from moonledger.operators.rows import union_by_name
from moonledger.session import ARROW_BATCH_BYTES, limit_arrow_batches
from moonledger.sources.storage import Folder, truncate_lineage

IS_EPISODE_FILE = "endswith(path, '.json')"

_FOLDERS_PER_TASK = 256
_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_FILE_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


def list_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ()
) -> DataFrame:
    """Recursively list the relative ``path`` of every file in a folder, optionally restricted to ``subfolders``.

    Each task lists a bounded number of folders and returns the rest, which are repartitioned for the next iteration.
    """
    root = Folder(spark, folder).path
    num_partitions = spark.sparkContext.defaultParallelism
    prefixes = {
        _safe_join_path("/landing", name).removeprefix("/landing/") + "/"
        for name in subfolders
    } or {""}
    root_prefixes = [
        prefix
        for prefix in sorted(prefixes)
        if not any(map(prefix.startswith, prefixes - {prefix}))
    ]
    pending_df = spark.createDataFrame(pa.table({"path": root_prefixes}))
    file_dfs = []
    while True:
        entries_df = truncate_lineage(
            pending_df.mapInArrow(
                partial(_list_folders, root), "path string, is_folder boolean"
            )
        )
        file_dfs.append(entries_df.filter("NOT is_folder").select("path"))
        if entries_df.filter("is_folder").isEmpty():
            return union_by_name(file_dfs)
        pending_df = entries_df.filter("is_folder").repartition(num_partitions, "path")


def fetch_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``path`` and raw ``content`` for a batch or stream of relative paths, skipping missing files."""
    spark = paths_df.sparkSession
    repartitioned_df = paths_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, Folder(spark, folder).path), "path string, content binary"
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the relative ``path`` and raw ``content`` of every file in a folder, regardless of its name."""
    return fetch_files(list_files(spark, folder), folder)


def restore_files(archive_df: DataFrame, folder: str | None = None) -> str:
    """Extract an archive table of ``path`` and ``content`` into a landing folder (a new one by default).

    Executors write each file under a temporary name and rename it once complete, so task retries are safe.
    """
    spark = archive_df.sparkSession
    limit_arrow_batches(spark)
    target = Folder(spark, folder) if folder else Folder.scratch(spark, "landing")
    target.create()
    written_df = archive_df.select("path", "content").mapInArrow(
        partial(_write_files, target.path), "path string"
    )
    written_df.write.format("noop").mode("append").save()
    return target.path


def resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified folder URI to a PyArrow file system and path, for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _safe_join_path(root: str, path: str) -> str:
    target = posixpath.normpath(posixpath.join(root, path))
    if not target.startswith(f"{root}/"):
        raise ValueError(f"The path {path!r} leads out of the landing folder")
    return target


def _list_folders(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    pending = [path for batch in batches for path in batch["path"].to_pylist()]
    for _ in range(len(pending) + _FOLDERS_PER_TASK):
        if not pending:
            return
        entries = fs.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/{pending.pop()}", allow_not_found=True)
        )
        pending += [
            entry.path[len(root) + 1 :]
            for entry in entries
            if entry.type == pyarrow.fs.FileType.Directory
        ]
        paths = [entry.path[len(root) + 1 :] for entry in entries if entry.is_file]
        yield pa.record_batch([paths, [False] * len(paths)], _ENTRY_SCHEMA)
    yield pa.record_batch([pending, [True] * len(pending)], _ENTRY_SCHEMA)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    rows, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with suppress(FileNotFoundError), fs.open_input_file(
            f"{root}/{path}"
        ) as stream:
            rows.append({"path": path, "content": stream.read()})
            batch_bytes += len(rows[-1]["content"])
        if batch_bytes >= ARROW_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target = _safe_join_path(root, path)
            fs.create_dir(posixpath.dirname(target))
            temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, target)
        yield batch.select(["path"])
