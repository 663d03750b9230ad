"""Storage on the cluster's shared file system. Nothing is overwritten, and a run deletes only its own scratch data."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from moonledger.session import overridden_conf

Stage = Callable[[DataFrame], DataFrame]

_ATTEMPT_GLOB = "[0-9]*-*-*"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moonledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    # Aliasing gives the columns new expression IDs, so the result can be joined back to its source unambiguously.
    return df.toDF(*df.columns).checkpoint()


def materialize_state(df: DataFrame) -> DataFrame:
    """Like :func:`truncate_lineage`, but write to Parquet, for loop state that is self-joined on each iteration.

    A checkpoint inherits its plan's size estimate, which the self-join would square on every iteration until query
    planning alone takes hours. A table read back from storage reports its actual size.
    """
    return _write_and_reload(df, Folder.scratch(df.sparkSession, "state"))


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like :func:`materialize_state` for multi-step jobs. Its staging tables are deleted on exit.

    Each step's shuffle files are cleaned up as soon as its table is written.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with Folder.temporary(spark, label) as folder, overridden_conf(spark, cleanup_conf):
        yield lambda df: _write_and_reload(df, folder)


def _write_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    location = f"{folder.path}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Folder:
        """Create a scratch folder in the checkpoint directory. It is deleted when the application exits."""
        folder = cls(spark, f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}")
        folder.create()
        folder._files.deleteOnExit(folder._path_class(folder.path))
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, label: str) -> Iterator[Folder]:
        """Yield a scratch folder that is deleted when the context exits."""
        folder = cls.scratch(spark, label)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path_class(folder.path), True)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_class(self.path))

    def holds(self, name: str) -> bool:
        """Return whether a relative path exists."""
        return self._files.exists(self._path_class(f"{self.path}/{name}"))

    def note(self, name: str, text: str = "") -> None:
        """Write a small text file in the folder, unless it already exists."""
        if not self.holds(name):
            with closing(
                self._files.create(self._path_class(f"{self.path}/{name}"), False)
            ) as stream:
                stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        with closing(
            self._files.open(self._path_class(f"{self.path}/{name}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._files.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )


class VersionedTable:
    """A table stored as numbered versions, each either an append or a full snapshot that supersedes earlier ones.

    Each write attempt uses its own folder and is committed once Spark writes its ``_SUCCESS`` marker. An interrupted
    attempt is therefore invisible to readers and can be retried without cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._format = file_format
        self._options = options or {}
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self.current(), default=-1)

    def current(self, before: float = math.inf) -> dict[int, str]:
        """Return the locations, keyed by version, of the writes that make up the table prior to version ``before``."""
        attempts = [
            marker.removesuffix("/_SUCCESS")
            for marker in self._folder.glob(f"{_ATTEMPT_GLOB}/_SUCCESS")
        ]
        locations: dict[int, str] = {}
        for attempt in attempts:
            version, write_mode, _ = attempt.split("-")
            if int(version) < before:
                if write_mode == "whole":
                    locations.clear()
                locations[int(version)] = f"{self._folder.path}/{attempt}"
        return locations

    def superseded(self) -> list[str]:
        """List the folders of superseded versions and abandoned attempts, which new readers will not access."""
        current = self.current()
        attempts = (
            name
            for name in self._folder.glob(_ATTEMPT_GLOB)
            if int(name.split("-")[0]) <= max(current, default=-1)
        )
        return sorted(
            {f"{self._folder.path}/{name}" for name in attempts} - set(current.values())
        )

    def read(self, schema: str, before: float = math.inf) -> DataFrame:
        """Read the table as it was prior to version ``before``."""
        locations = self.current(before).values()
        if not locations:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.load(
            list(locations), self._format, schema, **self._options
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows as ``version``, skipping the write if that version or a later one is already committed."""
        if version > self.latest():
            self._write(df, version, "added")

    def replace(self, df: DataFrame, version: int | None = None) -> str:
        """Write a full snapshot as ``version`` (the next version by default) and return its location."""
        return self._write(
            df, self.latest() + 1 if version is None else version, "whole"
        )

    def _write(self, df: DataFrame, version: int, write_mode: str) -> str:
        location = (
            f"{self._folder.path}/{version:08d}-{write_mode}-{uuid.uuid4().hex[:8]}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self._options).save(location, self._format)
        return location


def find_versioned_tables(root: Folder, pattern: str) -> list[str]:
    """Return the relative paths that match a glob pattern and contain a committed write."""
    return sorted(
        {
            path.rsplit("/", 2)[0]
            for path in root.glob(f"{pattern}/{_ATTEMPT_GLOB}/_SUCCESS")
        }
    )
