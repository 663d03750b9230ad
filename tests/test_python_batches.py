"""Tests that Python worker batches are limited to a few megabytes regardless of task size, using synthetic files."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moonledger.bronze import moderator_log
from moonledger.session import limit_arrow_batches
from moonledger.sources import landing
from tests.support.episode_files import write_landing_file, wrapper

ROWS = 40
ROW_BYTES = 500_000
MOST_BYTES = 5_000_000
LONG_EVENT = wrapper("dict", event_name="discussion", data={"message": "x" * ROW_BYTES})


@pytest.fixture
def session(spark):
    """Return a new session without any Arrow batch size limit set by an earlier job."""
    return spark.newSession()


def test_archive_is_restored_in_small_batches(session, tmp_path, monkeypatch):
    original_write_files = landing._write_files

    def write_with_size_check(folder, batches):
        for batch in batches:
            assert batch.nbytes < MOST_BYTES
            yield from original_write_files(folder, [batch])

    monkeypatch.setattr(landing, "_write_files", write_with_size_check)
    columns = (
        "concat(id, '.json') AS path",
        f"binary(rpad(id, {ROW_BYTES}, ' ')) AS content",
    )
    landing.restore_files(
        session.range(ROWS, numPartitions=1).selectExpr(*columns), tmp_path
    )
    restored = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert restored == {f"{i}.json": str(i).ljust(ROW_BYTES) for i in range(ROWS)}


def test_existing_arrow_batch_limit_is_preserved(session):
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "123456")
    limit_arrow_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "123456"


def test_stored_wrappers_are_compacted_in_small_batches(session, monkeypatch):
    @F.arrow_udf("string")
    def batch_bytes(payloads: pa.Array) -> pa.Array:
        return pa.array([str(payloads.nbytes)] * len(payloads), payloads.type)

    monkeypatch.setattr(
        moderator_log, "compact_payload", lambda column, _: batch_bytes(column)
    )
    log_rows = [
        {"episode_id": i, "batch_index": 0, "entry_index": 0, **LONG_EVENT}
        for i in range(ROWS)
    ]
    migrated_df = moderator_log.migrate_wrappers(
        session.createDataFrame(pa.Table.from_pylist(log_rows)).coalesce(1)
    )
    sizes = [size for (size,) in migrated_df.selectExpr("bigint(data_json)").collect()]
    assert len(sizes) == ROWS and ROW_BYTES < max(sizes) < MOST_BYTES


def test_landing_files_are_read_in_small_batches(tmp_path):
    files = [
        {"path": f"{i}.json", "content": b"%d" % i + b" " * ROW_BYTES}
        for i in range(ROWS)
    ]
    for file in files:
        write_landing_file(tmp_path, **file)
    batches = list(
        landing._read_files(
            tmp_path.as_uri(), [pa.RecordBatch.from_pylist(files).select(["path"])]
        )
    )
    assert max(batch.nbytes for batch in batches) < MOST_BYTES
    assert pa.Table.from_batches(batches).to_pylist() == files
