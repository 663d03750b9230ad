from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from moonledger.sources.storage import (
    Folder,
    VersionedTable,
    materialize_state,
    get_checkpoint_dir,
    staging,
)


def create_session(master, checkpoint_dir=None):
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_session("yarn"))
    cluster_session = create_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_local_session_gets_default_checkpoint_dir():
    local_session = create_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert Folder.scratch(spark, "trial").path.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/trial-"
    )


def test_versioned_table_accumulates_appends_until_replaced(spark, tmp_path):
    def read_ids(**options):
        return sorted(row.id for row in table.read("id bigint", **options).collect())

    table = VersionedTable(spark, tmp_path / "numbers")
    assert read_ids() == []
    for version in (0, 1, 1, 0):
        table.append(spark.range(version, version + 1), version)
    assert (read_ids(), read_ids(before=1)) == ([0, 1], [0])
    table.replace(spark.range(7, 8))
    table.append(spark.range(9, 10), 3)
    assert (read_ids(), len(table.superseded())) == ([7, 9], 2)


def test_staged_files_are_deleted_on_exit_and_materialized_state_remains(spark):
    with staging(spark, "trial") as stage:
        staged_df = stage(spark.range(100).selectExpr("id % 3 AS rest").distinct())
        materialized_df = materialize_state(staged_df)
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert sorted(row.rest for row in materialized_df.collect()) == [0, 1, 2]
