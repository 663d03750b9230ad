"""Tests for stopping, resuming and replaying the streaming jobs."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from moonledger import schemas
from moonledger.silver.tables import silver_tables
from moonledger.streaming.episode_tables import (
    EpisodeTables,
    live_silver,
    live_timeline,
)
from moonledger.streaming.summaries import update_event_activity, update_model_standings
from moonledger.streaming.telemetry import update_action_telemetry
from moonledger.timeline.assembly import game_timeline
from tests.support.compare import collect_rows
from tests.support.event_log import recorded
from tests.support.tables import (
    EXPORT_SCHEMAS,
    MONDAY,
    action,
    arrow_table,
    make_bundle,
    event,
    make_df,
    player,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to a table's folder and reads the folder as a new stream."""
    file_counter = itertools.count()

    def append_and_read_stream(table_name, *rows):
        folder = tmp_path / table_name
        folder.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(EXPORT_SCHEMAS[table_name], rows),
            folder / f"{next(file_counter)}.parquet",
        )
        return spark.readStream.schema(
            schemas.to_ddl(EXPORT_SCHEMAS[table_name])
        ).parquet(str(folder))

    return append_and_read_stream


def game(path, episode_id, content=""):
    players = [player(episode_id, "Ada", 0), player(episode_id, "Bo", 1, won=None)]
    return make_bundle(
        path,
        episode_id,
        content,
        players=players,
        actions=[action(episode_id, 0, 0, "Ada", "BidAction")],
    )


@pytest.mark.parametrize("compacting", [False, True])
def test_silver_upserts_and_deletes_across_restarts(lakehouse, deliver, compacting):
    def merge(*bundles):
        live_silver(lakehouse).update(deliver("episode_bundles", *bundles))
        return sorted(
            (row.episode_id, row.source_path)
            for row in live_silver(lakehouse).read("actions").collect()
        )

    assert merge(game("m1", 1), game("m2", 2), game("m3", 3)) == [
        (1, "m1"),
        (2, "m2"),
        (3, "m3"),
    ]
    assert merge(game("a1", 1), game("z2", 2), game("z3", 3, "edited")) == [
        (1, "a1"),
        (2, "m2"),
    ]
    if compacting:
        live_silver(lakehouse).compact()
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in live_silver(lakehouse).read("actions").inputFiles()
                }
            )
            == 2
        )
        assert len(lakehouse.superseded()) == 12
    assert merge() == [(1, "a1"), (2, "m2")]
    assert merge(game("a3", 3), game("z1", 1, "edited")) == [(2, "m2")]
    assert sorted(map(tuple, live_silver(lakehouse).status().collect())) == [
        (1, "conflict", 2, None),
        (2, "published", 1, "m2"),
        (3, "conflict", 2, None),
    ]


def test_merge_is_idempotent_after_partial_failure_or_replay(spark, lakehouse):
    def build_tables_with_failing_actions(bundles_df):
        tables = silver_tables(bundles_df)._asdict()
        return {
            **tables,
            "actions": tables["actions"].filter("assert_true(step_index < 0) IS NULL"),
        }

    def read_source_paths(table_name):
        return [
            row.source_path for row in live_silver(lakehouse).read(table_name).collect()
        ]

    first_batch_df, second_batch_df = (
        make_df(spark, "episode_bundles", [game(path, 1)]) for path in "ba"
    )
    live_silver(lakehouse).merge(first_batch_df, 0)
    with pytest.raises(PySparkException):
        EpisodeTables(
            lakehouse, "silver", schemas.SILVER, build_tables_with_failing_actions
        ).merge(second_batch_df, 1)
    assert (read_source_paths("episodes"), read_source_paths("actions")) == (
        ["a"],
        ["b"],
    )
    for _ in range(2):
        live_silver(lakehouse).merge(second_batch_df, 1)
        assert (read_source_paths("episodes"), read_source_paths("actions")) == (
            ["a"],
            ["a"],
        )


def test_merge_scans_existing_ledger_once(spark, lakehouse, tmp_path):
    silver = live_silver(lakehouse)
    silver.merge(make_df(spark, "episode_bundles", [game("b", 1)]), 0)
    with recorded(spark, tmp_path) as log:
        silver.merge(make_df(spark, "episode_bundles", [game("a", 1)]), 1)
    assert (
        log.plans().count(
            "ReadSchema: struct<episode_id:bigint,source_sha256:string,source_path:string>"
        )
        == 1
    )


def test_first_query_on_cached_batch_scans_it_once(spark, lakehouse, tmp_path_factory):
    timeline = live_timeline(lakehouse)
    for batch_id, path in enumerate("ba"):
        with recorded(spark, tmp_path_factory.mktemp("batch")) as log:
            timeline.merge(make_df(spark, "episode_bundles", [game(path, 1)]), batch_id)
        cache_scan_counts = (
            plan.count(") InMemoryTableScan")
            for plan in log.plans().split("== Physical Plan ==")
        )
        assert next(filter(None, cache_scan_counts)) == 1
    assert sorted(
        row.marker_kind for row in timeline.read("game_timeline").collect()
    ) == ["action", "roster", "roster"]


def test_merge_handles_duplicate_bundles_null_keys_and_empty_batch(spark, lakehouse):
    def make_bundle_without_hash(path):
        return {**game(path, 2), "source_sha256": None}

    # These invalid bundles are synthetic; ingestion always assigns a hash, an episode ID and a unique path.
    invalid_bundles = [
        game("m1", 1),
        game("m1", 1),
        make_bundle_without_hash("m2"),
        game(None, 3),
        game("m4", None),
    ]
    silver = live_silver(lakehouse)
    for batch_id, bundles in enumerate(
        [invalid_bundles, [], [make_bundle_without_hash("a2"), game("m3", 3)]]
    ):
        silver.merge(make_df(spark, "episode_bundles", bundles), batch_id)
    assert sorted(row.source_path for row in silver.read("actions").collect()) == [
        "a2",
        "m1",
        "m1",
        "m3",
    ]
    assert sorted(map(tuple, silver.status().collect())) == [
        (1, "published", 1, "m1"),
        (2, "conflict", 0, None),
        (3, "published", 1, "m3"),
    ]


def test_standings_deduplicate_bundles_across_restarts(lakehouse, deliver):
    def update_standings(*bundles):
        (row,) = update_model_standings(
            deliver("episode_bundles", *bundles), lakehouse
        ).collect()
        return row.player_appearances, row.games_played, row.wins

    assert update_standings(game("a", 1), game("b", 1)) == (2, 1, 1)
    assert update_standings(game("c", 1), game("d", 1, "edited")) == (4, 2, 2)


def test_activity_accepts_late_events_and_deduplicates_across_restarts(
    lakehouse, deliver
):
    def update_activity(*events):
        activity_df = update_event_activity(deliver("game_events", *events), lakehouse)
        return {
            row["hour_start"].year: (row["events"], row["error_events"])
            for row in collect_rows(activity_df)
        }

    early_event = event(1, 0, 0, None, {"has_error": True})
    latest_event = event(2, 0, 0, None, created_at=MONDAY.replace(year=2030))
    assert update_activity(early_event, latest_event) == {2026: (1, 1), 2030: (1, 0)}
    assert update_activity(early_event, event(1, 1, 0, None)) == {
        2026: (2, 1),
        2030: (1, 0),
    }


def test_telemetry_join_appends_each_match_once_regardless_of_arrival_order(
    lakehouse, deliver
):
    def update_telemetry(actions, events):
        telemetry_df = update_action_telemetry(
            deliver("game_actions", *actions),
            deliver("game_events", *events),
            lakehouse,
        )
        return sorted(
            (row.step_index, row.entry_index) for row in telemetry_df.collect()
        )

    action_rows = [action(1, step, 0, "Ada", "NoOpAction") for step in range(2)]
    event_rows = [
        event(1, step, entry, "no_op_action", {"actor_id": "Ada"})
        for step, entry in [(0, 0), (1, 0), (1, 1)]
    ]
    assert update_telemetry(action_rows[:1], event_rows[1:2]) == []
    assert update_telemetry(action_rows, event_rows[:2]) == [(0, 0), (1, 0)]
    assert update_telemetry(action_rows, event_rows) == [(0, 0), (1, 0), (1, 1)]
