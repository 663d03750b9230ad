"""Ingestion and end-to-end update tests using synthetic files in a real landing folder."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from moonledger.cli import main
from moonledger.plans.queries import lakehouse_refresh
from moonledger.plans.update import table_inventory, last_update_state, run_update
from moonledger.settings import Settings
from moonledger.sources import landing as landing_folder
from moonledger.sources.landing import list_files, read_files, restore_files
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.episode_files import (
    make_document,
    edited,
    encoded,
    write_landing_file,
    make_long_game,
)
from tests.support.tables import export, make_df

STRICT_SETTINGS = Settings(strict=True)
WRONG_ACTOR_EPISODE = edited("steps/2/1/action/kwargs/actor_id", "Bo")


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone é"
    folder.mkdir()
    return folder


def get_stored_bundles(bronze):
    return sorted(
        (row.source_path, row.episode_id, row.update_number)
        for row in bronze.bundles().collect()
    )


def test_list_files_finds_all_files_across_multiple_tasks(spark, landing, monkeypatch):
    monkeypatch.setattr(landing_folder, "_FOLDERS_PER_TASK", 2)
    paths = [f"{month}/{day}/game.json" for month in range(5) for day in range(6)]
    for path in paths:
        write_landing_file(landing, path, b"")
    assert sorted(row.path for row in list_files(spark, landing).collect()) == paths


def test_update_rebuilds_only_layers_with_changed_input_or_settings(lakehouse, landing):
    def update(settings=Settings()):
        """Run an update and return the row counts and the layers that received a new table version."""
        root = Path(lakehouse.root.removeprefix("file:"))
        existing_versions = set(root.glob("*/*/*-whole-*"))
        rows = table_inventory(
            lakehouse, run_update(landing, lakehouse, settings)
        ).collect()
        written_layers = {
            path.parts[-3]
            for path in set(root.glob("*/*/*-whole-*")) - existing_versions
        }
        return {row.dataset: row.row_count for row in rows}, written_layers

    assert last_update_state(lakehouse) is None
    write_landing_file(landing, "1.json", make_document(1))
    initial_counts, all_layers = update()
    assert all(initial_counts.values()) and all_layers == {
        "silver",
        "gold",
        "quarantine",
    }
    assert update() == (initial_counts, set())
    assert update(Settings(min_games=1)) == (initial_counts, {"gold", "quarantine"})
    with pytest.raises(FileNotFoundError):
        run_update(landing / "nowhere", lakehouse)
    assert update(Settings(min_games=1)) == (initial_counts, all_layers)
    write_landing_file(landing, "copy.json", make_document(1))
    assert update(Settings(min_games=1)) == (
        {**initial_counts, "bundles": 2},
        all_layers,
    )
    assert last_update_state(lakehouse) == "succeeded"


def test_update_processes_five_megabyte_game_end_to_end(
    lakehouse, landing, caplog, capsys
):
    assert (
        write_landing_file(
            landing, "long.json", make_long_game(steps=60, prompt_chars=25_000)
        )
        .stat()
        .st_size
        > 5_000_000
    )
    layers = run_update(landing, lakehouse, STRICT_SETTINGS)
    assert (
        "rule key 'night_vote_protocol' never occurs" in caplog.text
        and "actTimeout" not in caplog.text
    )
    assert (
        layers["silver"]
        .tables["events"]
        .selectExpr("sum(length(data_json))")
        .first()[0]
        < 10_000
    )
    chat_df = layers["gold"].tables["game_timeline"].filter("step_index >= 3")
    assert [
        tuple(row) for row in chat_df.groupBy("timestamp_status").count().collect()
    ] == [("Matched action event", 60)]

    assert (
        main(
            [
                "timeline",
                "--lakehouse",
                lakehouse.root,
                "--episode",
                "1",
                "--full",
                "--rows",
                "99",
            ]
        )
        == 0
    )
    reasoning = chat_df.first().reasoning
    assert len(reasoning) > 1000 and reasoning in capsys.readouterr().out


def test_cli_commands(spark, lakehouse, landing, tmp_path, capsys):
    def run_cli(command, *options):
        exit_code = main(
            [
                command,
                "--lakehouse",
                lakehouse.root,
                "--prefix",
                lakehouse.prefix,
                *map(str, options),
            ]
        )
        return exit_code, "".join(capsys.readouterr())

    write_landing_file(landing, "1.json", make_document(1))
    write_landing_file(landing, "bad.json", WRONG_ACTOR_EPISODE)
    assert run_cli("update", "--source", landing, "--min-games", 0)[0] == 1
    exit_code, output = run_cli("update", "--source", landing, "--strict")
    assert exit_code == 1 and "bad.json" in output
    assert run_cli("status") == (1, "last update: failed\n")

    assert run_cli("update", "--source", landing, "--min-games", 1)[0] == 0
    assert run_cli("status") == (0, "last update: succeeded\n")
    assert "bad.json" in run_cli("rejects")[1]
    spark.sql(f"DROP TABLE {lakehouse.table_name('silver', 'players')}")
    assert run_cli("gold", "--silver", lakehouse.schema("silver"))[0] == 0
    assert run_cli("superseded")[1].count("/gold/") == 7
    assert "rejected" in run_cli("integrity", "--source", landing, "--strict")[1]
    assert (
        run_cli("export", "--destination", tmp_path / "export")[1].count(
            f"{tmp_path}/export/"
        )
        == 4
    )
    assert "Model Bo" in run_cli("live", "--source", landing)[1]
    assert "action:1:2:1" in run_cli("timeline", "--episode", 1, "--live")[1]
    assert (
        run_cli(
            "timeline",
            "--episode",
            1,
            "--phase",
            "Day 1",
            "--output",
            tmp_path / "game",
        )[0]
        == 0
    )
    assert "Bo is a wolf ✓" in pq.read_table(tmp_path / "game")["message"].to_pylist()


def test_restored_files_round_trip(spark):
    archive = [
        {"path": path, "content": encoded(make_document()) + b"\xff"}
        for path in ("a.json", "b c/d (2).json")
    ]
    assert_same_rows(
        collect_rows(
            read_files(spark, restore_files(make_df(spark, "episode_files", archive)))
        ),
        archive,
    )


@pytest.mark.parametrize("path", ["../outside.json", "/outside.json"])
def test_restore_rejects_paths_outside_landing_folder(spark, path):
    with pytest.raises(PythonException, match="leads out of the landing folder"):
        restore_files(
            make_df(spark, "episode_files", [{"path": path, "content": b"{}"}])
        )
