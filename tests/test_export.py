"""Tests for export deduplication, shuffle size and compression. All chat messages are synthetic."""

import gzip
import json
import random
from pathlib import Path

from moonledger import schemas
from moonledger.cli import main
from moonledger.operators.membership import distinct_rows
from moonledger.plans.export import latest_export_folders
from moonledger.plans.queries import silver_jsonl_export
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.event_log import recorded
from tests.support.tables import action, export, make_df


def test_drops_only_exact_duplicates_when_keys_repeat_or_are_null(spark):
    duplicated_rows = [(1, 1, "a"), (None, 1, "a"), (None, None, None)]
    unique_rows = [(1, 1, "b"), (1, 1, None), (1, None, "a"), (2, 1, "a")]
    df = spark.createDataFrame(
        duplicated_rows * 3 + unique_rows, "game int, step int, text string"
    )
    assert_same_rows(
        collect_rows(distinct_rows(df, ["game", "step"])), collect_rows(df.distinct())
    )


def test_export_avoids_shuffling_text_of_unique_rows_and_compresses_output(
    spark, tmp_path
):
    rng = random.Random(1)
    actions = [
        action(1, step, 0, "Ada", "ChatAction", message=rng.randbytes(500).hex() * 4)
        for step in range(1000)
    ]
    data_dir = export(tmp_path, game_actions=actions + actions[:10])
    with recorded(spark, tmp_path) as log:
        (profile,) = (
            silver_jsonl_export(spark, data_dir)
            .filter("column_name = 'message'")
            .collect()
        )
    assert (profile.row_count, profile.text_bytes) == (1000, 4_000_000)
    assert log.bytes_shuffled() < profile.text_bytes / 20
    assert 0 < log.bytes_written() < profile.text_bytes / 2


def test_gzip_export_matches_and_supersedes_uncompressed_export(
    spark, lakehouse, tmp_path
):
    actions = [
        action(1, step, 0, "Ada", "ChatAction", message=f" line\n{step} 🙂 ")
        for step in range(3)
    ]
    for name in schemas.SILVER:
        lakehouse.replace(
            "silver",
            name,
            make_df(spark, f"game_{name}", actions if name == "actions" else []),
            "",
        )

    def export_and_read_lines(pattern, decompress, *options):
        location_args = [
            "--lakehouse",
            lakehouse.root,
            "--prefix",
            lakehouse.prefix,
            "--destination",
            str(tmp_path),
        ]
        assert main(["export", *location_args, *options]) == 0
        folder = Path(
            latest_export_folders(spark, tmp_path)["actions"].removeprefix("file:")
        )
        return sorted(
            line
            for part in folder.glob(pattern)
            for line in decompress(part.read_bytes()).splitlines()
        )

    uncompressed_lines = export_and_read_lines("*.json", bytes)
    assert [json.loads(line)["message"] for line in uncompressed_lines] == [
        row["message"] for row in actions
    ]
    assert (
        export_and_read_lines("*.json.gz", gzip.decompress, "--gzip")
        == uncompressed_lines
    )
