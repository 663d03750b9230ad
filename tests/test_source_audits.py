"""Tests for the archive, key coverage and lossy value audits, and the export. Malformed inputs are synthetic."""

import datetime
import json
from pathlib import Path

import pytest

from moonledger import schemas
from moonledger.audits.keys import compute_key_coverage
from moonledger.plans.export import export_silver, latest_export_folders
from moonledger.settings import Settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.episode_files import wrapper
from tests.support.tables import MONDAY, action, episode, event, make_df


def test_key_coverage_counts_only_json_keys_and_warns_on_missing_keys(spark, caplog):
    configurations = [
        '{"a":null,"other":{"typo":1}}',
        '{"\\u0061":1}',
        '{"a":1,"a":2}',
        '["a"]',
        '{"a":',
    ]
    episodes = [
        episode(episode_id, configuration_json=text)
        for episode_id, text in enumerate(configurations)
    ]
    payloads = [
        {"x": [{'q"': None}], "y": {"x": 1}},
        [{"x": 1}],
        {"text": '{"x":1,"typo":2}', "other": "x"},
        None,
    ]
    log_rows = [
        {
            "episode_id": 1,
            "batch_index": batch_index,
            "entry_index": 0,
            **wrapper("dict", event_name="e", data=payload),
        }
        for batch_index, payload in enumerate(payloads)
    ]
    log_rows.append(
        {
            "episode_id": 2,
            "batch_index": 0,
            "entry_index": 0,
            **wrapper("dict", data={"typo": 1}),
        }
    )
    settings = Settings(rule_keys=("a", "typo"), audit_keys=("x", 'q"', "typo"))
    coverage_df = compute_key_coverage(
        make_df(spark, "game_episodes", episodes * 2),
        make_df(spark, "moderator_log", log_rows * 2),
        settings,
    )
    assert sorted(map(tuple, coverage_df.collect())) == [
        ("audit", 'q"', 1, 1, False),
        ("audit", "typo", 0, 0, True),
        ("audit", "x", 2, 1, False),
        ("rule", "a", 2, 2, False),
        ("rule", "typo", 0, 0, True),
        ("unlisted", "other", 1, 1, False),
    ]
    assert [record.args for record in caplog.records] == [
        ("rule", "typo"),
        ("audit", "typo"),
    ]


def test_export_preserves_values_and_supersedes_previous_export(
    spark, lakehouse, tmp_path
):
    message = ' two\nlines\r  "quoted" \\ 🙂 '
    actions = [
        action(
            1,
            0,
            0,
            "Ada",
            "ChatAction",
            message=message,
            reasoning="",
            prompt_tokens=0,
            reported_cost=0.1 + 0.2,
        )
    ]
    timestamp = MONDAY + datetime.timedelta(microseconds=123_456)
    events = [
        event(1, 0, 0, "e", visible_to=["b", None, "a", "b"], created_at=timestamp),
        event(1, 1, 0, "e", visible_to=[]),
    ]
    for rows_by_table in (
        {"episodes": [episode(7)]},
        {"actions": actions * 2, "events": events},
    ):
        tables = {
            name: make_df(spark, f"game_{name}", rows_by_table.get(name, []))
            for name in schemas.SILVER
        }
        for name, df in tables.items():
            lakehouse.replace("silver", name, df, "")
        for name, exported_df in export_silver(
            spark, lakehouse.schema("silver"), tmp_path
        ).items():
            assert_same_rows(
                collect_rows(exported_df), collect_rows(tables[name].distinct())
            )

    folder = Path(
        latest_export_folders(spark, tmp_path)["actions"].removeprefix("file:")
    )
    (record,) = (
        json.loads(line)
        for part_file in folder.glob("*.json")
        for line in part_file.read_bytes().splitlines()
    )
    assert record == {**dict.fromkeys(schemas.ACTION), **actions[0]}
