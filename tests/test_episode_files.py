"""Tests for episode file validation and normalisation. All malformed files are synthetic."""

import pyarrow.parquet as pq
import pytest

from moonledger.bronze import queries
from moonledger.bronze.contract import get_file_validation_results
from tests.support.episode_files import DROP, make_document, edited, encoded, wrapper
from tests.support.tables import export, make_df

VALID_CONTENT = encoded(make_document())
END = "info/GAME_END"
LOG = "info/MODERATOR_OBSERVATION"
SEEN = "steps/1/0/observation/raw_observation"
CHAT = "steps/2/1/action"

# Each case holds the file content, the expected verdict and, optionally, a substring expected in the detail message.
CASES = {
    "plain": (VALID_CONTENT, "accepted"),
    "copy": (VALID_CONTENT, "accepted"),
    "byte order mark": (b"\xef\xbb\xbf" + VALID_CONTENT, "accepted"),
    "pretty": (
        encoded(make_document(), indent=2, ensure_ascii=False, sort_keys=True)
        + b"\r\n",
        "accepted",
    ),
    "unknown key": (edited("extra", {"error": [1]}), "accepted"),
    "null winner": (edited(f"{END}/winner_team", None), "accepted"),
    "null model": (edited(f"{END}/all_players/0/agent/display_name", None), "accepted"),
    "null role parameters": (
        edited(f"{END}/all_players/0/agent/role_params", None),
        "accepted",
    ),
    "null among winners": (edited(f"{END}/winner_ids", ["Ada", None]), "accepted"),
    "no error flag": (edited(f"{END}/terminated_with_agent_error", DROP), "accepted"),
    "no configured agents": (edited("configuration", {}), "accepted"),
    "null observation": (edited("steps/1/0/observation", None), "accepted"),
    "null views": (edited(f"{SEEN}/new_player_event_views", None), "accepted"),
    "fractional tokens": (edited(f"{CHAT}/kwargs/prompt_tokens", 1.5), "accepted"),
    "quoted tokens": (edited(f"{CHAT}/kwargs/prompt_tokens", "12"), "accepted"),
    "quoted cost": (edited(f"{CHAT}/kwargs/cost", "1.5"), "accepted"),
    "tiny cost": (edited(f"{CHAT}/kwargs/cost", 5e-05), "accepted"),
    "nested prompt": (
        edited(f"{CHAT}/kwargs/retry", {"raw_prompt": "again", "a.b": None}),
        "accepted",
    ),
    "failed chat": (edited(f"{CHAT}/kwargs/error", " "), "accepted"),
    "null data type": (
        edited(f"{LOG}/2/1", wrapper(None, event_name=None)),
        "accepted",
    ),
    "latin-1": (
        encoded(make_document(), ensure_ascii=False).replace("Ç".encode(), b"\xc7"),
        "encoding",
    ),
    "utf-16": (VALID_CONTENT.decode().encode("utf-16"), "encoding"),
    "empty": (b"", "json"),
    "cut off": (VALID_CONTENT[:-1], "json"),
    "two documents": (VALID_CONTENT + b" {}", "json"),
    "two elements": (VALID_CONTENT + b",1", "json"),
    "stray bracket": (VALID_CONTENT + b"] x", "json"),
    "two byte order marks": (b"\xef\xbb\xbf" * 2 + VALID_CONTENT, "json"),
    "not a number": (edited("extra", float("nan")), "json"),
    "repeated key": (
        VALID_CONTENT.replace(b'"seed": 7', b'"seed": 7, "s\\u0065ed": 7'),
        "json",
    ),
    "list": ([make_document()], "envelope"),
    "null": (b"null", "envelope"),
    "no id": (edited("id", DROP), "envelope"),
    "version 2": (edited("schema_version", 2), "envelope"),
    "quoted version": (edited("schema_version", "1"), "envelope"),
    "null configuration": (edited("configuration", None), "envelope"),
    "fractional episode id": (edited("info/EpisodeId", 1.0), "envelope"),
    "boolean episode id": (edited("info/EpisodeId", True), "envelope"),
    "unfinished": (edited(END, DROP), "envelope", "info has no well-formed GAME_END"),
    "no last day": (edited(f"{END}/last_day", DROP), "envelope"),
    "scores as list": (edited(f"{END}/scores", []), "envelope"),
    "no steps": (edited("steps", []), "envelope"),
    "no roster": (edited(f"{END}/all_players", []), "envelope"),
    "null player": (edited(f"{END}/all_players/1", None), "envelope", "roster entry 1"),
    "no model": (
        edited(f"{END}/all_players/2/agent/display_name", DROP),
        "envelope",
        "roster entry 2",
    ),
    "narrow step": (edited("steps/1/2", DROP), "seats", "step 1"),
    "null step": (edited("steps/1", None), "seats", "step 1"),
    "null turn": (edited("steps/1/2", None), "seats", "step 1, seat 2"),
    "no team": (edited(f"{SEEN}/team", DROP), "seats", "step 1, seat 0"),
    "scalar observation": (edited(SEEN, "dark"), "seats", "step 1, seat 0"),
    "player moves": (edited(f"{SEEN}/player_id", "Ada"), "seats", "seat 0"),
    "role changes": (edited(f"{SEEN}/role", "Seer"), "seats", "seat 0"),
    "stranger on roster": (edited(f"{END}/all_players/0/id", "Zed"), "seats"),
    "repeated roster id": (edited(f"{END}/all_players/0/id", "Bo"), "seats"),
    "missing reward": (edited("rewards/2", DROP), "result"),
    "other agent": (edited(f"{END}/all_players/0/agent/id", "Bo"), "result", "seat 2"),
    "other final role": (
        edited(f"{END}/all_players_and_role/Bo", "Seer"),
        "result",
        "seat 0",
    ),
    "no score": (edited(f"{END}/scores/Bo", DROP), "result", "seat 0"),
    "null score": (edited(f"{END}/scores/Bo", None), "result", "seat 0"),
    "other score": (edited(f"{END}/scores/Ada", 1.5), "result", "seat 2"),
    "scalar action": (edited(CHAT, "pass"), "action", "step 2, seat 1"),
    "list action": (edited(CHAT, []), "action", "step 2, seat 1"),
    "empty type": (edited(f"{CHAT}/action_type", ""), "action", "step 2, seat 1"),
    "no kwargs": (edited(f"{CHAT}/kwargs", DROP), "action", "step 2, seat 1"),
    "other actor": (
        edited(f"{CHAT}/kwargs/actor_id", "Bo"),
        "action",
        "step 2, seat 1",
    ),
    "missing batch": (edited(f"{LOG}/1", DROP), "event"),
    "null batch": (edited(f"{LOG}/1", None), "event", "batch 1"),
    "no data type": (edited(f"{LOG}/2/1/data_type", DROP), "event", "batch 2, entry 1"),
    "event not as text": (
        edited(f"{LOG}/2/1/json_str", {"event_name": "x"}),
        "event",
        "batch 2, entry 1",
    ),
    "event with a tail": (
        edited(f"{LOG}/2/1/json_str", '{"event_name": "x"} x'),
        "event",
        "batch 2, entry 1",
    ),
    "nameless event": (
        edited(f"{LOG}/2/1", wrapper("dict", Event_Name="x")),
        "event",
        "batch 2, entry 1",
    ),
    "blank card": (
        edited(f"{LOG}/0/0", wrapper("card", event_name="game_start")),
        "event",
        "batch 0, entry 0",
    ),
    "other card": (
        VALID_CONTENT.replace(b'\\"role\\": \\"Wolf\\"', b'\\"role\\": \\"Seer\\"'),
        "event",
        "batch 0, entry 0",
    ),
}

FILE_QUERIES = [
    "file_contract_check",
]


@pytest.fixture(scope="module")
def cases_dir(spark, tmp_path_factory):
    files = [
        {"path": f"{name}.json", "content": encoded(case[0])}
        for name, case in CASES.items()
    ]
    files += [
        {"path": path, "content": VALID_CONTENT}
        for path in ("upper.JSON", "partial.json.tmp")
    ]
    return export(tmp_path_factory.mktemp("cases"), episode_files=files)


@pytest.fixture(scope="module")
def verdicts(spark, cases_dir):
    return {
        row.path: row for row in queries.file_contract_check(spark, cases_dir).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_reports_verdict_and_error_location(verdicts, case):
    _, expected_verdict, *expected_substrings = CASES[case]
    result = verdicts[f"{case}.json"]
    assert result.verdict == expected_verdict, result.detail
    assert all(substring in result.detail for substring in expected_substrings)


def create_episode_files_df(spark, **contents):
    return make_df(
        spark,
        "episode_files",
        [{"path": f"{name}.json", "content": data} for name, data in contents.items()],
    )


def test_parser_limit_errors_are_distinguished_from_invalid_json(spark):
    def make_nested_json(depth):
        return VALID_CONTENT.replace(
            b'"seed": 7', b'"seed": ' + b"[" * (depth - 2) + b"]" * (depth - 2)
        )

    long_key = encoded(edited(f"configuration/{'k' * 50_001}", 1))
    files_df = create_episode_files_df(
        spark,
        deep=make_nested_json(998),
        deeper=make_nested_json(999),
        key=long_key,
        quoted=b'["' + b"[" * 2000 + b'"',
    )
    assert {
        row.path: (row.verdict, row.detail)
        for row in get_file_validation_results(files_df).collect()
    } == {
        "deep.json": ("accepted", None),
        "deeper.json": (
            "limit",
            "the file cannot be judged within the limit of 998 levels",
        ),
        "key.json": (
            "limit",
            "the file cannot be judged within the limit of 50000 characters a key",
        ),
        "quoted.json": (
            "json",
            "the file is not exactly one strict JSON value with finite numbers",
        ),
    }
