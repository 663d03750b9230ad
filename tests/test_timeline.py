"""Timeline tests using a synthetic game with manually calculated expected results."""

import pyarrow.parquet as pq
import pytest

from moonledger.audits.timeline import timeline_acceptance
from moonledger.game import EVENT_NAME_BY_ACTION_TYPE
from moonledger.operators.sequences import DEFAULT_CHUNK_SIZE, CHUNK_SIZE_CONF_KEY
from moonledger.plans.gold_refresh import publish_timeline
from moonledger.session import overridden_conf
from moonledger.sources.tables import DataFolder
from moonledger.timeline.assembly import (
    TIMELINE,
    episode_timeline,
    game_timeline,
    timeline_view,
)
from tests.support.tables import action, arrow_table, event, make_df, player

SEAT_BY_PLAYER = {"Fen": 0, "Gia": 1, "Hal": 2, "Ivo": 3}
LONG_THOUGHT = "hmm " * 50_000
NIGHT = {"day": 0, "phase": "Night"}
DAY = {"day": 1, "phase": "Day"}
UNKNOWN = {"day": None, "phase": None}


@pytest.fixture(scope="module")
def tables(spark):
    # Night: the wolves elect Hal in a second voting round, and Ivo heals Hal.
    # Day: Hal speaks despite not being in the discussion order, which masks the round boundary at Ivo's turn.
    # Null day and phase: a vote elects no target, but Fen is still exiled.
    action_specs = [
        (1, "Gia", "EliminateProposalAction", {"target_id": "Hal", **NIGHT}),
        (2, "Fen", "VoteAction", {"target_id": "Ivo", **NIGHT}),
        (3, "Fen", "EliminateProposalAction", {"target_id": "Hal", **NIGHT}),
        (3, "Ivo", "HealAction", {"target_id": "Hal", **NIGHT}),
        *(
            (step, actor_id, "ChatAction", {"message": actor_id, **DAY})
            for step, actor_id in enumerate(["Fen", "Hal", "Ivo"], 6)
        ),
        (9, "Gia", "ChatAction", {"message": "So?", **DAY}),
        (10, "Fen", "ChatAction", {"message": "So?", **DAY}),
        (12, "Ivo", "VoteAction", {"target_id": "-1", **UNKNOWN}),
    ]
    actions = [
        action(1, step, SEAT_BY_PLAYER[actor_id], actor_id, action_type, **fields)
        for step, actor_id, action_type, fields in action_specs
    ]
    events = [
        event(
            1,
            row["step_index"],
            row["seat_index"],
            EVENT_NAME_BY_ACTION_TYPE[row["action_type"]],
            row,
        )
        for row in actions
    ]
    events += [
        event(
            1, 0, 0, "vote_order", {"vote_order_of_player_ids": ["Gia", "Fen"]}, **NIGHT
        ),
        event(1, 4, 0, "vote_result", {"elected_target_player_id": "Hal"}, **NIGHT),
        event(1, 4, 1, "heal_result", {"saved_player_id": "Hal"}, **NIGHT),
        event(1, 4, 2, "heal_result", {"saved_player_id": "Hal"}, **NIGHT, public=True),
        event(
            1,
            5,
            0,
            "discussion_order",
            {"chat_order_of_player_ids": ["Ivo", "Fen", "Gia"]},
            **DAY,
        ),
        event(1, 13, 0, "vote_result", {"elected_target_player_id": "-1"}, **UNKNOWN),
        event(
            1,
            14,
            0,
            "elimination",
            {"elected_player_id": "Fen"},
            data_type="DayExileElectedDataEntry",
            **UNKNOWN,
        ),
    ]
    actions.append(
        action(1, 100, 2, "Hal", "BidAction", day=10, reasoning=LONG_THOUGHT)
    )
    actions.append(action(2, 1, 0, "Zed", "ChatAction"))
    players = [
        player(1, name, seat, f"model {name}") for name, seat in SEAT_BY_PLAYER.items()
    ]
    return (
        make_df(spark, "game_actions", actions * 2),
        make_df(spark, "game_events", events * 2),
        make_df(spark, "game_players", players * 2),
    )


@pytest.fixture(
    scope="module",
    params=[(DEFAULT_CHUNK_SIZE, True), (2, True), (2, False)],
    ids=["whole", "chunked", "not adaptive"],
)
def timeline(spark, tables, request):
    chunk_size, aqe_enabled = request.param
    with overridden_conf(
        spark,
        {"spark.sql.adaptive.enabled": aqe_enabled, CHUNK_SIZE_CONF_KEY: chunk_size},
    ):
        return game_timeline(*tables).checkpoint()


def values(timeline, condition, *columns):
    sorted_df = timeline.filter(condition).orderBy(
        "group_order", "step_index", "display_seat_index"
    )
    return [tuple(row) for row in sorted_df.select(*columns).collect()]


def test_timeline_matches_schema(timeline):
    assert timeline.dtypes == list(TIMELINE.items())


def test_groups_are_ordered_by_log_position_not_label(timeline):
    labels = [label for (label,) in values(timeline, "episode_id = 1", "group_label")]
    assert list(dict.fromkeys(labels)) == [
        "001 · Night 0 · Wolf vote 1",
        "002 · Night 0 · Wolf vote 2",
        "003 · Night 0 · Heal",
        "004 · Night 0 · Elected target",
        "005 · Night 0 · Saved",
        "006 · Day 1 · Discussion 1",
        "007 · Day 1 · Discussion",
        "008 · Day 1 · Discussion 2",
        "009 · Unknown ? · Village vote",
        "010 · Unknown ? · Elected target",
        "011 · Unknown ? · Elected target",
        "012 · Unknown ? · Eliminated",
        "013 · Day 10 · BidAction",
    ]


def test_wolf_vote_round_increments_regardless_of_action_type(timeline):
    wolf_votes = values(
        timeline,
        "is_vote AND action_category = 'wolf_vote'",
        "actor_id",
        "action_round",
    )
    assert wolf_votes == [("Gia", 0), ("Fen", 0), ("Fen", 1)]


def test_unlisted_speaker_has_null_round_and_skipped_speaker_does_not_shift_rounds(
    timeline,
):
    chat_rows = values(
        timeline,
        "episode_id = 1 AND action_type = 'ChatAction'",
        "actor_id",
        "action_round",
        "message",
    )
    assert chat_rows == [
        ("Fen", 0, "Fen"),
        ("Ivo", 0, "Ivo"),
        ("Gia", 0, "So?"),
        ("Hal", None, "Hal"),
        ("Fen", 1, "So?"),
    ]


def test_outcomes_are_deduplicated_and_assigned_to_affected_player(timeline):
    columns = ["player_label", "outcome_type", "entry_index", "grouping_status"]
    assert values(timeline, "outcome_type IS NOT NULL", *columns) == [
        ("Hal · model Hal", "Elected", 0, "Outcome for vote order 0:0"),
        ("Hal · model Hal", "Saved", 2, "Outcome for vote order 0:0"),
        (
            "Game outcome",
            "No target selected",
            0,
            "Outcome event; no matching vote order",
        ),
        ("Fen · model Fen", "Elected", 0, "Outcome event; no matching vote order"),
        ("Fen · model Fen", "Eliminated", 0, "Outcome event; no matching vote order"),
    ]


def test_votes_have_target_labels(timeline):
    assert values(timeline, "is_vote", "target_label") == [
        ("Hal",),
        ("Ivo",),
        ("Hal",),
        ("Abstain",),
    ]


def test_unknown_action_keeps_full_text_with_null_timestamp_and_round(timeline):
    unknown_actions = values(
        timeline,
        "action_type = 'BidAction'",
        "reasoning",
        "created_at",
        "action_round",
        "group_id",
    )
    assert unknown_actions == [
        (LONG_THOUGHT, None, None, "group:1:10:Day:BidAction:unrecorded:step-100")
    ]


def test_every_player_has_roster_marker_in_every_phase(timeline):
    roster_markers = values(
        timeline,
        "marker_kind = 'roster'",
        "phase_label",
        "display_player_id",
        "reasoning",
    )
    assert roster_markers == [
        (phase, name, None)
        for phase in ("Night 0", "Day 1", "Unknown ?", "Day 10")
        for name in SEAT_BY_PLAYER
    ]


def test_games_are_processed_independently(timeline):
    other_game_rows = values(
        timeline,
        "episode_id = 2",
        "group_order",
        "action_round",
        "display_seat_index",
        "player_label",
    )
    assert other_game_rows == [(0, None, 999, "Zed · Unknown model")]


def test_acceptance_passes_valid_timeline_and_detects_duplicate_marker(
    timeline, tables
):
    def run_checks(timeline_df):
        audit_df = timeline_acceptance(timeline_df, tables[0]).filter("episode_id = 1")
        return tuple(
            audit_df.select("actions_kept_once", "unique_markers", "no_overlap").first()
        )

    assert run_checks(timeline) == (True, True, True)
    assert run_checks(
        timeline.union(timeline.filter("marker_id = 'action:1:1:1'"))
    ) == (False, False, False)


def test_acceptance_excludes_nulls_from_id_group_and_position_counts(spark):
    base_marker = {
        "marker_id": "a",
        "marker_kind": "action",
        "group_id": "g",
        "display_player_id": "Fen",
    }
    markers = [
        {**base_marker, "episode_id": 1},
        {**base_marker, "episode_id": 1, "marker_id": "b", "marker_kind": "roster"},
        {
            **base_marker,
            "episode_id": 1,
            "marker_id": "c",
            "marker_kind": None,
            "display_player_id": "Gia",
        },
        {**base_marker, "episode_id": 2, "marker_id": None},
        {**base_marker, "episode_id": 3, "group_id": None},
        {**base_marker, "episode_id": 4, "display_player_id": None},
        {**base_marker, "episode_id": None},
    ]
    actions_df = make_df(
        spark,
        "game_actions",
        [
            action(episode_id, 0, 0, "Fen", "BidAction")
            for episode_id in (1, 1, 2, 3, 5, None)
        ],
    )
    audit_df = timeline_acceptance(
        spark.createDataFrame(arrow_table(TIMELINE, markers)), actions_df
    )
    assert {
        row.episode_id: (row.marker_groups, *row[-3:]) for row in audit_df.collect()
    } == {
        1: (1, True, True, True),
        2: (1, True, False, True),
        3: (0, True, True, False),
        4: (1, False, True, False),
        None: (1, False, True, True),
    }


def test_view_binds_parameters_and_preserves_group_order(timeline):
    assert {
        row.group_order for row in timeline_view(timeline, 1, "Day 1").collect()
    } == {5, 6, 7}
    assert timeline_view(timeline, 1, "x' OR '1' = '1").isEmpty()


def test_unknown_game_returns_empty_timeline(tables):
    assert episode_timeline(*tables, episode_id=3).isEmpty()


def test_publish_writes_each_game_contiguously_in_one_file(spark, data_root, lakehouse):
    data = DataFolder(spark, data_root / "sf0.01")
    published_df = publish_timeline(data.actions, data.events, data.players, lakehouse)
    episode_ids_per_file = [
        pq.read_table(path, columns=["episode_id"])["episode_id"].to_pylist()
        for path in published_df.inputFiles()
    ]
    assert all(ids == sorted(ids) for ids in episode_ids_per_file)
    assert sum(len(set(ids)) for ids in episode_ids_per_file) == len(
        set(sum(episode_ids_per_file, []))
    )
