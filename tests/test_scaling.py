"""Scalability tests: hot keys are split across tasks, and jobs avoid unnecessary scans and shuffles."""

import re

import pytest

from moonledger.audits.actions import (
    action_identity_mismatches,
    errored_actions,
    unresolved_targets,
)
from moonledger.audits.timeline import timeline_acceptance
from moonledger.behaviour import vote_graphs
from moonledger.behaviour.chat import distinct_message_estimates, public_chat_transcript
from moonledger.behaviour.knowledge import player_knowledge_at_action
from moonledger.behaviour.queries import voting_blocs
from moonledger.behaviour.usage import token_usage_quantiles
from moonledger.catalog import build_sql
from moonledger.estimation.ratings import model_strength_ratings
from moonledger.gold.cohorts import cohort_games
from moonledger.operators.graphs import MAX_LOCAL_NODES
from moonledger.operators.sequences import CHUNK_SIZE_CONF_KEY
from moonledger.plans.gold_refresh import publish_timeline
from moonledger.session import overridden_conf
from moonledger.silver.selection import select_source_bundles, classify_bundles
from moonledger.sources.tables import DataFolder
from moonledger.timeline.assembly import game_timeline
from moonledger.timeline.groups import marker_groups
from moonledger.timeline.markers import action_markers
from moonledger.timeline.sessions import action_rounds
from moonledger.timeline.turn_orders import turn_order_intervals
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.event_log import recorded
from tests.support.tables import action, make_bundle, episode, event, export, player

NUM_STEPS = 4000

# Simulate large inputs, where no table is small enough to broadcast, with AQE skew join handling disabled.
LARGE_SCALE_CONF = {
    CHUNK_SIZE_CONF_KEY: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}

JOBS = {
    "source selection": lambda data: classify_bundles(data.bundles),
    "turn orders": lambda data: turn_order_intervals(data.events),
    "rounds": lambda data: action_rounds(data.actions, data.events),
    "groups": lambda data: marker_groups(action_markers(data.actions, data.events)),
    "timeline": lambda data: game_timeline(data.actions, data.events, data.players),
    "acceptance": lambda data: timeline_acceptance(
        JOBS["timeline"](data), data.actions
    ),
    "transcript": lambda data: public_chat_transcript(data.events, data.players),
    "knowledge": lambda data: player_knowledge_at_action(data.actions, data.events),
    "errors": lambda data: errored_actions(data.actions, data.players, data.episodes),
    "identities": lambda data: action_identity_mismatches(data.actions, data.players),
    "targets": lambda data: unresolved_targets(data.actions, data.players),
    "quantiles": lambda data: token_usage_quantiles(data.actions, data.players),
    "messages": lambda data: distinct_message_estimates(data.actions, data.players),
    "votes": lambda data: vote_graphs.voting_blocs(
        data.actions.replace("ChatAction", "VoteAction"), data.players
    ),
}


@pytest.fixture(scope="module")
def monologue(spark, tmp_path_factory):
    """Build a worst-case skewed dataset: one player sends every message in one day, with many duplicate source files."""
    chat_fields = {
        "actor_id": "Ada",
        "target_id": "Zed",
        "message": "hi",
        "prompt_tokens": 5,
    }
    turn_order = {"chat_order_of_player_ids": ["Ada"]}
    tables = {
        "game_episodes": [episode(1)],
        "game_players": [player(1, "Ada", 0)],
        "game_actions": [
            action(1, step, 1, action_type="ChatAction", error="late", **chat_fields)
            for step in range(NUM_STEPS)
        ],
        "game_events": [
            *(
                event(
                    1,
                    step,
                    1,
                    "discussion",
                    chat_fields,
                    data_type="ChatDataEntry",
                    public=True,
                )
                for step in range(NUM_STEPS)
            ),
            *(
                event(
                    1, step, 0, "vote_order" if step else "discussion_order", turn_order
                )
                for step in range(NUM_STEPS)
            ),
        ],
        "episode_bundles": [make_bundle(f"{i}.json", 1) for i in range(NUM_STEPS)],
    }
    return DataFolder(spark, export(tmp_path_factory.mktemp("monologue"), **tables))


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("job", JOBS)
def test_hot_key_is_split_across_tasks_in_every_stage(spark, monologue, tmp_path, job):
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, tmp_path) as log:
        assert JOBS[job](monologue).toArrow().num_rows
    assert max(map(sum, log.rows_read())) >= NUM_STEPS
    assert max(map(max, log.rows_read())) < NUM_STEPS
    assert all(
        max(task_rows) < sum(task_rows) / 3
        for task_rows in log.rows_read()
        if sum(task_rows) > NUM_STEPS / 2
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", log.plans())


def test_publish_timeline_limits_shuffles_and_scans_text_columns_once(
    spark, monologue, lakehouse, tmp_path
):
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, tmp_path) as log:
        published_df = publish_timeline(
            monologue.actions, monologue.events, monologue.players, lakehouse
        )
    assert log.shuffles() <= 16
    assert len(re.findall(r"ReadSchema: .*reasoning", log.plans())) == 1
    assert len(published_df.inputFiles()) > 4


def test_timeline_acceptance_prunes_text_columns(spark, monologue, tmp_path):
    with recorded(spark, tmp_path) as log:
        assert JOBS["acceptance"](monologue).first().actions == NUM_STEPS
    assert not re.search("ReadSchema: .*reasoning", log.plans())


def test_timeline_acceptance_does_not_shuffle_anchor_positions(spark, tmp_path):
    players = [player(1, f"p{seat}", seat) for seat in range(100)]
    data = DataFolder(
        spark,
        export(
            tmp_path,
            game_actions=[action(1, 0, 0, "p0", "BidAction")],
            game_players=players,
        ),
    )
    timeline_df = JOBS["timeline"](data).checkpoint()
    with recorded(spark, tmp_path) as log:
        assert timeline_acceptance(timeline_df, data.actions).first().anchors == len(
            players
        )
    assert max(map(sum, log.rows_read())) < len(players) + 10


def test_markers_are_expanded_after_shuffle_without_copying_slice_arrays(
    spark, monologue, plan
):
    with overridden_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": 1000,
        },
    ):
        physical_plan = plan(JOBS["timeline"](monologue))
    assert "concat_ws(:, action, " in physical_plan.partition("posexplode(markers")[2]
    # Only whole-stage codegen passes the arrays between Generate operators without copying them for every marker.
    markers_generate, seats_generate = re.findall(r"\) Generate(.*)", physical_plan)[
        -2:
    ]
    assert markers_generate == seats_generate and "codegen id" in seats_generate


def test_actions_are_deduplicated_before_any_shuffle(spark, tmp_path):
    duplicates = [action(1, 0, 0, "Ada", "ChatAction", message="hi")] * NUM_STEPS
    data = DataFolder(spark, export(tmp_path, game_actions=duplicates))
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, tmp_path) as log:
        assert game_timeline(data.actions, data.events, data.players).toArrow()[
            "message"
        ].to_pylist() == ["hi"]
    assert max(map(max, log.rows_read())) < 10


def test_silver_shuffles_only_bundles_that_may_be_excluded(spark, monologue, tmp_path):
    excluded_df = spark.range(20).selectExpr("concat(id, '.json') AS source_path")
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, tmp_path) as log:
        assert (
            select_source_bundles(monologue.bundles, excluded_df).toArrow().num_rows
            == NUM_STEPS - 20
        )
    assert max(map(sum, log.rows_read())) < 60


def test_ratings_distribute_single_cohort_across_tasks(spark, tmp_path):
    teams = [("a", "Villagers", True), ("b", "Werewolves", False)]
    players = [
        player(episode_id, team[0], seat, *team)
        for episode_id in range(NUM_STEPS)
        for seat, team in enumerate(teams)
    ]
    data = DataFolder(
        spark,
        export(
            tmp_path, game_episodes=map(episode, range(NUM_STEPS)), game_players=players
        ),
    )
    with overridden_conf(spark, LARGE_SCALE_CONF), recorded(spark, tmp_path) as log:
        assert (
            model_strength_ratings(
                cohort_games(data.episodes, data.players), games_per_shard=50
            ).count()
            == 2
        )
    assert all(
        max(task_rows) < sum(task_rows) / 3
        for task_rows in log.rows_read()
        if sum(task_rows) > NUM_STEPS / 2
    )


def test_voting_blocs_match_sql_when_roster_exceeds_max_local_nodes(spark, tmp_path):
    names = [f"p{i * 37 % 1009}" for i in range(MAX_LOCAL_NODES + 12)]
    # Each player votes with the previous seat on two days and the next on two, forming a chain that one missing vote splits.
    votes = [
        action(
            1,
            day,
            seat,
            name,
            "VoteAction",
            day=day,
            target_id=names[(seat + day % 2) // 2],
        )
        for day in range(4)
        for seat, name in enumerate(names)
        if (day, seat) != (0, 30)
    ]
    players = [player(1, name, seat) for seat, name in enumerate(names)] + [
        player(2, "Ada", 0, team="Werewolves")
    ]
    data_dir = export(tmp_path, game_actions=votes, game_players=players)
    blocs = collect_rows(voting_blocs(spark, data_dir))
    assert {row["bloc_size"] for row in blocs} == {1, 31, len(names) - 31}
    assert_same_rows(blocs, run_sql(build_sql("voting_blocs"), data_dir).to_pylist())


def test_action_rounds_prunes_text_columns_and_pushes_down_event_filter(
    spark, monologue, tmp_path
):
    with recorded(spark, tmp_path) as log:
        action_rounds(monologue.actions, monologue.events).toArrow()
    assert not re.search(
        "ReadSchema: .*(reasoning|kwargs_json|description)", log.plans()
    )
    assert "In(event_name" in log.plans()
