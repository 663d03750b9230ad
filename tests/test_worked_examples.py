"""Query tests on small synthetic tables, with expected results calculated independently of the jobs and their SQL."""

import datetime
import hashlib

import pytest

from moonledger.catalog import discover_queries
from tests.support.tables import MONDAY, action, episode, event, export, player

WEEK = datetime.timedelta(days=7)
SECOND = datetime.timedelta(seconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables.

    Results are returned as a set of tuples, with floats rounded and cohort_id dropped unless explicitly selected.
    """

    def run_query(query_name, *columns, **tables):
        result_df = discover_queries()[query_name](spark, export(tmp_path, **tables))
        rows = (
            (result_df.select(*columns) if columns else result_df.drop("cohort_id"))
            .toArrow()
            .to_pylist()
        )
        distinct_rows = {
            tuple(round(v, 6) if isinstance(v, float) else v for v in row.values())
            for row in rows
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def games(*lineups):
    """Build episode and player tables from (village models, wolf models, village won) tuples.

    Each character in a model string is the model name for one seat.
    """
    episodes, players = [], []
    for episode_id, (village_models, wolf_models, village_won) in enumerate(lineups):
        episodes.append(
            episode(episode_id, "Villagers" if village_won else "Werewolves")
        )
        seats = [(model, "Villagers", village_won) for model in village_models] + [
            (model, "Werewolves", not village_won) for model in wolf_models
        ]
        players += [
            player(episode_id, f"p{seat}", seat, *player_fields)
            for seat, player_fields in enumerate(seats)
        ]
    return {"game_episodes": episodes, "game_players": players}


def eliminate_player(tables, episode_id, seat, day, phase):
    (row,) = (
        row
        for row in tables["game_players"]
        if (row["episode_id"], row["seat_index"]) == (episode_id, seat)
    )
    row.update(
        is_alive_final=False,
        is_alive_winner=False,
        eliminated_during_day=day,
        eliminated_during_phase=phase,
    )


def test_cohort_rules_preserve_original_value_formatting(answer):
    tables = games(("a", "", True))
    tables["game_episodes"][0]["configuration_json"] = (
        '{"actTimeout":0.0005,"day_voting_protocol":{"p":0.0001},"discussion_protocol":"1.0","episodeSteps":null,'
        '"maxLogLength":10000000000000000000000000000000000000001,"randomize_ids":true,"runTimeout":12345678.5}'
    )
    rules_json = (
        r'{"game_version":"1.0","module_version":null,"schema_version":1,'
        r'"roster_rules_json":"[{\"team\":\"Villagers\",\"role\":\"Villager\",\"role_params_json\":\"{}\"}]",'
        r'"day_exile_reveal_level":null,"night_elimination_reveal_level":null,"day_voting_protocol":"{\"p\":0.0001}",'
        r'"discussion_protocol":"1.0","night_vote_protocol":null,"randomize_ids":"true","randomize_roles":null,'
        r'"episodeSteps":null,"actTimeout":"0.0005","runTimeout":"12345678.5",'
        r'"maxLogLength":"10000000000000000000000000000000000000001"}'
    )
    cohort_id = "adb1e0e8695eb628a331d897ec377d362c601a17d21edace6291c3fa4af6d5f9"
    assert hashlib.sha256(rules_json.encode()).hexdigest() == cohort_id
    assert answer("game_cohorts", "cohort_rules_json", "cohort_id", **tables) == {
        (rules_json, cohort_id)
    }


def test_tied_models_share_rank_and_ineligible_model_is_unranked(answer):
    tables = games(
        *[("ab", "c", True)] * 15, *[("ab", "c", False)] * 5, ("dd", "c", True)
    )
    columns = (
        "model_name",
        "games_played",
        "win_rate",
        "cohort_games",
        "ranked_models",
        "win_rank",
    )
    assert answer("model_leaderboard", *columns, **tables) == {
        ("a", 20, 0.75, 21, 3, 1),
        ("b", 20, 0.75, 21, 3, 1),
        ("c", 21, 0.238095, 21, 3, 3),
        ("d", 1, 1.0, 21, 3, None),
    }


def test_pair_synergy(answer):
    # On the village team, a wins 2 of 3 games, b 1 of 1, c 0 of 2 and d 0 of 1.
    tables = games(
        ("ab", "w", True), ("ac", "w", False), ("aa", "w", True), ("cd", "w", False)
    )
    assert answer("pair_synergy", **tables) == {
        ("Villagers", "a", "b", 1, 1.0, 0.833333, 1.2, False),
        ("Villagers", "a", "a", 1, 1.0, 0.666667, 1.5, False),
        ("Villagers", "a", "c", 1, 0.0, 0.333333, 0.0, False),
        ("Villagers", "c", "d", 1, 0.0, 0.0, None, False),
    }


def test_head_to_head_counts_pairs_once_per_game_and_includes_self_play(answer):
    assert answer(
        "model_head_to_head",
        **games(("aa", "b", True), ("ab", "b", False), ("ac", "b", True)),
    ) == {
        ("a", "b", 3, 2, 1, 0.666667, False),
        ("b", "b", 1, 0, 1, 0.0, False),
        ("c", "b", 1, 1, 0, 1.0, False),
    }


def test_game_is_assigned_to_week_of_latest_event(answer):
    event_times = [
        (0, MONDAY - SECOND),
        (1, MONDAY - SECOND),
        (1, MONDAY),
        (2, MONDAY + WEEK - SECOND),
        (3, None),
    ]
    events = [
        event(episode_id, batch, 0, "day_start", created_at=timestamp)
        for batch, (episode_id, timestamp) in enumerate(event_times)
    ]
    tables = games(
        ("aa", "b", True), ("ab", "b", False), ("ab", "b", True), ("aa", "b", True)
    )
    assert answer("model_weekly_trend", **tables, game_events=events * 2) == {
        ("a", MONDAY - WEEK, 1, 2, 2, 1.0, 1, 1.0),
        ("a", MONDAY, 2, 2, 1, 0.5, 3, 0.75),
        ("b", MONDAY - WEEK, 1, 1, 0, 0.0, 1, 0.0),
        ("b", MONDAY, 2, 4, 2, 0.5, 3, 0.4),
    }


def test_short_game_survivors_are_censored_without_lowering_survival_probability(
    answer,
):
    tables = games(("aa", "w", True), ("aa", "w", False))
    tables["game_episodes"][0]["final_day"] = 1
    for elimination in [
        (0, 0, 0, "Night"),
        (0, 2, 1, "Day"),
        (1, 0, 2, "Day"),
        (1, 1, 3, "Night"),
    ]:
        eliminate_player(tables, *elimination)
    assert answer("role_survival_curves", **tables) == {
        ("a", "Villager", 0, 4, 1, 0, 0.75),
        ("a", "Villager", 1, 3, 0, 1, 0.75),
        ("a", "Villager", 2, 2, 1, 0, 0.375),
        ("a", "Villager", 3, 1, 1, 0, 0.0),
        ("w", "Wolf", 1, 2, 1, 0, 0.5),
        ("w", "Wolf", 3, 1, 0, 1, 0.5),
    }


def test_state_win_probability_is_mean_of_successor_states(answer):
    # Two games eliminate a villager, then the wolf or another villager. The third eliminates two villagers at once.
    tables = games(("aaa", "w", True), ("aaa", "w", False), ("aaa", "w", False))
    for elimination in [
        (0, 0, 0, "Night"),
        (0, 3, 1, "Day"),
        (1, 0, 1, "Night"),
        (1, 1, 1, "Day"),
    ]:
        eliminate_player(tables, *elimination)
    for seat in (0, 1):
        eliminate_player(tables, 2, seat, 1, "Day")
    assert answer("state_win_probability", **tables) == {
        (1, 3, 3, 0, 0.333333),
        (1, 2, 2, 0, 0.5),
        (0, 2, 1, 1, 1.0),
        (1, 1, 2, 2, 0.0),
    }


def test_night_action_success_requires_matching_outcome_type(answer):
    action_specs = [
        ("p0", "HealAction", 0, "p1"),
        ("p0", "HealAction", 1, "p0"),
        ("p0", "HealAction", 2, "-1"),
        ("p1", "InspectAction", 0, "p2"),
        ("p2", "EliminateProposalAction", 0, "p1"),
        ("p2", "VoteAction", 1, "p1"),
        ("p2", "NoOpAction", 2, "p0"),
        ("stranger", "InspectAction", 0, None),
    ]
    actions = [
        action(
            0,
            step,
            0,
            actor_id,
            action_type,
            day=day,
            phase="Night",
            target_id=target_id,
        )
        for step, (actor_id, action_type, day, target_id) in enumerate(action_specs)
    ]
    events = [
        event(
            0,
            0,
            0,
            "vote_result",
            {"elected_target_player_id": "p1"},
            day=0,
            phase="Night",
        ),
        event(0, 0, 1, "heal_result", {"saved_player_id": "p1"}, day=0, phase="Night"),
        event(
            0, 5, 0, "elimination", {"eliminated_player_id": "p1"}, day=1, phase="Night"
        ),
    ]
    assert answer(
        "night_action_success",
        **games(("ds", "w", True)),
        game_actions=actions * 2,
        game_events=events,
    ) == {
        ("d", "heal", 2, 1, 1, 0.5),
        ("s", "inspect", 1, 0, 1, 1.0),
        ("w", "attack", 2, 0, 1, 0.5),
        (None, "inspect", 0, 1, 0, None),
    }


def build_voting_tables():
    """Build action and event tables for three voting sessions.

    The first precedes any vote_order event, the second is a correctly announced tie, and the third has a
    mismatched result: A leads but B is announced.
    """
    target_by_step = {
        0: "A",
        3: "A",
        4: "B",
        5: "-1",
        6: "-1",
        9: "A",
        10: "A",
        11: "B",
        12: None,
    }
    actions = [
        action(1, step, 0, "A", "VoteAction", target_id=target_id)
        for step, target_id in target_by_step.items()
    ]
    events = [
        event(1, step, 0, "vote_order", {"vote_order_of_player_ids": ["A", "B"]})
        for step in (2, 8)
    ]
    elected_by_step = {1: "A", 7: "-1", 13: "B"}
    events += [
        event(1, step, 0, "vote_result", {"elected_target_player_id": elected_id})
        for step, elected_id in elected_by_step.items()
    ]
    return {"game_actions": actions * 2, "game_events": events}


def test_votes_are_tallied_per_session(answer):
    columns = ("session_key", "target_id", "votes", "session_votes", "standing")
    assert answer("vote_session_tallies", *columns, **build_voting_tables()) == {
        ("unrecorded", "A", 1, 1, "leader"),
        ("2:0", "A", 1, 4, "tied"),
        ("2:0", "B", 1, 4, "tied"),
        ("2:0", "-1", 2, 4, "no_target"),
        ("8:0", "A", 2, 4, "leader"),
        ("8:0", "B", 1, 4, "behind"),
        ("8:0", None, 1, 4, "no_target"),
    }


def test_election_result_is_reconciled_against_matching_session(answer):
    columns = (
        "batch_index",
        "session_key",
        "elected_id",
        "leaders",
        "leading_votes",
        "agrees",
    )
    assert answer("election_reconciliation", *columns, **build_voting_tables()) == {
        (1, "unrecorded", "A", 1, 1, None),
        (7, "2:0", "-1", 2, 1, True),
        (13, "8:0", "B", 1, 2, False),
    }


def test_final_results_are_reconciled_against_first_role_assignment_and_last_game_end(
    answer,
):
    tables = games(("aa", "w", True))
    eliminate_player(tables, 0, 2, 1, "Day")
    event_specs = [
        ("game_start", {"player_id": "p0", "role": "Villager", "team": "Villagers"}),
        ("game_start", {"player_id": "p2", "role": "Seer", "team": "Villagers"}),
        ("game_start", {"player_id": "p2", "role": "Wolf", "team": "Werewolves"}),
        ("elimination", {"eliminated_player_id": "p1"}),
        ("elimination", {"eliminated_player_id": "p2"}),
        ("game_end", {"winner_ids": ["p2"]}),
        ("game_end", {"winner_ids": ["p0"]}),
    ]
    events = [event(0, batch, 0, *spec) for batch, spec in enumerate(event_specs)]
    assert answer("final_result_reconciliation", **tables, game_events=events * 2) == {
        (0, "p0", True, True, 0, True),
        (0, "p1", None, False, 1, False),
        (0, "p2", False, True, 1, True),
    }


def test_clock_audit_compares_consecutive_non_null_timestamps_across_batch_gaps(answer):
    offset_seconds_by_batch = {0: 10, 1: 10, 2: None, 3: 4, 50_000: 1, 50_001: 31}
    events = [
        event(1, batch, 0, "x", created_at=offset and MONDAY + offset * SECOND)
        for batch, offset in offset_seconds_by_batch.items()
    ]
    assert answer(
        "event_clock_audit",
        game_events=[*events, *events, event(2, 0, 0, "x", created_at=None)],
    ) == {
        (1, 6, 1, MONDAY + SECOND, MONDAY + 31 * SECOND, 2, 6_000_000, 30_000_000),
        (2, 1, 1, None, None, 0, 0, 0),
    }
