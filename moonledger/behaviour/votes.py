"""Vote tallies, day vote accuracy and night action success rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import lookup
from moonledger.game import IS_DAY_VOTE, IS_WOLF_VOTE, HAS_TARGET
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY
from moonledger.silver.roster import join_player
from moonledger.timeline.outcomes import extract_outcomes
from moonledger.timeline.sessions import assign_sessions, actions_with_position
from moonledger.timeline.turn_orders import SCOPE_KEY


def vote_session_tallies(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Tally the submitted votes in each voting session. A second ballot in the same phase has its own ``session_key``."""
    votes = actions.filter(f"{IS_DAY_VOTE} OR {IS_WOLF_VOTE}")
    vote_events = events.filter(
        "event_name IN ('vote_action', 'eliminate_proposal_action', 'vote_order')"
    )
    session_columns = [*SCOPE_KEY, "session_key"]
    session_votes = assign_sessions(
        actions_with_position(votes, vote_events), vote_events
    )
    tallies = aggregate(
        session_votes, [*session_columns, "target_id"], votes="count(*)"
    )
    window_spec = f"PARTITION BY {', '.join(session_columns)}"
    with_leaders = tallies.selectExpr(
        "*",
        f"sum(votes) OVER ({window_spec}) AS session_votes",
        f"{HAS_TARGET} AND votes = max(IF({HAS_TARGET}, votes, 0)) OVER ({window_spec}) AS leads",
    )
    return with_leaders.selectExpr(
        "* EXCEPT (leads)",
        f"""CASE WHEN NOT {HAS_TARGET} THEN 'no_target'
                 WHEN NOT leads THEN 'behind'
                 WHEN count_if(leads) OVER ({window_spec}) > 1 THEN 'tied'
                 ELSE 'leader' END AS standing""",
    )


def village_vote_accuracy(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Compute how often day votes target a werewolf, per model and role."""
    day_votes = select_deduplicated(
        actions.filter(IS_DAY_VOTE), ACTION_KEY, "actor_id", "target_id"
    )
    vote_counts = aggregate(
        day_votes, ["episode_id", "actor_id", "target_id"], times="count(*)"
    )
    with_voter = join_player(
        vote_counts, players, "actor_id", "model_name", "role", how="inner"
    )
    with_target_team = join_player(
        with_voter,
        players.filter("player_id <> '-1'"),
        "target_id",
        "team AS target_team",
    )
    totals = aggregate(
        with_target_team,
        ["model_name", "role"],
        votes="sum(times)",
        abstentions="sum(IF(target_id = '-1', times, 0))",
        wolf_votes="sum(IF(target_team = 'Werewolves', times, 0))",
        villager_votes="sum(IF(target_team = 'Villagers', times, 0))",
    )
    return totals.selectExpr(
        "*",
        "votes - abstentions - wolf_votes - villager_votes AS other_votes",
        "try_divide(wolf_votes, wolf_votes + villager_votes) AS wolf_hit_rate",
    )


def night_action_success(
    actions: DataFrame, events: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute how often each model's heals save a player, inspections find a werewolf and attacks eliminate a player."""
    move_type_expr = f"IF({IS_WOLF_VOTE}, 'attack', {lookup('action_type', {'HealAction': 'heal', 'InspectAction': 'inspect'})})"
    classified_actions = select_deduplicated(
        actions,
        ACTION_KEY,
        "actor_id",
        "target_id",
        "day",
        f"{move_type_expr} AS night_move",
    )
    join_keys = ["episode_id", "day", "target_id", "night_move"]
    night_outcomes = extract_outcomes(events.filter("phase = 'Night'")).selectExpr(
        "*",
        f"{lookup('marker_kind', {'save': 'heal', 'elimination': 'attack'})} AS night_move",
    )
    success_flags = select_deduplicated(
        night_outcomes, join_keys, "true AS took_effect"
    )
    action_counts = aggregate(
        classified_actions.filter("night_move IS NOT NULL").join(
            success_flags, join_keys, "left"
        ),
        ["episode_id", "actor_id", "target_id", "night_move"],
        times="count(*)",
        effective="count(took_effect)",
    )
    with_model = join_player(action_counts, players, "actor_id", "model_name")
    success_count_expr = (
        "IF(night_move = 'inspect' AND target_team = 'Werewolves', times, effective)"
    )
    totals = aggregate(
        join_player(with_model, players, "target_id", "team AS target_team"),
        ["model_name", "night_move"],
        attempts=f"sum(IF({HAS_TARGET}, times, 0))",
        passes=f"sum(IF({HAS_TARGET}, 0, times))",
        successes=f"sum(IF({HAS_TARGET}, {success_count_expr}, 0))",
    )
    return totals.selectExpr("*", "try_divide(successes, attempts) AS success_rate")
