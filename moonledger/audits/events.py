"""Reconcile the moderator log with the stored results and audit its timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.behaviour.votes import vote_session_tallies
from moonledger.functions.json_values import extract_payload_fields
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.operators.sequences import get_chunk_size
from moonledger.schemas import EVENT_KEY, PLAYER_KEY
from moonledger.timeline.outcomes import extract_outcomes
from moonledger.timeline.sessions import (
    UNRECORDED,
    assign_sessions,
    outcomes_with_position,
)
from moonledger.timeline.turn_orders import SCOPE_KEY


def final_result_reconciliation(players: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each player's stored role, win and survival with the game start, game end and elimination events.

    A comparison is null if either side is missing.
    """
    role_assignments = events.filter("event_name = 'game_start'").selectExpr(
        *EVENT_KEY,
        f"inline(array({extract_payload_fields('player_id string, role string, team string')}))",
    )
    initial_roles = aggregate(
        role_assignments,
        PLAYER_KEY,
        card="min(struct(batch_index, entry_index, role, team))",
    )
    winners = aggregate(
        events.filter("event_name = 'game_end'"),
        ["episode_id"],
        winner_ids=f"max_by({extract_payload_fields('winner_ids array<string>')}.winner_ids, struct(batch_index, entry_index))",
    )
    eliminations = (
        extract_outcomes(events)
        .filter("marker_kind = 'elimination'")
        .withColumnRenamed("target_id", "player_id")
    )
    elimination_counts = aggregate(eliminations, PLAYER_KEY, eliminations="count(*)")
    return (
        select_deduplicated(
            players, PLAYER_KEY, "role", "team", "is_winner", "is_alive_final"
        )
        .join(initial_roles, list(PLAYER_KEY), "left")
        .join(elimination_counts, list(PLAYER_KEY), "left")
        .join(winners, "episode_id", "left")
        .fillna({"eliminations": 0})
        .selectExpr(
            *PLAYER_KEY,
            "IF(card IS NULL, NULL, role <=> card.role AND team <=> card.team) AS role_agrees",
            "is_winner = array_contains(array_compact(winner_ids), player_id) AS winner_agrees",
            "eliminations",
            "eliminations = int(NOT is_alive_final) AS survival_agrees",
        )
    )


def election_reconciliation(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each announced election result with the votes submitted in its session.

    ``agrees`` is true if the elected player has the most votes, including ties, or if nobody was elected and there was
    no sole leader. It is null if the announcement has no target or no recorded turn order precedes it.
    """
    # Use a struct as the join key so that sessions still match when day or phase is null.
    join_key_expr = f"struct({', '.join(SCOPE_KEY)}, session_key) AS ballot"
    session_leaders = aggregate(
        vote_session_tallies(actions, events)
        .filter("standing IN ('leader', 'tied')")
        .selectExpr("*", join_key_expr),
        ["ballot"],
        leader_ids="collect_list(target_id)",
        leaders="count(*)",
        leading_votes="max(votes)",
    )
    vote_results = assign_sessions(
        outcomes_with_position(events).filter("marker_kind = 'vote_result'"), events
    )
    with_leaders = (
        vote_results.selectExpr("*", join_key_expr)
        .join(session_leaders, "ballot", "left")
        .fillna(0, ["leaders", "leading_votes"])
    )
    return with_leaders.selectExpr(
        *EVENT_KEY,
        "day",
        "phase",
        "session_key",
        "target_id AS elected_id",
        "leaders",
        "leading_votes",
        f"""CASE WHEN target_id IS NULL OR session_key = '{UNRECORDED}' THEN NULL
                 WHEN target_id = '-1' THEN leaders <> 1
                 ELSE array_contains(leader_ids, target_id) IS TRUE END AS agrees""",
    )


def event_clock_audit(events: DataFrame) -> DataFrame:
    """Report each game's time range, and how often and how far its timestamps go backwards in log order.

    Consecutive events are compared within each chunk of batches first, then across chunk boundaries.
    """
    sort_key = "struct(batch_index, entry_index)"
    chunked_events = select_deduplicated(
        events, EVENT_KEY, "unix_micros(created_at) AS micros"
    ).selectExpr(
        "*",
        f"batch_index DIV {get_chunk_size(events.sparkSession)} AS chunk",
        "micros IS NULL AS is_untimed",
    )
    # Partition events with null timestamps separately so they never fall between two timestamped events.
    chunk_keys = ["episode_id", "is_untimed", "chunk"]
    time_deltas = chunked_events.selectExpr(
        "*",
        f"micros - lag(micros) OVER (PARTITION BY {', '.join(chunk_keys)} ORDER BY batch_index, entry_index) AS tick",
    )
    chunk_stats = aggregate(
        time_deltas,
        chunk_keys,
        events="count(*)",
        earliest="min(micros)",
        latest="max(micros)",
        opening=f"min_by(micros, {sort_key})",
        closing=f"max_by(micros, {sort_key})",
        backward="count_if(tick < 0)",
        least_tick="min(tick)",
        greatest_tick="max(tick)",
    )
    with_boundary_deltas = chunk_stats.selectExpr(
        "*",
        "opening - lag(closing) OVER (PARTITION BY episode_id, is_untimed ORDER BY chunk) AS seam",
    )
    return aggregate(
        with_boundary_deltas,
        ["episode_id"],
        events="sum(events)",
        untimed_events="sum(IF(is_untimed, events, 0))",
        earliest_at="timestamp_micros(min(earliest))",
        latest_at="timestamp_micros(max(latest))",
        backward_events="sum(backward) + count_if(seam < 0)",
        max_backward_micros="-least(min(least_tick), min(seam), 0)",
        max_forward_micros="greatest(max(greatest_tick), max(seam), 0)",
    )
