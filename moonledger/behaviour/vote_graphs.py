"""Per-game player graphs built from day votes. Votes are aggregated into edges first, which bounds the graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.game import IS_DAY_VOTE, HAS_TARGET
from moonledger.operators.graphs import connected_components, pagerank
from moonledger.operators.rows import aggregate, select_deduplicated, with_group_totals
from moonledger.schemas import ACTION_KEY
from moonledger.silver.roster import join_player_by_chunk
from moonledger.sources.storage import truncate_lineage


def player_suspicion_rank(
    actions: DataFrame, players: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute player suspicion scores using PageRank on day votes, excluding self-votes. Scores sum to 1 per game."""
    non_self_votes = actions.filter(f"{IS_DAY_VOTE} AND actor_id <> target_id")
    votes = select_deduplicated(
        non_self_votes, ACTION_KEY, "actor_id AS source", "target_id AS target"
    )
    edges = aggregate(votes, ["episode_id", "source", "target"], weight="count(*)")
    scores = pagerank(
        players.selectExpr("episode_id", "player_id AS id"),
        edges,
        "episode_id",
        iterations,
        damping,
    )
    return scores.selectExpr(
        "episode_id",
        "id AS player_id",
        "incoming_weight AS votes_received",
        "score AS suspicion",
    )


def build_co_voting_edges(
    actions: DataFrame, players: DataFrame, min_days: int = 2
) -> DataFrame:
    """Build bidirectional edges between players who voted for the same target on at least ``min_days`` days.

    The weight is the number of such days. Votes are reduced to one co-voter set per player and day to avoid a self-join.
    """
    targeted_votes = actions.filter(
        f"{IS_DAY_VOTE} AND {HAS_TARGET} AND day IS NOT NULL"
    )
    player_votes = join_player_by_chunk(
        targeted_votes, players, "actor_id", "team", how="inner"
    )
    voters_by_target = aggregate(
        player_votes,
        ["episode_id", "day", "target_id"],
        voters="sort_array(collect_set(actor_id))",
    )
    daily_co_voters = aggregate(
        voters_by_target.filter("size(voters) > 1").selectExpr(
            "*", "explode(voters) AS source"
        ),
        ["episode_id", "day", "source"],
        allies="array_remove(array_distinct(flatten(collect_set(voters))), source)",
    )
    co_voter_pairs = daily_co_voters.selectExpr(
        "episode_id", "source", "explode(allies) AS target"
    )
    return aggregate(co_voter_pairs, co_voter_pairs.columns, weight="count(*)").filter(
        f"weight >= {min_days:d}"
    )


def voting_blocs(
    actions: DataFrame, players: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find each game's blocs: connected components of :func:`build_co_voting_edges`, labelled by their first member."""
    nodes = players.selectExpr("episode_id", "player_id AS id", "team")
    components = connected_components(
        nodes, build_co_voting_edges(actions, players, min_days), "episode_id"
    )
    members = truncate_lineage(
        components.selectExpr("*", "struct(episode_id, component) AS bloc")
    )
    with_bloc_counts = with_group_totals(
        members,
        "bloc",
        "id",
        bloc_size="count(*)",
        bloc_wolves="count_if(team = 'Werewolves')",
    )
    return with_bloc_counts.selectExpr(
        "episode_id",
        "id AS player_id",
        "component AS bloc_id",
        "bloc_size",
        "bloc_wolves",
    )
