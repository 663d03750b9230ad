"""Graph algorithms for large collections of mostly small graphs.

Each small graph is packed into one row, so iterating over it needs no shuffle. Nodes are counted first, and graphs with
more than ``max_nodes`` nodes use an equivalent distributed algorithm with one round of joins per iteration.

``nodes`` has a graph key, an ``id`` and any attributes; duplicate rows count once. ``edges`` has one row per edge, with
the graph key, ``source``, ``target`` and ``weight``; edges that reference an unknown id are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.functions.expressions import let
from moonledger.operators.rows import (
    aggregate,
    union_by_name,
    with_columns_no_pushdown,
    with_group_totals,
)
from moonledger.sources.storage import truncate_lineage, materialize_state

MAX_LOCAL_NODES = 128


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    key: str,
    iterations: int,
    damping: float,
    max_nodes: int = MAX_LOCAL_NODES,
) -> DataFrame:
    """Add each node's ``incoming_weight`` and weighted PageRank ``score``. Dangling nodes distribute rank uniformly."""
    implementations = (
        partial(func, iterations, damping)
        for func in (_pagerank_local, _pagerank_distributed)
    )
    return _dispatch_by_size(nodes, edges, key, max_nodes, *implementations)


def connected_components(
    nodes: DataFrame, edges: DataFrame, key: str, max_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Add ``component``, the smallest id in each node's connected component. List every edge in both directions."""
    return _dispatch_by_size(
        nodes, edges, key, max_nodes, _components_local, _components_distributed
    )


def _dispatch_by_size(
    nodes: DataFrame,
    edges: DataFrame,
    key: str,
    max_nodes: int,
    run_local: Callable,
    run_distributed: Callable,
) -> DataFrame:
    large_graphs = aggregate(nodes, [key], size="count(DISTINCT id)").filter(
        f"size > {max_nodes:d}"
    )
    if large_graphs.isEmpty():
        return run_local(_pack_graphs(nodes, edges, key), key)
    large_graphs = truncate_lineage(large_graphs)
    small_graphs = _pack_graphs(
        nodes.join(large_graphs, key, "left_anti"),
        edges.join(large_graphs, key, "left_anti"),
        key,
    )
    nodes = truncate_lineage(nodes.distinct().join(large_graphs, key, "left_semi"))
    for endpoint in ("source", "target"):
        edges = edges.join(
            nodes.selectExpr(key, f"id AS {endpoint}"), [key, endpoint], "left_semi"
        )
    return run_local(small_graphs, key).unionByName(
        run_distributed(nodes, truncate_lineage(edges), key)
    )


def _pack_graphs(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Pack each graph into a row: ``nodes`` sorted by id, ``edges`` with source indices, and per-node ``incoming``."""
    attributes = ", ".join(
        ["id", *(column for column in nodes.columns if column not in (key, "id"))]
    )
    graphs = aggregate(
        nodes, [key], nodes=f"sort_array(collect_set(struct({attributes})))"
    )
    join_condition = F.expr(
        f"{key} = edge_key AND array_contains(nodes.id, source) AND array_contains(nodes.id, target)"
    )
    joined = graphs.join(
        edges.withColumnRenamed(key, "edge_key"), join_condition, "left"
    )
    edge_struct = (
        "struct(int(array_position(nodes.id, source)) - 1 AS source, target, weight)"
    )
    packed = aggregate(
        joined,
        [key, "nodes"],
        edges=f"collect_list({edge_struct}) FILTER (WHERE edge_key IS NOT NULL)",
    )
    incoming = "transform(nodes, node -> filter(edges, edge -> edge.target = node.id))"
    return with_columns_no_pushdown(packed, {"incoming": incoming})


def _pagerank_local(
    iterations: int, damping: float, graphs: DataFrame, key: str
) -> DataFrame:
    def total_weight_expr(edges: str) -> str:
        return f"aggregate({edges}, 0L, (total, edge) -> total + edge.weight)"

    outgoing_weights = f"transform(nodes, (node, i) -> {total_weight_expr('filter(edges, edge -> edge.source = i)')})"
    dangling_mass = "aggregate(zip_with(ranks, sent, (rank, weight) -> IF(weight = 0, rank, 0D)), 0D, (a, b) -> a + b)"
    contributions = "aggregate(inbox, shared, (total, edge) -> total + ranks[edge.source] * edge.weight / sent[edge.source])"
    update_expr = let(
        "shared",
        f"{dangling_mass} / size(nodes)",
        f"transform(incoming, inbox -> (1 - {damping}D) / size(nodes) + {damping}D * {contributions})",
    )
    initial_ranks = "array_repeat(1D / size(nodes), size(nodes))"
    scores = f"aggregate(array_repeat(0, {iterations:d}), {initial_ranks}, (ranks, unused) -> {update_expr})"
    ranked = with_columns_no_pushdown(
        with_columns_no_pushdown(graphs, {"sent": outgoing_weights}), {"score": scores}
    )
    return ranked.selectExpr(
        key, "inline(arrays_zip(nodes, incoming, score))"
    ).selectExpr(
        key, "nodes.*", f"{total_weight_expr('incoming')} AS incoming_weight", "score"
    )


def _pagerank_distributed(
    iterations: int, damping: float, nodes: DataFrame, edges: DataFrame, key: str
) -> DataFrame:
    node_keys = [key, "id"]
    incoming_edges = edges.withColumnRenamed("target", "id")
    ranks = materialize_state(
        with_group_totals(nodes, key, "id", size="count(*)", score="1 / count(*)")
        .join(
            aggregate(
                edges.withColumnRenamed("source", "id"), node_keys, sent="sum(weight)"
            ),
            node_keys,
            "left",
        )
        .join(
            aggregate(incoming_edges, node_keys, incoming_weight="sum(weight)"),
            node_keys,
            "left",
        )
    )
    score = F.expr(
        f"(1 - {damping}D) / size + {damping}D * (nvl(received, 0) + nvl(shared, 0))"
    )
    for _ in range(iterations):
        source_ranks = ranks.selectExpr(
            key, "id AS source", "score / sent AS per_weight"
        )
        contributions = aggregate(
            incoming_edges.join(source_ranks, [key, "source"]),
            node_keys,
            received="sum(per_weight * weight)",
        )
        dangling_share = aggregate(
            ranks.filter("sent IS NULL"), [key, "size"], shared="sum(score / size)"
        ).drop("size")
        joined = ranks.join(contributions, node_keys, "left").join(
            dangling_share, key, "left"
        )
        ranks = materialize_state(
            joined.withColumn("score", score).drop("received", "shared")
        )
    return ranks.drop("size", "sent").fillna({"incoming_weight": 0})


def _components_local(graphs: DataFrame, key: str) -> DataFrame:
    update_expr = """zip_with(labels, incoming,
        (label, inbox) -> aggregate(inbox, label, (lowest, edge) -> least(lowest, labels[edge.source])))"""
    labelled = with_columns_no_pushdown(
        graphs,
        {"component": f"aggregate(nodes, nodes.id, (labels, unused) -> {update_expr})"},
    )
    return labelled.selectExpr(key, "inline(arrays_zip(nodes, component))").select(
        key, "nodes.*", "component"
    )


def _components_distributed(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Propagate the minimum label with Shiloach-Vishkin hooking and shortcutting, so long chains converge quickly.

    Each node forwards its neighbours' minimum label to its parent (the node it is labelled with) and adopts its label.
    """
    node_keys = [key, "id"]
    labels = nodes.withColumn("component", F.col("id"))
    while True:
        source_labels = labels.selectExpr(key, "id AS source", "component AS offer")
        parents = labels.select(key, "id", "component")
        neighbour_labels = edges.withColumnRenamed("target", "id").join(
            source_labels, [key, "source"]
        )
        hooks = aggregate(neighbour_labels, node_keys, offer="min(offer)").join(
            parents, node_keys
        )
        shortcuts = parents.withColumnRenamed("component", "source").join(
            source_labels, [key, "source"]
        )
        candidate_labels = union_by_name(
            [
                hooks.selectExpr(key, "explode(array(id, component)) AS id", "offer"),
                shortcuts,
            ]
        )
        next_labels = materialize_state(
            labels.join(
                aggregate(candidate_labels, node_keys, lowest="min(offer)"), node_keys
            )
        )
        if next_labels.filter("lowest < component").isEmpty():
            return labels
        labels = next_labels.drop("component").withColumnRenamed("lowest", "component")
