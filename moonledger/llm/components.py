"""Connected components, computed across the cluster for an edge table or within a task for a bounded block of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate
from moonledger.sources.storage import Stage

EDGE_SCHEMA = "a long, b long"

_MIN_BLOCKS = 8
_NODES_PER_BLOCK = 1 << 18
_SALT = "pmod(hash(a), 1024)"


def connected_components(edges: DataFrame, num_nodes: int, stage: Stage) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, given edges ``(a, b)`` over roughly ``num_nodes`` nodes.

    The root is the smallest node in the component. Each iteration hash-partitions the edges into blocks by their larger
    endpoint, contracts each block into a star forest, and redirects edges that end at an internal node to its parent.
    The edge count never grows. The centre of a large star is a hot key, so the join is salted: the centre's parent is
    replicated for each salt value its children use.
    """
    block_expr = f"pmod(xxhash64(greatest(a, b)), {max(_MIN_BLOCKS, num_nodes // _NODES_PER_BLOCK)}) AS block"
    while True:
        edges = stage(
            edges.selectExpr("a", "b", block_expr)
            .groupBy("block")
            .applyInArrow(_contract_block, EDGE_SCHEMA)
        )
        endpoints = edges.selectExpr(
            f"stack(2, a, b, NULL, b, NULL, {_SALT}) AS (node, smaller, salt)"
        )
        degrees = aggregate(
            endpoints,
            ["node"],
            parent="min(smaller)",
            degree="count(*)",
            salts="collect_set(salt)",
        )
        internal_nodes = stage(degrees.filter("parent IS NOT NULL AND degree > 1"))
        if internal_nodes.isEmpty():
            return edges.toDF("node", "root")
        parents = internal_nodes.selectExpr(
            "node AS b", "explode(salts) AS salt", "parent"
        )
        joined = edges.selectExpr("*", f"{_SALT} AS salt").join(
            parents, ["b", "salt"], "left"
        )
        edges = joined.selectExpr("a", "coalesce(parent, b) AS b")


def build_star_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Contract edges ``(a[i], b[i])`` into two rows: each non-root node and the smallest node in its component."""
    node_ids, inverse_indices = np.unique(np.append(a, b), return_inverse=True)
    roots, (a, b) = np.arange(len(node_ids)), np.split(inverse_indices, 2)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return np.stack([node_ids, node_ids[roots]]).compress(
        node_ids != node_ids[roots], axis=1
    )


def _contract_block(block: pa.Table) -> pa.Table:
    return pa.table(
        list(build_star_forest(block["a"].to_numpy(), block["b"].to_numpy())),
        ["a", "b"],
    )
