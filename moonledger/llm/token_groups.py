"""Exact Jaccard set-similarity self-join using a token-group matrix (based on Li, Yu and Koudas, 2021).

Similar sets are assigned to groups of bounded size, and each group stores the union of its members' tokens. These
unions are the columns of a sparse token-by-group matrix. A query's overlap with a union is an upper bound on its
overlap with any member, so groups whose bound is below the threshold are pruned. Grouping affects only performance.

Only connectivity is needed, so two optimizations avoid the all-pairs cost of large near-duplicate clusters. Each group
comparison emits only a spanning forest. Large clusters are also *pre-linked* within their groups: all groups of such a
cluster then form one matrix column, and its members do not need to query each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_forest,
)
from moonledger.llm.segments import flatten_lists, offsets_to_segment_ids
from moonledger.llm.thresholds import required_overlap
from moonledger.operators.membership import bloom_might_contain
from moonledger.operators.rows import aggregate, join_salted, with_group_totals
from moonledger.sources.storage import Stage

_MIN_HASHES = 5
_MEMBERS_PER_GROUP = 512
_BLOCK_TOKENS = 4096
_MEMBERS = "collect_list(struct(set_id, tokens))"


def similar_set_components(
    sets: DataFrame, threshold: Fraction, group_tokens: int, stage: Stage
) -> DataFrame:
    """Return the connected components ``(node, root)`` of sets linked by a Jaccard similarity of ``threshold`` or more.

    ``sets`` must be materialized, with columns ``set_id``, ``size`` and ``tokens`` (hashes in ascending order). Each
    group holds up to roughly ``group_tokens`` tokens, or a single set that exceeds that limit.
    """
    anchors = stage(_select_anchors(sets, group_tokens))
    num_nodes = sets.count()
    initial_components = connected_components(
        _compare_groups(_hot_anchor_groups(sets, anchors), threshold), num_nodes, stage
    )
    groups = stage(_build_groups(sets, _columns(anchors, initial_components, stage)))
    queries = stage(_build_probe_queries(groups, threshold, stage))
    candidates = stage(
        _assign_hash_parts(stage(_find_candidate_columns(queries)), "column")
    )

    intra_group_edges = _compare_groups(
        groups.filter("parts = 1 AND size(members) > 1").select("tokens", "members"),
        threshold,
    )
    inter_group_edges = _compare_groups(
        _join_queries_to_groups(candidates, queries, groups), threshold
    )
    return connected_components(
        intra_group_edges.union(inter_group_edges).union(initial_components),
        num_nodes,
        stage,
    )


def _select_anchors(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Compute each set's ``load`` (fraction of group capacity) and ``anchors`` (tokens similar sets likely share).

    Anchors are the smallest token hashes, except those much rarer (edits) or more common (boilerplate) than the rest.
    """
    load_expr = f"double(size) / {group_tokens} + 1d / {_MEMBERS_PER_GROUP} AS load"
    min_hashes = sets.selectExpr(
        "set_id", load_expr, f"explode(slice(tokens, 1, {_MIN_HASHES})) AS token"
    )
    with_counts = with_group_totals(min_hashes, "token", "set_id", uses="count(*)")
    ranked_tokens = aggregate(
        with_counts,
        ["set_id", "load"],
        ranked="sort_array(collect_list(struct(uses, token)))",
    )
    near_median_expr = "filter(ranked, entry -> entry.uses / ranked[int(size(ranked) / 2)].uses BETWEEN 0.6 AND 3)"
    return ranked_tokens.selectExpr(
        "set_id", "load", f"sort_array({near_median_expr}.token) AS anchors"
    )


def _assign_hash_parts(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition each key's sets, adding the partition count ``parts`` (from total load) and the index ``part``."""
    # Integer sums are order-independent, so a retried task computes the same partition count.
    with_parts = with_group_totals(
        df,
        key,
        "set_id",
        parts="int(least(ceil(sum(decimal(load * 1e6)) / 1e6), count(*)))",
    )
    return with_parts.selectExpr(
        "*", f"int(pmod(xxhash64(set_id, {key}), parts)) AS part"
    )


def _hot_anchor_groups(sets: DataFrame, anchors: DataFrame) -> DataFrame:
    """Group the sets whose shared anchor overflows one group. Two different hash partitionings connect the groups."""
    family_expr = "explode(array(xxhash64(anchors[0], 0), xxhash64(coalesce(get(anchors, 1), anchors[0]), 1))) AS family"
    hot_assignments = _assign_hash_parts(
        anchors.selectExpr("set_id", "load", family_expr), "family"
    ).filter("parts > 1")
    groups = aggregate(
        sets.join(hot_assignments, "set_id"), ["family", "part"], members=_MEMBERS
    )
    return _with_token_union(groups).select("tokens", "members")


def _columns(
    anchors: DataFrame, initial_components: DataFrame, stage: Stage
) -> DataFrame:
    """Assign each set to a group ``(column, part)``. Only columns of pre-linked clusters have multiple ``parts``."""
    with_roots = anchors.join(
        initial_components.toDF("set_id", "root"), "set_id", "left"
    )
    by_root = stage(
        _assign_hash_parts(
            with_roots.selectExpr("*", "coalesce(root, set_id) AS column"), "column"
        )
    )
    prelinked = by_root.filter("parts > 1").select(
        "set_id", "load", "column", "part", "parts"
    )
    remaining = by_root.filter("parts = 1").selectExpr(
        "set_id", "load", "anchors[0] AS family"
    )
    return prelinked.union(
        _assign_hash_parts(remaining, "family").selectExpr(
            "set_id", "load", "xxhash64(family, part)", "0", "1"
        )
    )


def _build_groups(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    members_expr = "collect_list(struct(set_id, tokens, load))"
    return _with_token_union(
        aggregate(
            sets.join(assignments, "set_id"),
            ["column", "part", "parts"],
            members=members_expr,
        )
    )


def _with_token_union(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "tokens", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    )


def _build_probe_queries(
    groups: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Return the sets that share enough tokens with other columns, with their rarest shared tokens as ``probes``.

    This is prefix filtering: there is one more probe than the number of shared tokens a match may lack. A column with
    none of the probes therefore cannot meet the threshold, and the long matrix rows of frequent tokens are never read.
    """
    matrix = groups.selectExpr("column", "part", "explode(tokens) AS token")
    token_stats = aggregate(
        matrix, ["token"], holders="count(*)", contested="min(column) < max(column)"
    )
    shared_tokens = stage(token_stats.filter("contested").drop("contested"))
    entries = stage(
        matrix.filter(
            bloom_might_contain(F.col("token"), shared_tokens.select("token"))
        )
    )
    ranked_tokens = aggregate(
        join_salted(entries, shared_tokens, ["token"], "column, part"),
        ["column", "part"],
        rarest_first="sort_array(collect_list(struct(holders, token))).token",
    )
    members = groups.drop("tokens").join(ranked_tokens, ["column", "part"])
    members = members.selectExpr(
        "struct(parts, IF(parts = 1, size(members), 0) AS sets, column) AS home", "*"
    )
    members = members.selectExpr("home", "rarest_first", "inline(members)")
    with_shared = members.withColumn(
        "shared", F.explode(F.array(F.array_intersect("rarest_first", "tokens")))
    )
    slack_expr = f"size(shared) - {required_overlap('size(tokens)', threshold)}"
    probes_expr = f"slice(shared, 1, {slack_expr} + 1) AS probes"
    return with_shared.filter(f"{slack_expr} >= 0").selectExpr(
        "set_id", "home", "load", "tokens", probes_expr
    )


def _find_candidate_columns(queries: DataFrame) -> DataFrame:
    """Pair each query with the larger columns that share one of its probes. Similar sets always share a probe."""
    probes = queries.selectExpr("set_id", "load", "home", "explode(probes) AS token")
    inverted_index = probes.selectExpr("token", "home AS host").distinct()
    matches = join_salted(probes, inverted_index, ["token"], "set_id").filter(
        "home < host"
    )
    return matches.selectExpr(
        "set_id", "load", "host.column", "host.parts AS host_parts"
    ).distinct()


def _join_queries_to_groups(
    candidates: DataFrame, queries: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join bounded-size query batches to their candidate groups, returning one row per group and batch."""
    candidate_queries = candidates.withColumnRenamed("part", "party").join(
        queries.select("set_id", "tokens"), "set_id"
    )
    query_batches = aggregate(
        candidate_queries, ["column", "host_parts", "party"], visitors=_MEMBERS
    )
    replicated = query_batches.selectExpr(
        "column", "party", "visitors", "explode(sequence(0, host_parts - 1)) AS part"
    )
    return join_salted(replicated, groups, ["column", "part"], "party").select(
        "tokens", "members", "visitors"
    )


def _compare_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    return groups.mapInArrow(
        lambda batches: _compare_group_batches(batches, threshold), EDGE_SCHEMA
    )


class _LocalSets(NamedTuple):
    """Sets projected onto a group's token union: ids, full sizes, and the set and union index of each matched token."""

    ids: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, sets: pa.StructArray, token_union: np.ndarray) -> _LocalSets:
        """Build the projection by looking up each set's tokens in the group's sorted token union."""
        tokens, offsets = flatten_lists(sets.field("tokens"))
        indices = np.searchsorted(token_union, tokens.to_numpy())
        in_union = token_union.take(indices, mode="clip") == tokens.to_numpy()
        return cls(
            sets.field("set_id").to_numpy(),
            np.diff(offsets),
            offsets_to_segment_ids(offsets)[in_union],
            indices[in_union],
        )

    def qualifying(self, threshold: Fraction) -> _LocalSets:
        """Return the sets whose overlap with the union, an upper bound for any member, meets the threshold."""
        upper_bounds = np.bincount(self.owners, minlength=len(self.ids))
        set_mask = (
            upper_bounds * threshold.denominator >= self.sizes * threshold.numerator
        )
        token_mask = set_mask[self.owners]
        return _LocalSets(
            self.ids[set_mask],
            self.sizes[set_mask],
            (np.cumsum(set_mask) - 1)[self.owners[token_mask]],
            self.places[token_mask],
        )

    def incidence(self, start: int, width: int) -> np.ndarray:
        """Return the binary set-by-token incidence matrix for ``width`` tokens of the union, from index ``start``."""
        in_block = (self.places >= start) & (self.places < start + width)
        block = np.zeros((len(self.ids), width), np.float32)
        block[self.owners[in_block], self.places[in_block] - start] = 1
        return block


def _compare_group_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare each group's members with the qualifying queries in ``visitors``, or with each other if it is absent."""
    for batch in batches:
        forests = [np.zeros((2, 0), np.int64)]
        for row in range(len(batch)):
            token_union = batch["tokens"][row].values.to_numpy()
            queries = members = _LocalSets.read(
                batch["members"][row].values, token_union
            )
            if "visitors" in batch.column_names:
                queries = _LocalSets.read(
                    batch["visitors"][row].values, token_union
                ).qualifying(threshold)
            if len(queries.ids):
                forests.append(
                    _spanning_edges(queries, members, len(token_union), threshold)
                )
        yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])


def _spanning_edges(
    queries: _LocalSets, members: _LocalSets, num_tokens: int, threshold: Fraction
) -> np.ndarray:
    overlaps = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    for start in range(0, num_tokens, _BLOCK_TOKENS):
        width = min(_BLOCK_TOKENS, num_tokens - start)
        overlaps += (
            queries.incidence(start, width) @ members.incidence(start, width).T
        ).astype(np.int64)
    union_sizes = queries.sizes[:, None] + members.sizes - overlaps
    query_indices, member_indices = np.nonzero(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    return build_star_forest(queries.ids[query_indices], members.ids[member_indices])
