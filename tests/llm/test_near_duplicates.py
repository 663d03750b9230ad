import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from moonledger.llm.components import connected_components, build_star_forest
from moonledger.llm.near_duplicates import drop_near_duplicates, jaccard_components
from moonledger.llm.queries import near_duplicate_components
from moonledger.sources.storage import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, threshold, width):
    shingles = {}
    min_similarity = Fraction(str(threshold))
    for doc_id, text in rows:
        words = re.findall(b"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        )

    roots = reference_components(
        shingles,
        (
            (a, b)
            for a in shingles
            for b in shingles
            if a < b and is_similar(shingles[a], shingles[b])
        ),
    )
    return sort_rows(
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [generate_text(rng.random(), 1)]
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate clusters around the similarity threshold, an edit chain, pairs, and texts sharing a long passage."""
    rng = random.Random(seed)
    texts = [
        edited(generate_text(cluster, 120), rng.randint(0, 5), rng)
        for cluster in (1, 2)
        for _ in range(150)
    ]
    chain = [generate_text(3, 100)]
    for _ in range(60):
        chain.append(edited(chain[-1], 1, rng))
    pairs = [
        edited(generate_text(pair, pair % 90 + 1), rng.randint(0, 1), rng)
        for pair in range(100, 250)
        for _ in range(2)
    ]
    overlapping = [
        f"{generate_text(rng.random(), rng.randint(1, 25))} {generate_text(4, 60)}"
        for _ in range(100)
    ]
    texts += chain + pairs + overlapping
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "width", "group_tokens"),
    [(0.85, 4, 1500), (0.8, 5, 1 << 18), (0.5, 2, 200)],
)
def test_components_match_brute_force_across_group_sizes(
    spark, threshold, width, group_tokens
):
    rows = make_near_duplicate_corpus(width)
    actual = jaccard_components(
        documents(spark, rows).repartition(3),
        threshold,
        width,
        group_tokens=group_tokens,
    )
    assert collect_sorted_tuples(actual) == brute_force(rows, threshold, width)


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    expected = brute_force(zip(docs["doc_id"], docs["text"]), 0.85, 4)
    assert (
        collect_sorted_tuples(
            near_duplicate_components(spark, str(data_root / "sf0.01"))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    originals = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (10, long_text),
        (20, "a b c d e f g h"),
        (30, "twice"),
        (None, "no id"),
    ]
    duplicates = [
        (11, f"{long_text} more"),
        (21, "A b  c\nd e f g h i"),
        (30, "twice"),
        (None, "WORD"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*originals, *duplicates, (30, "same id, other text")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == sort_rows(
        [*originals, (30, "same id, other text")]
    )
    components = collect_sorted_tuples(jaccard_components(docs))
    assert len(components) == docs.count()
    assert {(1, 0, 1), (2, 0, 2), (21, 5, 20), (None, 1, 3), (None, 1, None)} < set(
        components
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((599, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(400, 598), rng.randrange(400, 598)) for _ in range(120)]
    expected = sort_rows(
        (node, root)
        for node, root in reference_components(range(600), edges).items()
        if node != root
    )
    assert sort_rows(zip(*build_star_forest(*np.array(edges).T).tolist())) == expected
    with staging(spark, "components") as stage:
        assert (
            collect_sorted_tuples(
                connected_components(
                    spark.createDataFrame(edges * 2, "a long, b long"), 600, stage
                )
            )
            == expected
        )
