import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moonledger.llm import packing
from moonledger.llm.packing import (
    PackingRules,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from moonledger.llm.queries import packed_pieces
from moonledger.llm.tokens import default_tokenizer_path
from moonledger.session import overridden_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

END = 1


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


def sort_and_check_layout(pieces, sequence_length):
    """Return the pieces in packed order, asserting that they fill each sequence contiguously from offset 0."""
    sorted_pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    next_offsets = defaultdict(int)
    for piece in sorted_pieces:
        assert (
            piece.offset == next_offsets[piece.sequence_id]
            and 0 < piece.length <= sequence_length - piece.offset
        )
        next_offsets[piece.sequence_id] += piece.length
    return sorted_pieces


def unpack_documents(pieces, sequence_length):
    """Reconstruct documents as (doc_id, token_ids) pairs by reading the sequences in order."""
    docs = []
    for piece in sort_and_check_layout(pieces, sequence_length):
        if piece.start == 0:
            docs.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (docs[-1][0], len(docs[-1][1]))
        docs[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    return docs


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=10)
)
def test_optimal_splits_match_brute_force_minimum_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_by_position = dict(zip(positions, penalties))

    def compute_cost(splits):
        return sum(
            np.inf if b - a > 10 else 10 - (b - a) + penalty_by_position[b]
            for a, b in itertools.pairwise(splits)
        )

    interior_subsets = (
        subset
        for size in range(len(steps))
        for subset in itertools.combinations(positions[1:-1], size)
    )
    actual = find_optimal_splits(positions, penalties, 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in interior_subsets
    )


def test_cost_tie_resolves_to_latest_split():
    assert find_optimal_splits(
        np.array([0, 4, 6, 8, 12]), np.zeros(5, int), 10
    ).tolist() == [0, 8, 12]


@pytest.mark.parametrize(
    ("sentence_penalty", "expected"),
    [
        (1, [["a b c d", "e f."], [" g h.", "i j k l"]]),
        (20, [["a b c d"], ["e f. g h."], ["i j k l"]]),
    ],
)
def test_splits_at_sentence_boundary_only_when_savings_exceed_penalty(
    spark, library, sentence_penalty, expected
):
    docs = documents(spark, enumerate(["a b c d", "e f. g h.", "i j k l"]))
    pieces = sort_and_check_layout(
        pack_documents(docs, END, PackingRules(9, sentence_penalty)), 9
    )
    sequences = (
        parts for _, parts in itertools.groupby(pieces, lambda piece: piece.sequence_id)
    )
    token_ids = [
        [np.frombuffer(piece.ids, "<u4") for piece in parts] for parts in sequences
    ]
    assert [
        [library.decode(part[part != END].tolist()) for part in parts]
        for parts in token_ids
    ] == expected


def test_preserves_order_and_token_ids_across_blocks_runs_and_partitions(
    spark, library, monkeypatch
):
    monkeypatch.setattr(packing, "_RUN_BYTES", 5000)
    rows = [(i * 10**15, generate_text(i, i % 90)) for i in range(-200, 200)]
    docs = documents(spark, rows)
    rules = PackingRules(length=128)
    pieces = pack_documents(docs, END, rules, block_documents=50)
    assert unpack_documents(pieces, 128) == [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in rows
    ]
    assert pieces.selectExpr("count(DISTINCT sequence_id >> 32)").first()[0] > 3
    expected = collect_sorted_tuples(pieces)
    with overridden_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            collect_sorted_tuples(
                pack_documents(docs.repartition(5), END, rules, block_documents=50)
            )
            == expected
        )


@pytest.mark.parametrize("crowded_id", [100, None])
def test_distributes_skewed_doc_id_across_blocks(spark, library, crowded_id):
    rows = [(i if i < 400 else crowded_id, generate_text(i, 5)) for i in range(1000)]
    pieces = pack_documents(
        documents(spark, rows), END, PackingRules(length=128), block_documents=50
    )
    docs = unpack_documents(pieces, 128)
    assert sort_rows(docs) == sort_rows(
        (doc_id, reference_token_ids(library, text)) for doc_id, text in rows
    )
    doc_ids = [doc_id for doc_id, _ in docs if doc_id is not None]
    assert doc_ids == sorted(doc_ids)
    block_sizes = (
        pieces.filter("start = 0")
        .selectExpr("sequence_id >> 32 AS block")
        .groupBy("block")
        .count()
    )
    assert max(size for _, size in block_sizes.collect()) < 250


def test_handles_edge_case_rows(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "no stop " * 40_000),
        (8, "twice"),
        (8, "twice"),
        (8, "tied"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert sort_rows(unpack_documents(pack_documents(docs, END), 2048)) == sort_rows(
        expected
    )
    assert pack_documents(docs.limit(0), END).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark, library):
    pieces = pack_documents(
        documents(spark, enumerate(["a b c", "d e", "f"])), END, PackingRules(length=6)
    )
    actual = [
        row[1:3] + (np.frombuffer(row.ids, "<u4").tolist(),)
        for row in assemble_sequences(pieces, 9, 6).collect()
    ]
    padded = [
        *reference_token_ids(library, "d e"),
        *reference_token_ids(library, "f"),
        9,
    ]
    assert sorted(actual) == [
        ([3, 2], 1, padded),
        ([4], 0, reference_token_ids(library, "a b c")),
    ]


def test_query_packs_sample_documents_with_low_padding_overhead(
    spark, data_root, library
):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    token_ids = {
        doc_id: np.array(reference_token_ids(library, text), "<u4")
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    pieces = sort_and_check_layout(
        packed_pieces(spark, str(data_root / "sf0.01")), 2048
    )
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
