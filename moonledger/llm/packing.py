"""Pack tokenised documents into training sequences, ordered by document id.

Splitting is free at a document boundary, has a small penalty at a sentence boundary, and has a larger one inside a very
long sentence. Dynamic programming selects the splits that minimise padding plus penalties. The cost of each split is a
minimum over a sliding window of earlier splits, computed in amortised constant time with a monotonic queue.

Documents are range-partitioned by id into blocks of roughly equal row count, and each block is packed independently.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moonledger.llm.segments import (
    bytes_to_arrow,
    flatten_bytes,
    concat_ranges,
    run_offsets,
)
from moonledger.llm.texts import apply_to_text, named, broadcast_model
from moonledger.llm.tokens import ENCODING_BYTES, load_encoder
from moonledger.operators.rows import aggregate

_SAMPLED_IDS_PER_BLOCK = 16
_MAX_BLOCKS = 1 << 18
_RUN_BYTES = 8 << 20
_SENTENCE_END_PATTERN = re.compile(r"""[.!?。！？]["'”’)\]]*\Z|\n\Z""")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingRules:
    """Maximum sequence length in tokens, and penalties for splitting a document, measured in padding tokens."""

    length: int = 2048
    sentence_penalty: int = 24
    forced_penalty: int = 96
    forced_cut_spacing: int = 64

    def __post_init__(self) -> None:
        if self.length < 1 or self.forced_cut_spacing < 1:
            raise ValueError(
                "The length of a sequence and the spacing of forced cuts must be positive"
            )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 1024,
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and pack into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian uint32 token ids. Sequence ids increase with the
    integer document ids but are not consecutive. The result does not depend on how the input is partitioned.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates; within a block, rows with the same id are ordered by their tokens. If one id fills
    several blocks, its rows are distributed across them by text hash. Rows with a null id are distributed across all
    blocks. Ties between splits go to the latest one. Empty input gives empty output, and other columns are ignored.
    """
    get_encoder = broadcast_model(docs.sparkSession, load_encoder(tokenizer_path))
    token_strings = load_encoder(tokenizer_path).spellings()
    ends_sentence = np.zeros(max(len(token_strings), end_id + 1), bool)
    ends_sentence[: len(token_strings)] = [
        _SENTENCE_END_PATTERN.search(token) is not None for token in token_strings
    ]
    token_dtype = np.min_scalar_type(len(ends_sentence) - 1).newbyteorder("<")

    def encode(texts: pa.StringArray) -> pa.BinaryArray:
        token_ids, offsets = get_encoder().ids(texts)
        terminated_ids = np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
        return bytes_to_arrow(
            terminated_ids, offsets + np.arange(len(offsets)), pa.binary()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for batch in _rebatch_by_block(batches):
            data, offsets = flatten_bytes(batch["ids"])
            first_sequence_id = max(next_sequence_id, batch["block"][0].as_py() << 32)
            token_ids = data.view(token_dtype)
            offsets = offsets // token_dtype.itemsize
            splits = find_optimal_splits(
                *find_candidate_splits(ends_sentence[token_ids], offsets, rules),
                rules.length,
            )
            next_sequence_id = first_sequence_id + len(splits) - 1
            yield _pieces(
                batch["doc_id"], token_ids, offsets, splits, first_sequence_id
            )

    texts_df = docs.select(
        named(id_column).cast("long").alias("doc_id"), named(text_column).alias("text")
    )
    token_ids = apply_to_text(texts_df, encode, "text", "binary", ENCODING_BYTES)
    encoded_df = texts_df.select(
        "doc_id",
        _assign_block_id(texts_df, block_documents).alias("block"),
        token_ids.alias("ids"),
    )
    return (
        encoded_df.repartition("block")
        .sortWithinPartitions("block", "doc_id", "ids")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingRules.length
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``piece_lengths`` (for attention masks), ``padding`` and ``ids``.

    A sequence is padded to ``length``, unless its own length is a power of two and it can be batched as is.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, length, ids)))"
    sequences_df = aggregate(
        pieces, ["sequence_id"], parts=sorted_pieces_expr, filled="sum(length)"
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return sequences_df.selectExpr(
        "sequence_id",
        "parts.length AS piece_lengths",
        f"IF(bit_count(filled) = 1, 0, {length} - filled) AS padding",
        f"concat(aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)), unhex(repeat('{pad_hex}', padding))) AS ids",
    )


def find_candidate_splits(
    ends_sentence: np.ndarray, doc_offsets: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split positions, including 0 and the end, and the penalty for each."""
    is_boundary = np.append(False, ends_sentence)
    # Avoid splitting between a document's last sentence and its end-of-document token.
    is_boundary[doc_offsets[1:] - 1] = False
    is_boundary[doc_offsets] = True
    positions = np.flatnonzero(is_boundary)
    penalties = np.full(len(positions), rules.sentence_penalty)
    penalties[np.searchsorted(positions, doc_offsets)] = 0

    spacing = min(rules.forced_cut_spacing, rules.length)
    forced_counts = (np.diff(positions) - 1) // spacing
    preceding_idx = np.repeat(np.arange(len(forced_counts)), forced_counts)
    forced_positions = positions[preceding_idx] + spacing * concat_ranges(
        1, forced_counts
    )
    return np.insert(positions, preceding_idx + 1, forced_positions), np.insert(
        penalties, preceding_idx + 1, rules.forced_penalty
    )


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the splits, at most ``length`` apart and including both endpoints, that minimise padding plus penalties.

    ``cost[j] = min(cost[i] + positions[i]) + length - positions[j] + penalties[j]``, over splits ``i`` in the window.
    The queue holds the splits that can still attain that minimum, in ascending order of ``cost + position``.
    """
    window, backpointers = deque([(0, 0, 0)]), [0]
    for idx, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while window[0][1] < position - length:
            window.popleft()
        min_key, _, best_idx = window[0]
        backpointers.append(best_idx)
        key = min_key + length + penalty
        while window[-1][0] >= key:
            window.pop()
        window.append((key, position, idx))

    path = [len(backpointers) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return positions[path[::-1]]


def _compute_block_boundaries(rows: DataFrame, block_documents: int) -> np.ndarray:
    """Return the highest document id of each block except the last. An id repeats for each extra block its rows fill.

    Boundaries come from a bounded, hash-based sample, so they are deterministic across runs.
    """
    stride = (
        max(block_documents, rows.count() // _MAX_BLOCKS) // _SAMPLED_IDS_PER_BLOCK + 1
    )
    sample_count_expr = (
        f"(count(*) + pmod(xxhash64(doc_id) % {stride} - 1, {stride})) DIV {stride}"
    )
    sampled = (
        aggregate(
            rows.filter("doc_id IS NOT NULL"), ["doc_id"], draws=sample_count_expr
        )
        .filter("draws > 0")
        .toArrow()
    )
    doc_ids = np.sort(
        np.repeat(sampled["doc_id"].to_numpy(), sampled["draws"].to_numpy())
    )
    return doc_ids[_SAMPLED_IDS_PER_BLOCK::_SAMPLED_IDS_PER_BLOCK]


def _assign_block_id(rows: DataFrame, block_documents: int) -> Column:
    get_boundaries = broadcast_model(
        rows.sparkSession, _compute_block_boundaries(rows, block_documents)
    )

    @F.arrow_udf("long")
    def lookup_block_id(ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        doc_ids = ids.fill_null(0).to_numpy()
        is_null = ids.is_null().to_numpy(zero_copy_only=False)
        start_block = np.where(is_null, 0, np.searchsorted(get_boundaries(), doc_ids))
        end_block = np.where(
            is_null,
            len(get_boundaries()) + 1,
            np.searchsorted(get_boundaries(), doc_ids, "right"),
        )
        return pa.array(
            start_block
            + text_hashes.to_numpy() % np.maximum(end_block - start_block, 1)
        )

    return lookup_block_id("doc_id", F.xxhash64("text"))


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows by block, splitting large blocks at fixed byte offsets regardless of Spark's batching."""
    buffer = []
    buffer_key = None
    block_id = None
    block_bytes = 0
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["block"].to_numpy())):
            if batch["block"][start] != block_id:
                block_id, block_bytes = batch["block"][start], 0
            offsets = block_bytes + flatten_bytes(batch["ids"][start:end])[1]
            chunk_ids = offsets[:-1] // _RUN_BYTES
            block_bytes = offsets[-1]
            for chunk_start, chunk_end in pairwise(run_offsets(chunk_ids)):
                if buffer and buffer_key != (block_id, chunk_ids[chunk_start]):
                    yield pa.concat_batches(buffer)
                    buffer = []
                buffer.append(batch[start + chunk_start : start + chunk_end])
                buffer_key = (block_id, chunk_ids[chunk_start])
    if buffer:
        yield pa.concat_batches(buffer)


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": bytes_to_arrow(ids.astype("<u4"), piece_offsets, pa.binary()),
        }
    )
