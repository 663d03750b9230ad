"""Tokenize batches of text and hash their words, character n-grams and word shingles."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moonledger.llm.segments import (
    lengths_to_offsets,
    bytes_to_arrow,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_GOLDEN_32 = np.uint32(0x9E3779B1)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "“”„‘’‚«»‹›¡¿…–—·•。、，！？"


def split_on_whitespace(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty tokens with their per-text offsets."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def extract_normalized_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return lowercase words without punctuation as a vocabulary, indices into it, and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words, offsets = split_on_whitespace(bytes_to_arrow(cleaned, offsets, pa.string()))
    encoded = words.dictionary_encode()
    return (
        pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _TYPOGRAPHIC_MARKS)),
        encoded.indices.to_numpy(),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_FIRST
    values = (values ^ values >> 27) * _MIX_SECOND
    return values ^ values >> 31


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each whole word, reading eight bytes at a time."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) >> 3
    remaining_bytes = np.repeat(lengths, block_counts) - 8 * concat_ranges(
        0, block_counts
    )
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    values = uint64_view[np.repeat(offsets[1:], block_counts) - remaining_bytes] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).view(np.uint64)
    return segment_sums(
        mix64(values + remaining_bytes.view(np.uint64) * _GOLDEN),
        lengths_to_offsets(block_counts),
    )


def character_ngrams(
    words: pa.StringArray, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return its n-gram hashes, below ``2**bits``, and their offsets."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    remaining_chars = np.repeat(
        np.cumsum(lengths, dtype=np.int32), lengths
    ) - np.arange(len(code_points), dtype=np.int32)
    rolling_hashes = np.full(len(code_points), _GOLDEN_32)
    hashes_by_order = []
    for order in range(1, max(orders) + 1):
        rolling_hashes = (
            rolling_hashes ^ rolling_hashes >> 15 ^ np.roll(code_points, 1 - order)
        ) * _GOLDEN_32
        if order in orders:
            hashes_by_order.append(rolling_hashes >> 32 - bits)
    ngrams = np.stack(hashes_by_order, axis=1)[
        np.stack([remaining_chars >= order for order in sorted(orders)], axis=1)
    ]
    return ngrams.view(np.int32), lengths_to_offsets(
        sum(np.maximum(lengths - order + 1, 0) for order in orders)
    )


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct, ASCII-lowercased ``width``-word shingles, and their offsets.

    A text with fewer than ``width`` words yields a single shingle, and a text without words yields none.
    """
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(word_hashes(words), np.repeat(offsets[1:], padding), 0)
    rolling_hashes = hashes
    for shift in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * _MIX_FIRST + hashes[shift:]

    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
            )
        ]
    ).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
