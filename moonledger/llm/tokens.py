"""Compute token counts and token ids with a public tokenizer, in batches inside Arrow UDFs.

A byte-level BPE never merges across pre-tokenizer splits. Texts are therefore split at these *safe boundaries* into
roughly word-sized pieces, each distinct piece is encoded once, and the results are combined. This is exact, several
times faster than encoding full texts, and makes a very long text no more expensive than many short ones.

Tokenizers that drop whitespace, and SentencePiece BPE models, have a safe boundary at a single space between two words.
For these, long texts are split into chunks of a few thousand characters. All other tokenizers receive unsplit texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moonledger.llm.segments import (
    lengths_to_offsets,
    bytes_to_arrow,
    flatten_bytes,
    flatten_lists,
    segment_sums,
)
from moonledger.llm.texts import apply_to_text, batch_by_bytes, broadcast_model

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODING_BYTES = 2 << 20

_IDS = pa.list_(pa.int32())
_CALL_BYTES = 1 << 16
_STRING_BYTES = 512
_REMEMBERED_PIECES = 1 << 18
_PART_CHARACTERS = 4096

# A split is safe before a space or line feed that follows a visible character, and before any of ".,:;!?" that follows
# a letter or digit. The lookup tables hold one bit per rule, for the byte before the split and the byte after it.
_BEFORE_CUT, _AFTER_CUT = np.zeros((2, 256), np.uint8)
_BEFORE_CUT[list(string.punctuation.encode())] = 0b01
_BEFORE_CUT[list((string.ascii_letters + string.digits).encode())] = 0b11
_AFTER_CUT[list(b" \n")] = 0b01
_AFTER_CUT[list(b".,:;!?")] = 0b10

_WORD_GAP = re.compile(r"(?<=\w) (?=\w)")
# Tokenizer pipeline steps: normalizers that process each word independently, and pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = (
    "BertNormalizer",
    "Lowercase",
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "StripAccents",
)
_COLLAPSED_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "BertPreTokenizer"},
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of a tokenizer, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full text, without added special tokens or padding.

    The UDF returns only the counts, and no shuffle is needed. Null or empty texts have 0 tokens. Duplicate rows are
    preserved, empty input gives empty output, and an existing ``n_tokens`` column is overwritten.
    """
    get_encoder = broadcast_model(docs.sparkSession, load_encoder(tokenizer_path))
    counts = apply_to_text(
        docs,
        lambda texts: pa.array(get_encoder().lengths(texts)),
        text_column,
        "long",
        ENCODING_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def load_encoder(tokenizer_path: str | None = None) -> Encoder:
    """Load a Hugging Face ``.json`` or SentencePiece ``.model`` tokenizer. The file is only needed on the driver."""
    path = Path(tokenizer_path or default_tokenizer_path())
    definition = path.read_bytes()
    if path.suffix == ".model":
        return SentencePieceEncoder(definition)
    return (
        SplittingEncoder(definition)
        if _has_safe_boundaries(json.loads(definition))
        else Encoder(definition)
    )


class Encoder:
    """Encodes texts, splitting long ones into chunks if the tokenizer allows it. The tokenizer is loaded lazily."""

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    def lengths(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self.ids(texts)[1])

    def ids(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        if not self.parts_between_words:
            return self._uncut_ids(texts)
        chunks, offsets = flatten_lists(
            pa.array(map(_split_text, texts.to_pylist()), pa.list_(pa.string()))
        )
        ids, chunk_offsets = self._uncut_ids(chunks)
        return ids, chunk_offsets[offsets]

    @cached_property
    def parts_between_words(self) -> bool:
        """Whether a text can be split at a space between two words without changing its token ids."""
        return _drops_whitespace(json.loads(self._definition))

    def spellings(self) -> list[str]:
        """Decode each token id in the vocabulary individually."""
        return [
            self._library.decode([token_id])
            for token_id in range(max(self._library.get_vocab().values()) + 1)
        ]

    def _uncut_ids(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            pa.array(self._encode(batch.to_pylist()), _IDS)
            for batch in batch_by_bytes(texts, _CALL_BYTES)
        ]
        ids, offsets = flatten_lists(pa.chunked_array(encoded, _IDS).combine_chunks())
        return ids.to_numpy(), offsets

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        # Default to single-threaded tokenization because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieceEncoder(Encoder):
    """Encodes texts with a SentencePiece model."""

    @cached_property
    def parts_between_words(self) -> bool:
        """Whether splitting between words is safe: true for a BPE with a prefix space and only leading piece spaces.

        BPE is detected by its scores, which are integer ranks. Unigram scores are summed, with rounding error.
        """
        model = self._library
        token_ids = range(len(self._library))
        return (
            model.normalize("a b") == "▁a▁b"
            and all(model.get_score(token_id).is_integer() for token_id in token_ids)
            and not any(
                "▁" in model.id_to_piece(token_id).lstrip("▁") for token_id in token_ids
            )
        )

    def spellings(self) -> list[str]:
        return [
            self._library.decode([token_id]) for token_id in range(len(self._library))
        ]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


class SplittingEncoder(Encoder):
    """Encodes the pieces between safe boundaries, keeping a bounded cache of encoded pieces across batches."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        self._pieces = pa.array([], pa.string())
        self._piece_ids = pa.array([], _IDS)

    def lengths(self, texts: pa.StringArray) -> np.ndarray:
        cache_indices, offsets = self._look_up(texts)
        return segment_sums(
            self._piece_ids.value_lengths().to_numpy()[cache_indices], offsets
        ).astype(np.int64)

    def ids(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        cache_indices, offsets = self._look_up(texts)
        ids, piece_offsets = flatten_lists(self._piece_ids.take(cache_indices))
        return ids.to_numpy(), piece_offsets[offsets]

    def _look_up(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache index and the per-text piece offsets, encoding and caching any misses."""
        if len(self._pieces) > _REMEMBERED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            num_retained = _REMEMBERED_PIECES * 3 // 4
            self._pieces, self._piece_ids = (
                self._pieces[:num_retained],
                self._piece_ids[:num_retained],
            )
        data, offsets = flatten_bytes(texts)
        is_boundary = _safe_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = bytes_to_arrow(data, boundaries, pa.string())

        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        new_pieces = pieces.filter(is_miss).dictionary_encode()
        cache_indices[is_miss] = len(self._pieces) + new_pieces.indices.to_numpy()
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(new_pieces.dictionary)]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces.dictionary])
        return cache_indices, np.searchsorted(boundaries, offsets)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode adjacent pieces together where they meet at a safe boundary, then split the ids by byte offset."""
        data, offsets = flatten_bytes(pieces)
        split_mask = ~_safe_boundary_mask(data)[offsets] | (
            np.diff(offsets // _STRING_BYTES, prepend=0) > 0
        )
        ids, _ = self._uncut_ids(bytes_to_arrow(data, offsets[split_mask], pa.string()))
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        added_tokens = self._library.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
            np.int64
        )


def _split_text(text: str) -> list[str]:
    """Split a text at the first space between words after every ``_PART_CHARACTERS`` characters, dropping the space."""
    chunks, start = [], 0
    while separator := _WORD_GAP.search(text, start + _PART_CHARACTERS):
        chunks.append(text[start : separator.start()])
        start = separator.end()
    return [*chunks, text[start:]]


def _drops_whitespace(definition: dict) -> bool:
    """Return whether a tokenizer splits on whitespace first and no step spans a space or depends on the text start."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition[component]
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    normalizers = get_steps("normalizer", "normalizers")
    return (
        first_step in _WHITESPACE_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in remaining_steps
        )
        and all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSED_SPACE
            for step in normalizers
        )
        and not any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
    )


def _safe_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)`` inclusive that marks the safe interior boundaries."""
    before_flags = _BEFORE_CUT.take(data[:-1])
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    before_flags[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before_flags & _AFTER_CUT.take(data[1:])
    return is_boundary


def _has_safe_boundaries(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose added tokens contain no safe boundary and ignore context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _safe_boundary_mask(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in definition["added_tokens"]
        )
    )
