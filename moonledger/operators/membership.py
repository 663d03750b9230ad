"""Filter wide rows against a key set of any size, using a Bloom filter to avoid shuffling non-matching rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 1 << 21
_BIT_FIELDS = (40, 46, 52)


def bloom_might_contain(
    value: Column, keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> Column:
    """Return a Bloom filter predicate that tests whether ``value`` might be in the single-column ``keys_df``.

    The filter has at most ``max_words`` 64-bit words (a power of two; 16 MB by default), is built eagerly and is probed
    in generated code. False positives increase beyond about ten million keys, but there are no false negatives.
    """
    word_index, bits = _bloom_positions(keys_df[0], max_words)
    mask = F.lit(0).cast("long")
    for bit in bits:
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    nonzero_words = (
        keys_df.groupBy(word_index.alias("slot"))
        .agg(F.bit_or(mask).alias("word"))
        .toArrow()
    )
    if not nonzero_words.num_rows:
        return F.lit(False)

    words = np.zeros(min(max_words, 1 << nonzero_words.num_rows.bit_length()), np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["slot"].to_numpy() % len(words),
        nonzero_words["word"].to_numpy(),
    )
    bitset = keys_df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    word_index, bits = _bloom_positions(
        value.cast(keys_df.schema[0].dataType), len(words)
    )
    return reduce(
        operator.and_, (F.getbit(F.get(bitset, word_index), bit) == 1 for bit in bits)
    )


def bloom_semi_join(df: DataFrame, value: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``value`` is in the single-column ``keys_df``, which is scanned twice."""
    return df.filter(bloom_might_contain(value, keys_df)).join(
        *_prepare_key_join(df, value, keys_df), "left_semi"
    )


def bloom_anti_join(df: DataFrame, value: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``value`` is not in the single-column ``keys_df``. Both inputs are scanned twice."""
    might_match = bloom_might_contain(value, keys_df)
    return df.filter(~might_match).union(
        df.filter(might_match).join(*_prepare_key_join(df, value, keys_df), "left_anti")
    )


def distinct_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate like ``df.distinct()``, shuffling only a hash of ``key_columns`` plus any possible duplicates.

    A row with a unique key cannot be a duplicate. The rest are compared on all columns, so different rows that share a
    key are kept. The key columns are scanned eagerly, and the full rows are scanned twice afterwards.
    """
    key_hash = F.xxhash64(*key_columns)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("key")).count().filter("count > 1").select("key")
    )
    might_be_duplicate = bloom_might_contain(key_hash, duplicate_hashes)
    return df.filter(~might_be_duplicate).union(
        df.filter(might_be_duplicate).distinct()
    )


def _bloom_positions(value: Column, num_words: int) -> tuple[Column, list[Column]]:
    hashed = F.xxhash64(value)
    bits = [
        F.shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    ]
    return hashed.bitwiseAND(num_words - 1).cast("int"), bits


def _prepare_key_join(
    df: DataFrame, value: Column, keys_df: DataFrame
) -> tuple[DataFrame, Column]:
    unique_alias = "key".ljust(max(map(len, df.columns)) + 1, "_")
    return keys_df.toDF(unique_alias), value == F.col(unique_alias)
