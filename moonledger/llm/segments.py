"""Ragged arrays stored as a flat NumPy array plus *offsets*: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(values, offsets[non_empty], axis=-1)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def segment_value_counts(
    codes: np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct 32-bit codes in each segment, their counts, and the segment offsets into both arrays."""
    packed_keys = np.sort(segment_ids << 32 | codes)
    runs = run_offsets(packed_keys)
    distinct_keys = packed_keys[runs[:-1]]
    return (
        distinct_keys.astype(np.int32),
        np.diff(runs),
        np.searchsorted(distinct_keys, np.arange(num_segments + 1) << 32),
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and zero-based offsets of an Arrow list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy view of ``data`` as an Arrow string or binary array with one value per segment."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
