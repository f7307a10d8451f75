"""Conversions between Arrow string or list arrays and flat NumPy arrays with row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and mixes keys into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def offsets_from_lengths(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return row offsets, in bytes for strings or elements for lists. Nulls have zero length."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return offsets_from_lengths(lengths.fill_null(0).to_numpy())


def flat_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    byte_range = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[byte_range[0] : byte_range[1]]


def binary_array(data: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``data``, split at ``row_offsets``."""
    data = np.ascontiguousarray(data)
    item_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    byte_offsets = pa.array(row_offsets * item_bytes, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def list_array(items, row_offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``items``, split at ``row_offsets``."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), items)


def objects(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings, bytes or lists to a NumPy object array."""
    return values.to_numpy(zero_copy_only=False)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and their row offsets."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    non_empty = pc.binary_length(flat).to_numpy() > 0
    offsets = value_offsets(parts)
    return flat.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def row_indices_from_offsets(row_offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct value."""
    encoded = values.dictionary_encode()
    distinct = objects(encoded.dictionary.cast(pa.binary()))
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return digests[encoded.indices.to_numpy()]
