"""Executor-side indexing helpers for ragged arrays (Arrow list columns)."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_POSITIONS_PER_BATCH = 1 << 18
_TEXT_SLICE_BYTES = 1 << 20


def encode_lists(
    lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each list element found in the vocabulary."""
    codes = encode(lists.flatten(), vocabulary)
    rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
    return rows[codes >= 0], codes[codes >= 0]


def encode(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in the vocabulary, or -1 if it is not found."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


def factorize_rows(*columns: pa.Array) -> np.ndarray:
    """Assign an integer code to each distinct combination of column values, one code per row."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        column_codes = _dictionary_codes(
            _lists_to_binary(column) if isinstance(column, pa.ListArray) else column
        )
        codes = _dictionary_codes(pa.array(codes * len(codes) + column_codes))
    return codes


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges of these lengths (exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def iter_range_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into ``(range_ids, positions)`` arrays, yielded in batches to limit memory."""
    split_points = (
        np.flatnonzero(np.diff(start_offsets(counts) // _MAX_POSITIONS_PER_BATCH)) + 1
    )
    for range_ids in np.split(np.arange(len(counts)), split_points):
        local_ids, positions = expand_ranges(starts[range_ids], counts[range_ids])
        yield range_ids[local_ids], positions


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unbatched version of :func:`iter_range_batches`, for ranges known to be small enough."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, (starts - start_offsets(counts))[range_ids] + np.arange(
        len(range_ids)
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into slices of about 1 MB, preserving order and never splitting a text.

    A Spark batch holds thousands of texts, and processing them takes many times their size in memory.
    """
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(start_offsets(sizes) // _TEXT_SLICE_BYTES)) + 1
        )
        for start, end in itertools.pairwise([0, *split_points, len(texts)]):
            yield texts[start:end]


def lookup_sorted(
    keys: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each key; return a found mask and positions, valid only where found."""
    if len(sorted_values) == 0:
        return np.zeros(keys.shape, bool), np.zeros(keys.shape, np.int64)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return sorted_values[positions] == keys, positions


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _lists_to_binary(lists: pa.Array) -> pa.Array:
    items = lists.flatten()
    is_float = pa.types.is_floating(items.type)
    values = (
        items.to_numpy(zero_copy_only=False) if is_float else _dictionary_codes(items)
    )
    offsets = np.append(0, list_lengths(lists).cumsum()) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)
