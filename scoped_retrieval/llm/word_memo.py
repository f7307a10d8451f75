"""Caches the token ids of frequent words to avoid tokenizing them repeatedly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from scoped_retrieval.llm import arrays

_MAX_WORD_BYTES = 64


class WordCache:
    """A least-frequently-used (LFU) cache of token ids for up to ``capacity`` short words."""

    def __init__(self, capacity: int = 250_000):
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling ``encode`` on the distinct cache misses."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words, indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays([self._ids, encode(self._words[num_cached:])])
        token_ids = self._ids.take(indices)

        counts = np.bincount(indices, minlength=len(self._words))
        counts[:num_cached] += self._uses
        counts[np.diff(arrays.value_offsets(self._words)) > _MAX_WORD_BYTES] = 0
        if (num_to_evict := len(counts) - self._capacity) > 0:
            counts[np.argpartition(counts, num_to_evict - 1)[:num_to_evict]] = 0
        keep_mask = counts > 0
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = counts[keep_mask]
        return token_ids


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.list_array(lists.flatten(), arrays.value_offsets(lists)[offsets])
