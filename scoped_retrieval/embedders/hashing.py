"""The default embedder: signed feature hashing (Weinberger et al., 2009).

It needs no trained model and measures lexical overlap rather than semantic similarity.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np

from scoped_retrieval.embedders.base import Embedder, Model
from scoped_retrieval.functions.words import split_words

_WORD_HASH_CACHE_SIZE = 1 << 18


def hashing_embedder(dimension: int = 256) -> Embedder:
    """Create an embedder in which each word adds +1 or -1 to one component of the vector.

    The first 32 bits of the word's MD5 determine both the index (the hash modulo ``dimension``)
    and the sign (negative if the top bit is set). Vectors are integer-valued and not normalized.
    """

    def load() -> Model:
        word_hash = functools.lru_cache(_WORD_HASH_CACHE_SIZE)(_word_hash)

        def model(texts: list[str]) -> np.ndarray:
            rows, codes, vocabulary = split_words(texts)
            hashes = np.array(
                [word_hash(word) for word in vocabulary.to_pylist()], np.int64
            )[codes]
            flat_indices = rows * dimension + hashes % dimension
            totals = np.bincount(
                flat_indices, 1 - 2 * (hashes >> 31), len(texts) * dimension
            )
            return totals.reshape(len(texts), dimension)

        return model

    return Embedder(f"word-hash-md5-{dimension}", dimension, load, batch_size=10_000)


def _word_hash(word: str) -> int:
    return int.from_bytes(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4]
    )
