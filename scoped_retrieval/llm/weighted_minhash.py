"""Weighted word shingles, weighted MinHash sketches and exact weighted Jaccard similarity."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoped_retrieval.llm import arrays, batches

_RANDOM_DRAW_BITS = 16
_SHINGLES_PER_STEP = 2048


class WeightedSet(NamedTuple):
    """Distinct shingle hashes in ascending order, each with a positive weight."""

    shingles: np.ndarray
    weights: np.ndarray


def count_shingles(texts: pa.Array, width: int) -> list[WeightedSet]:
    """Return each text's shingles of ``width`` lowercased words, weighted by frequency.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle.
    """
    weighted_sets = []
    for batch in batches.iter_slices(texts):
        words, offsets = arrays.words(pc.utf8_lower(batch))
        padded_offsets = arrays.offsets_from_lengths(
            np.maximum(np.diff(offsets), width)
        )
        positions = np.arange(len(words)) + np.repeat(
            (padded_offsets - offsets)[:-1], np.diff(offsets)
        )
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[positions] = arrays.hashes(words)
        shingles = np.ones(len(word_hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles = (
                shingles * arrays.GOLDEN_RATIO_64 + word_hashes[shift:][: len(shingles)]
            )
        for start, stop in itertools.pairwise(padded_offsets):
            shingle_counts = np.unique(
                shingles[start : stop - width + 1], return_counts=True
            )
            weighted_sets.append(WeightedSet(*shingle_counts))
    return weighted_sets


def weighted_jaccard(a: WeightedSet, b: WeightedSet) -> float:
    """Return the sum of per-shingle minimum weights divided by the sum of maximum weights."""
    indices = np.searchsorted(b.shingles[:-1], a.shingles)
    intersection = np.minimum(a.weights, b.weights[indices])[
        b.shingles[indices] == a.shingles
    ].sum(dtype=float)
    return intersection / (
        a.weights.sum(dtype=float) + b.weights.sum(dtype=float) - intersection
    )


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity. The
    random variables r, c and beta come from precomputed tables, indexed by a hash of the shingle
    and sample. Only one byte per sample is stored, adding a 1/256 chance of a random collision.

    Each sample minimizes a value ``a`` that is non-increasing in the weight. The tables are sorted
    by ``a`` at ``usual_weight``, so for shingles up to that weight the hash alone gives a lower
    bound. Only the few candidates not pruned by this bound are evaluated.
    """

    def __init__(self, samples: int, seed: int = 0, usual_weight: float = 2):
        rng = np.random.default_rng(seed)
        self._multipliers = (
            rng.integers(1 << 32, size=(samples, 1), dtype=np.uint32) | 1
        )
        r, c = rng.gamma(2, size=(2, 1 << _RANDOM_DRAW_BITS))
        self._table = np.column_stack(
            [r, np.log(c), rng.random(1 << _RANDOM_DRAW_BITS)]
        )
        self._usual_weight = usual_weight
        log_a, _ = self._evaluate(
            np.arange(1 << _RANDOM_DRAW_BITS) << (32 - _RANDOM_DRAW_BITS), usual_weight
        )
        self._table = self._table[np.argsort(log_a)]
        self._bounds = np.sort(log_a)

    def sketch(self, weighted_set: WeightedSet) -> bytes:
        """Return one byte per sample, hashed from the shingle k and level t that minimize ``a``."""
        min_log_a, best_ids = np.inf, np.uint64(0)
        for start in range(0, len(weighted_set.shingles), _SHINGLES_PER_STEP):
            batch = slice(start, start + _SHINGLES_PER_STEP)
            log_a, ids = self._sample(
                weighted_set.shingles[batch], weighted_set.weights[batch]
            )
            min_log_a, best_ids = np.minimum(log_a, min_log_a), np.where(
                log_a < min_log_a, ids, best_ids
            )
        hashes = (best_ids ^ self._multipliers[:, 0]) * arrays.GOLDEN_RATIO_64
        return (hashes >> np.uint64(56)).astype(np.uint8).tobytes()

    def _sample(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        draws = self._multipliers * (shingles >> np.uint64(32)).astype(np.uint32)
        samples = np.arange(len(draws))
        min_draw_idx = draws.argmin(axis=1)
        upper_bounds, _ = self._evaluate(
            draws[samples, min_draw_idx], weights[min_draw_idx]
        )
        max_draws = (
            np.searchsorted(self._bounds, upper_bounds, "right")
            << (32 - _RANDOM_DRAW_BITS)
        ) - 1
        is_candidate = draws <= max_draws.astype(np.uint32)[:, None]
        is_candidate |= weights > self._usual_weight

        sample_idx, k = np.divmod(np.flatnonzero(is_candidate), len(shingles))
        log_a, t = self._evaluate(draws[sample_idx, k], weights[k])
        min_log_a = np.minimum.reduceat(log_a, np.searchsorted(sample_idx, samples))
        best_idx = np.flatnonzero(log_a == min_log_a[sample_idx])
        best_idx = best_idx[np.searchsorted(sample_idx[best_idx], samples)]
        return min_log_a, shingles[k[best_idx]] + t[best_idx].astype(np.int64).view(
            np.uint64
        )

    def _evaluate(self, draws: np.ndarray, weights) -> tuple[np.ndarray, np.ndarray]:
        r, log_c, beta = self._table.take(draws >> (32 - _RANDOM_DRAW_BITS), axis=0).T
        t = np.floor(np.log(weights, dtype=float) / r + beta)
        return log_c - r * (t - beta + 1), t
