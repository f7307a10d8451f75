"""Score one block of queries against one batch of passages within a Spark task.

:mod:`scoped_retrieval.plans.tiles` decides which blocks are compared, and Spark then merges the
per-block top hits. Throughout, ``q_idx`` and ``p_idx`` are arrays of row indices into the query
block and the passage batch.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoped_retrieval.functions import ragged
from scoped_retrieval.functions.vectors import SCORE_SCALE, to_matrix

METRICS = ("cosine", "dot", "l2")
FLOAT_ERROR = float(np.finfo(np.float32).eps)

# Scopes with fewer pairs than this don't justify a separate matrix multiplication.
_MATRIX_PAIRS = 256
# Score matrices of this shape fit in a CPU core's cache.
_MATRIX_HEIGHT, _MATRIX_WIDTH = 192, 2048
_PAIRS_PER_OUTPUT = 1 << 16
_VALUES_PER_GATHER = 1 << 17

IndexPairs = tuple[np.ndarray, np.ndarray]


class Scorer(Protocol):
    """Scores the queries passed to its constructor against passages. Higher is better.

    ``slack`` is the per-query error bound for scores computed in single precision.
    """

    slack: np.ndarray

    def load(self, rows: pa.RecordBatch) -> None:
        """Load the next batch of passages, replacing the previous one."""

    def pairs(self, q_idx: np.ndarray, p_idx: np.ndarray) -> np.ndarray:
        """Return the double-precision score of each pair ``(q_idx[i], p_idx[i])``."""

    def against(
        self, p_idx: np.ndarray, dtype: type
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores queries against ``p_idx`` in at least ``dtype`` precision."""


class VectorScorer:
    """Scores ``embedding`` similarity using each query's ``metric``. ``l2`` is negated."""

    def __init__(self, queries: pa.RecordBatch, decode=to_matrix):
        self.decode = decode
        metrics = queries["metric"].to_numpy(zero_copy_only=False)
        self.by_cosine = metrics == "cosine"
        self.by_distance = metrics == "l2"
        self.queries = to_matrix(queries["embedding"])
        self.query_squares = _rowwise_dot(self.queries, self.queries)
        self.slack = np.full(len(queries), (self.queries.shape[1] + 2) * FLOAT_ERROR)

    def load(self, rows):
        # Free the previous batch's matrix before allocating the next one.
        self.rows = None
        self.rows = self.decode(rows["embedding"])
        self.row_squares = _rowwise_dot(self.rows, self.rows)

    def pairs(self, q_idx, p_idx):
        scores = np.empty(len(q_idx))
        for batch in _iter_slices(
            np.arange(len(q_idx)), _VALUES_PER_GATHER // self.rows.shape[1] + 1
        ):
            a = self.queries[q_idx[batch]]
            b = self.rows[p_idx[batch]]
            is_l2 = self.by_distance[q_idx[batch]]
            scores[batch] = _rowwise_dot(a, b)
            scores[batch[is_l2]] = -((a[is_l2] - b[is_l2]) ** 2).sum(axis=1)
        norm_products = np.sqrt(self.query_squares[q_idx] * self.row_squares[p_idx])
        return np.where(self.by_cosine[q_idx], scores / norm_products, scores)

    def against(self, p_idx, dtype):
        vectors = self.rows[p_idx].T
        p_sq_norms = self.row_squares[p_idx]
        unit_vectors = (vectors / np.sqrt(p_sq_norms)).astype(dtype)

        def score_matrix(q_idx):
            q_sq_norms = self.query_squares[q_idx, None]
            is_cosine = self.by_cosine[q_idx, None]
            if is_cosine.all():
                return (self.queries[q_idx] / np.sqrt(q_sq_norms)).astype(
                    dtype
                ) @ unit_vectors
            dots = self.queries[q_idx] @ vectors
            scores = np.where(is_cosine, dots / np.sqrt(q_sq_norms * p_sq_norms), dots)
            return np.where(
                self.by_distance[q_idx, None],
                2 * dots - q_sq_norms - p_sq_norms,
                scores,
            )

        return score_matrix


class ValueFilter:
    """Matches passages whose ``column`` list overlaps the query's, if the query sets that filter."""

    def __init__(self, queries: pa.RecordBatch, column: str):
        self.column = column
        self.unrestricted = queries[f"{column}_is_open"].to_numpy(zero_copy_only=False)
        self.vocabulary = pc.unique(queries[column].flatten())
        self.accepted = np.sort(
            self._key(*ragged.encode_lists(queries[column], self.vocabulary))
        )

    def load(self, rows):
        row_idx, self.codes = ragged.encode_lists(rows[self.column], self.vocabulary)
        self.counts = np.bincount(row_idx, minlength=len(rows))
        self.starts = ragged.start_offsets(self.counts)

    def pairs(self, q_idx, p_idx):
        mask = self.unrestricted[q_idx]
        for pair_idx, value_idx in ragged.iter_range_batches(
            self.starts[p_idx], self.counts[p_idx] * ~mask
        ):
            mask[pair_idx[self._accepts(q_idx[pair_idx], self.codes[value_idx])]] = True
        return mask

    def against(self, p_idx):
        col_idx, value_idx = ragged.expand_ranges(
            self.starts[p_idx], self.counts[p_idx]
        )
        codes, row_idx = np.unique(self.codes[value_idx], return_inverse=True)
        multi_hot = np.zeros((len(codes), len(p_idx)), np.float32)
        multi_hot[row_idx, col_idx] = 1
        return (
            lambda q_idx: self._accepts(q_idx[:, None], codes).astype(np.float32)
            @ multi_hot
            > 0
        )

    def _accepts(self, q_idx, codes):
        return ragged.lookup_sorted(self._key(q_idx, codes), self.accepted)[0]

    def _key(self, q_idx, codes):
        return q_idx * len(self.vocabulary) + codes


class PeriodFilter:
    """Matches passages whose ``[valid_from, valid_to)`` interval contains the query's ``moment``."""

    def __init__(self, queries: pa.RecordBatch):
        self.moments = _to_epoch_micros(queries["moment"], np.iinfo(np.int64).max)
        self.unrestricted = np.zeros(len(queries), bool)

    def load(self, rows):
        self.starts = _to_epoch_micros(rows["valid_from"], np.iinfo(np.int64).min)
        self.ends = _to_epoch_micros(rows["valid_to"], np.iinfo(np.int64).max)

    def pairs(self, q_idx, p_idx):
        return (self.starts[p_idx] <= self.moments[q_idx]) & (
            self.moments[q_idx] < self.ends[p_idx]
        )

    def against(self, p_idx):
        return lambda q_idx: self.pairs(q_idx[:, None], p_idx)


class BlockSearch:
    """Finds each query's top passages among those that share a scope and pass all filters.

    Single-precision matrix products generate candidates, which are then rescored exactly. Queries
    whose k-th rank is ambiguous in single precision are recomputed in double precision. Passages
    are processed in id order, so ties go to the smaller id. ``floor`` tracks the quantized score
    of each query's current k-th hit, and candidates below it are pruned.

    Passages with equal values in ``dedup_columns`` score and filter identically for every query.
    Only the first k can be hits, so a large group of duplicates is scored at most k times.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        score: Scorer,
        filters: Sequence[ValueFilter | PeriodFilter],
        dedup_columns: Sequence[str],
        k: int | None,
        min_score: float | None,
        one_per: str | None,
    ):
        self.score = score
        self.decisive = dedup_columns
        self.k = k
        self.one_per = one_per
        self.filters = [
            row_filter for row_filter in filters if not row_filter.unrestricted.all()
        ]
        self.scopes = pc.unique(queries["scopes"].flatten())
        self.asking = _ScopeIndex(queries["scopes"], self.scopes)
        initial_floor = (
            np.finfo(np.float64).min
            if min_score is None
            else _quantize_scores(min_score)
        )
        self.floor = np.full(len(queries), initial_floor)

    def in_scope(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the passages in a batch that share a scope with any query, sorted by id."""
        row_idx, _ = ragged.encode_lists(rows["scopes"], self.scopes)
        p_idx = _sorted_distinct(row_idx)
        return rows.take(p_idx[pc.sort_indices(rows["id"].take(p_idx)).to_numpy()])

    def search(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(q_idx, p_idx, scores)`` for the top hits in a batch from :meth:`in_scope`."""
        for component in (self.score, *self.filters):
            component.load(rows)
        if self.one_per:
            self.groups = ragged.factorize_rows(rows[self.one_per])
        hit_batches = (
            self._winners(
                *np.divmod(_sorted_distinct(q_idx * len(rows) + p_idx), len(rows))
            )
            for q_idx, p_idx in _coalesce_pair_batches(self._candidates(rows))
        )
        # With k set there are few hits, so buffer them and prune against the final score floors.
        for q_idx, p_idx, scores in list(hit_batches) if self.k else hit_batches:
            mask = _quantize_scores(scores) >= self.floor[q_idx]
            yield q_idx[mask], p_idx[mask], scores[mask]

    def _candidates(self, rows: pa.RecordBatch) -> Iterator[IndexPairs]:
        passage_index = _ScopeIndex(rows["scopes"], self.scopes)
        duplicate_groups = ragged.factorize_rows(*rows.select(self.decisive).columns)
        pair_counts = self.asking.counts * passage_index.counts
        for scope in np.flatnonzero(pair_counts >= _MATRIX_PAIRS):
            for p_idx in _iter_slices(
                self._first_copies(passage_index.of(scope), duplicate_groups),
                _MATRIX_WIDTH,
            ):
                ambiguous = yield from self._shortlist(
                    self.asking.of(scope), p_idx, np.float32
                )
                if ambiguous:
                    yield from self._shortlist(np.array(ambiguous), p_idx, np.float64)
        small_scopes = np.flatnonzero((pair_counts > 0) & (pair_counts < _MATRIX_PAIRS))
        for range_idx, pair_idx in ragged.iter_range_batches(
            np.zeros_like(small_scopes), pair_counts[small_scopes]
        ):
            scope = small_scopes[range_idx]
            i, j = np.divmod(pair_idx, passage_index.counts[scope])
            yield self.asking.rows[self.asking.starts[scope] + i], passage_index.rows[
                passage_index.starts[scope] + j
            ]

    def _first_copies(self, p_idx: np.ndarray, copies: np.ndarray) -> np.ndarray:
        if self.k is None:
            return p_idx
        grouped_idx = p_idx[np.argsort(copies[p_idx], kind="stable")]
        return np.sort(grouped_idx[ragged.places(copies[grouped_idx]) < self.k])

    def _shortlist(
        self, asking, p_idx, dtype: type
    ) -> Generator[IndexPairs, None, list[int]]:
        """Yield each query's candidate pairs, and return the queries with a near tie at rank k."""
        score_fn = self.score.against(p_idx, dtype)
        predicates = [
            (row_filter.unrestricted, row_filter.against(p_idx))
            for row_filter in self.filters
        ]
        ambiguous = []
        for q_idx in _iter_slices(asking, _MATRIX_HEIGHT * _MATRIX_WIDTH // len(p_idx)):
            scores = score_fn(q_idx)
            has_candidates = scores.max(axis=1) >= self._bar(q_idx)
            if not has_candidates.all():
                q_idx = q_idx[has_candidates]
                scores = scores[has_candidates]
            for unrestricted, predicate in predicates:
                if len(restricted := np.flatnonzero(~unrestricted[q_idx])):
                    scores[restricted] = np.where(
                        predicate(q_idx[restricted]), scores[restricted], -np.inf
                    )
            if self.k is None or self.k >= len(p_idx):
                i, j = np.divmod(
                    np.flatnonzero(scores >= self._bar(q_idx)[:, None]), len(p_idx)
                )
                yield q_idx[i], p_idx[j]
            else:
                ranking_scores = (
                    _quantize_scores(scores) / SCORE_SCALE
                    if dtype is np.float64
                    else scores
                )
                ambiguous += yield from self._best_columns(q_idx, p_idx, ranking_scores)
        return ambiguous

    def _best_columns(
        self, q_idx, p_idx, scores: np.ndarray
    ) -> Generator[IndexPairs, None, list[int]]:
        for _ in range(self.k):
            best_cols = scores.argmax(axis=1)
            best_scores = scores[np.arange(len(q_idx)), best_cols]
            mask = best_scores >= self._bar(q_idx)
            if not mask.any():
                return []
            if not mask.all():
                q_idx = q_idx[mask]
                scores = scores[mask]
                best_cols = best_cols[mask]
                best_scores = best_scores[mask]
            yield q_idx, p_idx[best_cols]
            scores[np.arange(len(q_idx)), best_cols] = -np.inf
            if self.one_per:
                scores[self.groups[p_idx] == self.groups[p_idx[best_cols], None]] = (
                    -np.inf
                )
        return q_idx[
            scores.max(axis=1) >= best_scores - 2 * self._margin(q_idx)
        ].tolist()

    def _margin(self, q_idx: np.ndarray) -> np.ndarray:
        return self.score.slack[q_idx] + 1 / SCORE_SCALE

    def _bar(self, q_idx: np.ndarray) -> np.ndarray:
        return self.floor[q_idx] / SCORE_SCALE - self._margin(q_idx)

    def _winners(self, q_idx: np.ndarray, p_idx: np.ndarray):
        for row_filter in self.filters:
            mask = row_filter.pairs(q_idx, p_idx)
            q_idx, p_idx = q_idx[mask], p_idx[mask]
        scores = self.score.pairs(q_idx, p_idx)
        quantized = _quantize_scores(scores)
        selected = np.flatnonzero(quantized >= self.floor[q_idx])
        if self.k is not None:
            selected = selected[np.lexsort((-quantized[selected], q_idx[selected]))]
            if self.one_per:
                group_keys = (
                    q_idx[selected] * len(self.groups) + self.groups[p_idx[selected]]
                )
                selected = selected[
                    np.sort(np.unique(group_keys, return_index=True)[1])
                ]
            ranks = ragged.places(q_idx[selected])
            kth_hits = selected[ranks == self.k - 1]
            self.floor[q_idx[kth_hits]] = quantized[kth_hits]
            selected = selected[ranks < self.k]
        return q_idx[selected], p_idx[selected], scores[selected]


class _ScopeIndex:
    """Inverted index from each scope to a block's row indices, in ascending order."""

    def __init__(self, scope_lists: pa.Array, scopes: pa.Array):
        row_idx, codes = ragged.encode_lists(scope_lists, scopes)
        self.rows = row_idx[np.argsort(codes, kind="stable")]
        self.counts = np.bincount(codes, minlength=len(scopes))
        self.starts = ragged.start_offsets(self.counts)

    def of(self, scope: int) -> np.ndarray:
        return self.rows[self.starts[scope] : self.starts[scope] + self.counts[scope]]


def _iter_slices(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))


def _coalesce_pair_batches(pieces: Iterable[IndexPairs]) -> Iterator[IndexPairs]:
    buffer, num_pairs = [], 0
    for batch in pieces:
        buffer.append(batch)
        num_pairs += len(batch[0])
        if num_pairs >= _PAIRS_PER_OUTPUT:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _quantize_scores(scores):
    return np.rint(scores * SCORE_SCALE)


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _to_epoch_micros(timestamps: pa.Array, fill_value: int) -> np.ndarray:
    return timestamps.cast(pa.int64()).fill_null(fill_value).to_numpy()
