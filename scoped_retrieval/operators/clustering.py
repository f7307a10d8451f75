"""Cluster unit vectors into inverted file (IVF) cells with Lloyd's k-means.

Vectors and centroids are quantized to multiples of 2^-20, which makes all sums exact. The cells
therefore depend on the data and the seed but, unlike MLlib's k-means, not on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.functions import ragged
from scoped_retrieval.functions.vectors import (
    to_matrix,
    normalize_rows,
    valid_vector_mask,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.sums import tree_sum

# Sentinel in a list of cell ids that means "all cells".
EVERY_CELL = -1

_GRID = 1 << 20
_MATRIX_CELLS = 1 << 19
_CENTRES_PER_BLOCK = 1 << 10
# Margin added to score bounds to cover the query's quantization error.
_BOUND_SLACK = 1e-4
_TOLERANCE = 0.002


def fit_centroids(vectors: DataFrame, dimension: int, seed: int = 0) -> np.ndarray:
    """Fit up to ceil(sqrt(n)) centroids to the n valid vectors in ``embedding``.

    Stops once an iteration would reduce the total squared distance by less than 0.2%. Empty input
    yields a single centroid, so that vectors added later have a cell.
    """
    vector_counts = sizing.spread(vectors.groupBy("embedding").count())
    points, totals = sizing.materialize_with_aggregates(
        vector_counts, n=F.coalesce(F.sum("count"), F.lit(0))
    )
    num_cells = math.ceil(math.sqrt(totals["n"]))
    if num_cells == 0:
        return np.zeros((1, dimension))

    initial_points = (
        points.orderBy(F.xxhash64(F.lit(seed), "embedding")).limit(num_cells).toArrow()
    )
    centres = np.unique(
        _quantize_vectors(initial_points["embedding"].combine_chunks()), axis=0
    )
    means, cost = _run_kmeans_step(points, centres)
    while True:
        next_means, next_cost = _run_kmeans_step(points, means)
        if next_cost >= cost * (1 - _TOLERANCE):
            return centres / _GRID
        centres = means
        means = next_means
        cost = next_cost


class IvfCells:
    """Column expressions for assigning vectors to IVF cells and selecting cells to probe."""

    def __init__(self, spark: SparkSession, centres: np.ndarray):
        self.count = len(centres)
        self.shared = spark.sparkContext.broadcast(
            np.rint(centres * _GRID).astype(np.int32)
        )

    def assign(self, vector: Column | str) -> Column:
        """Return the nearest ``cell`` and squared centroid ``distance``; null for invalid vectors."""
        centres_bc = self.shared

        @F.arrow_udf("cell INT, distance DOUBLE")
        def assign(vectors: pa.Array) -> pa.Array:
            centres = centres_bc.value
            is_valid = valid_vector_mask(vectors, centres.shape[1])
            cells = np.zeros(len(vectors), np.int32)
            distances = np.zeros(len(vectors))
            if is_valid.any():
                normalized = normalize_rows(to_matrix(vectors.filter(is_valid)))
                cells[is_valid] = _find_nearest_centroids(
                    np.rint(normalized * _GRID), centres
                )
                distances[is_valid] = (
                    (normalized - centres[cells[is_valid]] / _GRID) ** 2
                ).sum(axis=1)
            field_names = ["cell", "distance"]
            return pa.StructArray.from_arrays(
                [cells, distances], field_names, mask=pa.array(~is_valid)
            )

        return assign.asNondeterministic()(vector)

    def promising(
        self, radii: np.ndarray, reach: float, num_probed: int, depth: int, most: int
    ) -> Callable[[Column | str, Column | str, Column | str], Column]:
        """Build a UDF that selects the next cells to probe from a valid vector, bitmap and score.

        Cells in the bitmap are ranked by :func:`compute_score_bounds`, and the first ``num_probed``
        are skipped. Of the rest, those whose bound is at least the score are selected, or those up
        to rank ``depth`` if the score is null. A selection of more than ``most`` cells is replaced
        by :data:`EVERY_CELL`.
        """
        centres_bc = self.shared

        def nth_highest(bounds: np.ndarray, n: int) -> np.ndarray:
            if not 0 < n < bounds.shape[1]:
                return np.full((len(bounds), 1), -np.inf if n else np.inf)
            return np.partition(bounds, -n, axis=1)[:, -n, None]

        @F.arrow_udf("array<int>")
        def select_probe_cells(
            vectors: pa.Array, bitmaps: pa.Array, scores: pa.Array
        ) -> pa.Array:
            results = []
            block_size = max(1, _MATRIX_CELLS // len(radii))
            centres = centres_bc.value / _GRID
            cell_ids = np.append(np.arange(len(radii)), EVERY_CELL).astype(np.int32)
            for start in range(0, len(vectors), block_size):
                block = slice(start, start + block_size)
                bounds = compute_score_bounds(
                    _quantize_vectors(vectors[block]) / _GRID, centres, radii, reach
                )
                bits = np.frombuffer(b"".join(bitmaps[block].to_pylist()), np.uint8)
                eligible = (
                    np.unpackbits(
                        bits.reshape(len(bounds), -1), axis=1, count=len(radii)
                    )
                    > 0
                )
                bounds[~eligible] = -np.inf
                thresholds = scores[block].to_numpy(zero_copy_only=False)[:, None]
                thresholds = np.where(
                    np.isnan(thresholds), nth_highest(bounds, depth), thresholds
                )
                selected = (
                    eligible
                    & (bounds >= thresholds)
                    & (bounds < nth_highest(bounds, num_probed))
                )
                exceeds_limit = selected.sum(axis=1, keepdims=True) > most
                selected = np.hstack([selected & ~exceeds_limit, exceeds_limit])
                offsets = np.append(0, selected.sum(axis=1).cumsum()).astype(np.int32)
                results.append(
                    pa.ListArray.from_arrays(offsets, cell_ids[selected.nonzero()[1]])
                )
            return pa.concat_arrays(results)

        return select_probe_cells.asNondeterministic()

    def bitmap(self, cells: Column | str) -> Column:
        """Encode an array of cell ids as a bitmap with one bit per cell."""
        num_cells = self.count

        @F.arrow_udf("binary")
        def bitmap(cell_lists: pa.Array) -> pa.Array:
            masks = (
                np.bincount(cells.values, minlength=num_cells) for cells in cell_lists
            )
            return pa.array([np.packbits(mask).tobytes() for mask in masks])

        return bitmap(cells)

    def places(self, vector: Column | str, cells: Column | str) -> Column:
        """Return each listed cell's 1-based rank among all cells by distance to a valid vector."""
        centres_bc = self.shared

        @F.arrow_udf("array<int>")
        def rank_cells(vectors: pa.Array, cell_lists: pa.Array) -> pa.Array:
            ranks, start = [], 0
            for block in _iter_distance_blocks(
                _quantize_vectors(vectors), centres_bc.value
            ):
                block_cells = cell_lists.slice(start, len(block))
                row_indices = np.repeat(
                    np.arange(len(block)), ragged.list_lengths(block_cells)
                )
                ranks.append(
                    block.argsort(kind="stable").argsort()[
                        row_indices, block_cells.flatten()
                    ]
                    + 1
                )
                start += len(block)
            offsets = np.append(0, np.cumsum(ragged.list_lengths(cell_lists))).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(ranks).astype(np.int32)
            )

        return rank_cells.asNondeterministic()(vector, cells)


def compute_score_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float
) -> np.ndarray:
    """Compute an upper bound on cosine similarity between each unit query and each cell's vectors.

    Each unit vector lies within its cell's radius of the centroid, and scores highest when it
    deviates directly towards the query. A ``reach`` of 1 covers that case and guarantees the bound.
    A smaller ``reach`` is the assumed maximum cosine between the deviation and that direction.
    """
    norms = np.maximum(np.linalg.norm(centres, axis=1), 1e-12)
    cos_max_angle = np.clip((1 + norms**2 - radii**2 - 1e-9) / (2 * norms), -1, 1)
    parallel = queries @ centres.T / norms
    orthogonal = reach * np.sqrt(np.maximum(1 - parallel**2, 0) + _BOUND_SLACK)
    peak_score = np.sqrt(parallel**2 + orthogonal**2)
    boundary_score = parallel * cos_max_angle + orthogonal * np.sqrt(
        1 - cos_max_angle**2
    )
    return (
        np.where(parallel >= cos_max_angle * peak_score, peak_score, boundary_score)
        + _BOUND_SLACK
    )


def _run_kmeans_step(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one k-means iteration and return the cluster means and the total squared distance."""
    centres_bc = points.sparkSession.sparkContext.broadcast(centres.astype(np.int32))
    shape = len(centres), centres.shape[1] + 2

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _quantize_vectors(batch["embedding"])
        cells = _find_nearest_centroids(vectors, centres_bc.value)
        distances = ((vectors - centres_bc.value[cells]) ** 2).sum(axis=1) / _GRID
        terms = np.column_stack(
            [vectors, np.ones(len(batch)), np.ceil(distances)]
        ).astype(np.int64)
        totals = np.zeros(shape, np.int64)
        np.add.at(totals, cells, terms * batch["count"].to_numpy()[:, None])
        return totals

    totals = tree_sum(points, compute_partial_sums, np.zeros(shape, np.int64))
    centres_bc.destroy()
    sums, counts = totals[:, :-2], totals[:, -2:-1]
    means = np.where(counts > 0, np.rint(sums / np.maximum(counts, 1)), centres)
    return means, float(totals[:, -1].sum())


def _quantize_vectors(vectors: pa.Array) -> np.ndarray:
    return np.rint(normalize_rows(to_matrix(vectors)) * _GRID)


def _iter_distance_blocks(vectors: np.ndarray, centres: np.ndarray):
    """Yield row blocks of a matrix whose values rank each vector's centroids by distance."""
    centres = centres.astype(np.float64)
    half_squared_norms = (centres**2).sum(axis=1) / 2
    block_size = max(1, _MATRIX_CELLS // len(centres))
    for start in range(0, len(vectors), block_size):
        yield half_squared_norms - vectors[start : start + block_size] @ centres.T


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, breaking ties by lowest index.

    Centroids are processed in fixed-size blocks, however many there are.
    """
    cells = np.zeros(len(vectors), np.int64)
    best = np.full(len(vectors), np.inf)
    for start in range(0, len(centres), _CENTRES_PER_BLOCK):
        blocks = _iter_distance_blocks(
            vectors, centres[start : start + _CENTRES_PER_BLOCK]
        )
        indices, minima = map(
            np.concatenate, zip(*((b.argmin(1), b.min(1)) for b in blocks))
        )
        cells = np.where(minima < best, start + indices, cells)
        best = np.minimum(minima, best)
    return cells
