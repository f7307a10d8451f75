"""Dimensionality reduction with principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.functions.vectors import from_matrix, to_matrix, normalize_rows
from scoped_retrieval.plans.sums import tree_sum
from scoped_retrieval.sources.versions import VersionLog


@dataclass(frozen=True)
class Projection:
    """A PCA model: the mean of the unit vectors and the orthonormal components, one per row."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dimension: int, n_components: int) -> Projection:
        """Fit the principal components of the ``embedding`` column, which must hold valid vectors.

        The moments are computed in a single pass, and their size depends only on ``dimension``.
        """

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [normalize_rows(to_matrix(batch["embedding"])), np.ones(len(batch))]
            )
            return augmented.T @ augmented

        moments = tree_sum(
            vectors.select("embedding"), compute_moments, np.zeros((dimension + 1,) * 2)
        )
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:n_components])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Projection:
        """Load the latest projection saved in ``folder``."""
        manifest = VersionLog(spark, folder).current()
        return cls(np.array(manifest["mean"]), np.array(manifest["directions"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the projection so that queries can be projected the same way as the index."""
        manifest = {"mean": self.mean.tolist(), "directions": self.directions.tolist()}
        VersionLog(spark, folder).publish(manifest)

    def apply(self, vector: Column | str) -> Column:
        """Project a valid vector to ``reduced``, with the squared residual norm in ``lost``."""
        mean, components = self.mean, self.directions

        @F.arrow_udf("reduced ARRAY<DOUBLE>, lost DOUBLE")
        def project(vectors: pa.Array) -> pa.Array:
            centered = normalize_rows(to_matrix(vectors)) - mean
            # einsum computes every row the same way, so equal vectors give bit-identical results.
            reduced = np.einsum("id,cd->ic", centered, components)
            residual = centered - np.einsum("ic,cd->id", reduced, components)
            fields = [from_matrix(reduced), pa.array((residual**2).sum(axis=1))]
            return pa.StructArray.from_arrays(fields, ["reduced", "lost"])

        return project.asNondeterministic()(vector)
