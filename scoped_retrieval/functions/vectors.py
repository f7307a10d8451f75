"""Validation, arithmetic and matrix conversion for embedding columns.

A vector is either an ``array<float>`` or *packed*: the same floats as one binary value. Spark and
Parquet copy a packed vector in bulk rather than element by element, which is several times faster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoped_retrieval.functions.ragged import list_lengths

# Scores equal to nine decimal places are ties, so summation order does not affect ranking.
SCORE_SCALE = 1e9
UNIT_LENGTH_TOLERANCE = 0.01

_PACKED_FLOAT = np.dtype("<f4")


def quantize_score(score: Column) -> Column:
    """Scale a score by ``SCORE_SCALE`` and round it to the whole number used for ranking."""
    return F.rint(score * SCORE_SCALE)


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check whether a vector is searchable: it has ``dimension`` finite values, not all zero."""
    is_valid = (
        (F.array_size(vector) == dimension) & _is_finite(vector) & ~_is_zero(vector)
    )
    return F.coalesce(is_valid, F.lit(False))


def vector_state(vector: Column, dimension: int) -> Column:
    """Return the status of the first validation check that the vector fails, or ``ok``."""
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    return (
        F.when(vector.isNull(), "missing")
        .when(F.array_size(vector) != dimension, "wrong_dimension")
        .when(~_is_finite(vector), "not_finite")
        .when(_is_zero(vector), "zero")
        .when(F.abs(norm - 1) > UNIT_LENGTH_TOLERANCE, "not_unit")
        .otherwise("ok")
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of same-dimension vectors as a double; 0 for a zero vector."""

    @F.arrow_udf("double")
    def cosine_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        non_null = pc.and_(a.is_valid(), b.is_valid()).to_numpy(zero_copy_only=False)
        similarities = np.zeros(len(non_null))
        if non_null.any():
            unit_vectors = [
                normalize_rows(to_matrix(side.filter(non_null))) for side in (a, b)
            ]
            similarities[non_null] = np.einsum("ij,ij->i", *unit_vectors)
        return pa.array(similarities, mask=~non_null)

    return cosine_udf(left, right)


def unpack_vector(vector: Column | str) -> Column:
    """A packed vector as an ``array<float>``."""

    @F.arrow_udf("array<float>")
    def unpack_udf(vectors: pa.Array) -> pa.Array:
        return _to_list_array(vectors)

    return unpack_udf(vector)


def _is_finite(vector: Column | str) -> Column:
    # Avoid higher-order functions, which Spark's codegen does not support. The NaN check also
    # catches null elements, because array_contains then returns null instead of false.
    no_nan_or_null = F.array_contains(vector, F.lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        no_nan_or_null
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def _is_zero(vector: Column | str) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def valid_vector_mask(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Apply the :func:`is_valid_vector` check to an Arrow array of packed or unpacked vectors."""
    vectors = _to_list_array(vectors)
    is_valid = list_lengths(vectors) == dimension
    candidates = vectors if is_valid.all() else vectors.filter(is_valid)
    matrix = candidates.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    is_valid[is_valid] = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return is_valid


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of same-dimension vectors, packed or not, to a float64 matrix."""
    values = _to_list_array(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of packed vectors."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(_PACKED_FLOAT)], pa.binary()
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of a matrix, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _to_list_array(vectors: pa.Array) -> pa.Array:
    if not isinstance(vectors, pa.BinaryArray | pa.LargeBinaryArray):
        return vectors
    values = np.frombuffer(_binary_data_buffer(vectors.drop_null()), _PACKED_FLOAT)
    end_offsets = (
        pc.binary_length(vectors).fill_null(0).to_numpy().cumsum()
        // _PACKED_FLOAT.itemsize
    )
    offsets = np.append(0, end_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())


def _binary_data_buffer(values: pa.Array) -> pa.Buffer | bytes:
    """Return a zero-copy view of the concatenated bytes of a binary array that has no nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    if not len(values) or not data_buffer:
        return b""
    offset_dtype = np.int64 if isinstance(values, pa.LargeBinaryArray) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )
    return data_buffer[int(offsets[values.offset]) : int(offsets[-1])]
