"""Scalar quantization of an index's vectors to nine bits per component.

Each vector is L2-normalized and quantized with an error norm of at most 0.008, which bounds the
cosine error for any vector. The resulting integers are Rice-coded: a sign bit and five low bits
each, with the high bits in unary. The L1 norm of a unit vector is small enough that the unary parts
always fit in three bits per component.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.vectors import (
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from scoped_retrieval.operators.scoring import VectorScorer
from scoped_retrieval.operators.search import (
    ScoringMethod,
    SearchConfig,
    find_top_matches,
)
from scoped_retrieval.plans.sizing import spread

# Quantization steps per unit, divided by the square root of the dimension.
_QUANTIZATION_SCALE = 62.5
_LOW_BITS, _UNARY_BITS = 5, 3


def quantize_passages(passages: DataFrame, dimension: int) -> DataFrame:
    """Replace each ``embedding`` with a binary ``code``, dropping passages with invalid vectors."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _encode(to_matrix(vectors))])

    valid_passages = spread(passages.filter(is_valid_vector("embedding", dimension)))
    return valid_passages.withColumn("code", encode("embedding")).drop("embedding")


def quantized_join(
    queries: DataFrame,
    quantized: DataFrame,
    dimension: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's nearest permitted passages, scoring its full vector against the codes."""
    scorer_factory = functools.partial(
        VectorScorer, decode=functools.partial(_decode, dimension=dimension)
    )
    return find_top_matches(
        queries.filter(is_valid_vector("embedding", dimension)).withColumn(
            "metric", F.lit("cosine")
        ),
        quantized.withColumnRenamed("code", "embedding"),
        ScoringMethod(
            scorer_factory,
            query_columns=["embedding", "metric"],
            passage_columns=["embedding"],
        ),
        config,
    )


def _encode(matrix: np.ndarray) -> np.ndarray:
    count, dimension = matrix.shape
    magnitudes = np.rint(
        np.abs(normalize_rows(matrix)) * _QUANTIZATION_SCALE * dimension**0.5
    ).astype(np.int32)
    low = (magnitudes << 1 | (matrix < 0)).astype(np.uint8)[:, :, None]
    fixed = np.unpackbits(low, axis=2, count=_LOW_BITS + 1, bitorder="little").reshape(
        count, -1
    )
    unary = np.zeros((count, _UNARY_BITS * dimension), np.uint8)
    np.put_along_axis(
        unary, np.cumsum((magnitudes >> _LOW_BITS) + 1, axis=1) - 1, 1, axis=1
    )
    return np.packbits(np.hstack([fixed, unary]), axis=1)


def _decode(codes: pa.Array, dimension: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    fixed, unary = np.hsplit(
        np.unpackbits(packed, axis=1), [(_LOW_BITS + 1) * dimension]
    )
    low = np.packbits(
        fixed.reshape(len(codes), dimension, -1), axis=2, bitorder="little"
    )[:, :, 0]
    high = np.diff(np.nonzero(unary)[1].reshape(len(codes), dimension), prepend=-1) - 1
    return (high << _LOW_BITS | low >> 1) * np.where(low & 1, -1.0, 1.0)
