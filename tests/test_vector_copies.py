"""Tests that search reads vector batches in place instead of copying them at every step."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from scoped_retrieval.functions.vectors import pack_matrix, to_matrix, valid_vector_mask
from scoped_retrieval.operators.scoring import VectorScorer
from scoped_retrieval.operators.search import ScoringMethod

DIMENSION = 256


@pytest.fixture
def passages():
    return pa.record_batch({"embedding": pack_matrix(np.ones((4000, DIMENSION)))})


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_reads_packed_vectors_from_any_column_slice(kind):
    vec_a, vec_b, zero_vec = pack_matrix(np.array([[1, 2], [3, 4], [0, 0]])).to_pylist()
    column = pa.array([zero_vec, vec_a, vec_b, None, b"", vec_a + vec_b, vec_a], kind)
    expected = [False, True, True, False, False, False, True]
    for start in range(len(column)):
        for end in range(start, len(column) + 1):
            assert (
                valid_vector_mask(column[start:end], 2).tolist() == expected[start:end]
            )
    assert to_matrix(column[1:3]).tolist() == [[1, 2], [3, 4]]


def test_batch_of_valid_vectors_is_not_copied(passages):
    method = ScoringMethod(
        VectorScorer,
        [],
        [],
        lambda batch: valid_vector_mask(batch["embedding"], DIMENSION),
    )
    assert method.keep_usable(passages) is passages


def test_scorer_holds_one_passage_matrix_in_memory_at_a_time(passages):
    scorer = VectorScorer(passages[:1].append_column("metric", pa.array(["cosine"])))
    tracemalloc.start()
    try:
        for _ in range(3):
            scorer.load(passages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.1 * scorer.rows.nbytes
