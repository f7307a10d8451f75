import math

import numpy as np
import pyarrow as pa
import pytest

from scoped_retrieval.llm import jobs
from scoped_retrieval.llm.forest import RandomProjectionForest
from scoped_retrieval.llm.neighbours import build_index, search
from tests.support.compare import read_rows


def exact_hits(
    vectors: np.ndarray, query_ids, k: int = 10
) -> dict[tuple[int, int], float]:
    hits = {}
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        hits |= {(query_id, vec_id): distances[vec_id] for vec_id in nearest_ids[:k]}
    return hits


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    return (
        centroids[np.arange(num_rows) % 40] + 0.2 * rng.normal(size=(num_rows, 16))
    ).astype("f")


@pytest.fixture(scope="module")
def crowded(spark):
    """Vectors (a third of them identical), their DataFrame and an index of many small segments."""
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    return (
        vectors,
        vectors_df,
        build_index(vectors_df, trees=8, leaf_rows=8, segment_values=16 * 200),
    )


def test_duplicate_vectors_are_split_into_bounded_segments(crowded):
    sizes = [
        row[0] for row in crowded[2].segments.selectExpr("length(content)").collect()
    ]
    assert len(sizes) >= 15 and max(sizes) < 3 * np.median(sizes)


def test_full_reach_search_is_exact_and_breaks_ties_by_lowest_id(crowded):
    vectors, vectors_df, index = crowded
    actual = sorted(
        search(
            index, vectors_df.filter("vec_id % 50 = 0"), reach=4, block_rows=7
        ).collect()
    )
    expected = exact_hits(vectors, range(0, 3000, 50))
    assert [(hit.query_id, hit.id) for hit in actual] == list(expected)
    assert [hit.distance for hit in actual] == pytest.approx(
        list(expected.values()), rel=1e-12
    )


def test_forest_has_high_recall_with_few_candidates_on_clustered_vectors():
    vectors = make_clustered_vectors(4000)
    forest = RandomProjectionForest.grow(vectors, 32, 32, np.random.default_rng(0))
    actual, visited_fractions = set(), []
    for query_id in range(50):
        visited = np.arange(4000) == query_id
        nearest_ids, _ = forest.nearest(
            vectors, vectors[query_id].astype(float), 10, 0.5, visited
        )
        actual |= {(query_id, vec_id) for vec_id in nearest_ids}
        visited_fractions.append(visited.mean())
    assert len(actual & exact_hits(vectors, range(50)).keys()) >= 0.95 * 500
    assert np.mean(visited_fractions) < 0.4


def test_search_skips_invalid_rows_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [9.0, 9.0]),
        (3, [5.0, 3.0]),
    ]
    vectors_df = spark.createDataFrame(
        [
            *valid_rows,
            (4, [1.0, 2.0, 3.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        "vec_id LONG, embedding ARRAY<DOUBLE>",
    ).selectExpr("*", "0 AS id", "0 AS vector", "0 AS cell")
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 5),
        (2, 1, 1, 3),
        (2, 2, 3, 4),
        (3, 1, 2, 4),
        (3, 2, 1, 5),
    ]
    assert sorted(search(build_index(vectors_df), vectors_df).collect()) == expected


def test_job_meets_recall_target_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    )
    expected = exact_hits(vectors, range(0, len(vectors), 100))
    hits = jobs.find_neighbours(spark, sample_dir).collect()
    actual = {
        (hit.query_id, hit.vec_id): pytest.approx(hit.score, rel=1e-12) for hit in hits
    }
    true_positives = [pair for pair in expected if actual.get(pair) == expected[pair]]
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)
