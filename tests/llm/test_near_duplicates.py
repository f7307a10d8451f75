import collections
import itertools
import math

import numpy as np
import pytest

from scoped_retrieval.llm import jobs
from scoped_retrieval.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from scoped_retrieval.llm.tfidf_sketches import (
    collapse_skewed_duplicates,
    sketch_documents,
)
from scoped_retrieval.llm.weighted_minhash import (
    WeightedMinHashSampler,
    WeightedSet,
    weighted_jaccard,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, edited, prose
from tests.support.compare import read_rows


def reference_clusters(texts: list) -> list[int]:
    """Return the lowest index in each text's cluster, comparing all pairs that share a shingle."""
    shingle_counts = []
    inverted_index = collections.defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().encode().split()
        ngrams = (
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        shingle_counts.append(collections.Counter(ngrams))
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(doc_id)

    def sum_tfidf(shingles: collections.Counter) -> float:
        idfs = (
            1 + math.log(len(texts) / len(inverted_index[s]), len(texts))
            for s in shingles
        )
        return math.sumprod(shingles.values(), idfs)

    cluster_ids, total_weights = list(range(len(texts))), list(
        map(sum_tfidf, shingle_counts)
    )
    for a, b in {
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    }:
        shared_weight = sum_tfidf(shingle_counts[a] & shingle_counts[b])
        if shared_weight >= 0.8 * (total_weights[a] + total_weights[b] - shared_weight):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_clusters_match(actual_df, texts: list) -> None:
    expected = reference_clusters(texts)
    sizes = collections.Counter(expected)
    assert sorted(actual_df.collect()) == [
        (n, cluster_id, sizes[cluster_id]) for n, cluster_id in enumerate(expected)
    ]


@pytest.mark.parametrize("size", [3, 900])
@pytest.mark.parametrize("spread", [0.1, 0.5, 2])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(2000)
    shingles = np.sort(rng.integers(1 << 64, size=size, dtype="u8"))
    weights = rng.gamma(2, 1, size)
    a = WeightedSet(shingles, weights)
    b = WeightedSet(shingles[1:], (weights * rng.lognormal(0, spread, size))[1:])
    collision_rate = np.mean(
        [x == y for x, y in zip(sampler.sketch(a), sampler.sketch(b))]
    )
    assert collision_rate == pytest.approx(weighted_jaccard(a, b), abs=0.04)


def test_splitting_skewed_buckets_into_blocks_preserves_clusters(spark, large_plans):
    near_duplicates = [edited(prose(0, 200), n, 1 + n % 5) for n in range(60)]
    edit_chain = itertools.accumulate(
        [prose(1, 200), *range(12)], lambda text, n: edited(text, n, 2)
    )
    shared_prefix_texts = [f"{prose(2, 100)} {prose(10 + n, 30)}" for n in range(25)]
    texts = [
        *near_duplicates,
        *edit_chain,
        *shared_prefix_texts,
        *[prose(0, 200)] * 50,
        prose(0, 200).upper(),
        *EDGE_CASE_TEXTS,
    ]
    assert 30 < len(set(reference_clusters(texts))) < 90
    assert_clusters_match(
        duplicate_classes(documents(spark, texts), SimilarityConfig(block_texts=4)),
        texts,
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (5, prose(0)),
        (3, edited(prose(0), 0, 1)),
        (None, prose(0)),
        *[(7, prose(1))] * 2,
        *[(None, prose(2))] * 2,
        (3, prose(3)),
        (8, None),
        (9, " "),
    ]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids)
    docs_df = docs_df.selectExpr("*", "1 AS digest", "2 AS _digest", "3 AS keeper")
    actual = drop_near_duplicates(docs_df).collect()
    expected = [(*rows[n], 1, 2, 3) for n in (1, 3, 5, 7, 8)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_collapses_heavily_duplicated_rows(spark):
    rows = [(1, prose(0))] * 1000 + [(2, prose(1))] * 2 + [(3, "long " * 100_000)]
    texts_df = spark.createDataFrame(rows, "key LONG, text STRING")
    collapsed_df = collapse_skewed_duplicates(
        texts_df, texts_df.selectExpr("key", "octet_length(text) AS size")
    )
    assert sorted(collapsed_df.select("key", "copies").collect()) == [
        (1, 1000),
        (2, 1),
        (2, 1),
        (3, 1),
    ]


def test_document_frequencies_include_duplicate_rows_and_texts(spark, large_plans):
    texts = [prose(0)] * 1000 + [prose(1)] * 30 + [prose(2)]
    docs_df = documents(spark, texts, [None] * 1000 + list(range(31)))
    sketches = sketch_documents(docs_df, 5, WeightedMinHashSampler(4))
    weights = {
        w for row in sketches.texts.collect() for w in np.frombuffer(row.weights, "<f4")
    }
    assert sorted(weights) == pytest.approx(
        [1 + math.log(1031 / n, 1031) for n in (1000, 30, 1)]
    )
    assert sketches.rows.count() == 1031 and sketches.texts.count() < 10


def test_job_matches_reference_clusters_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    assert_clusters_match(
        jobs.find_near_duplicates(spark, sample_dir), [row["text"] for row in rows]
    )
