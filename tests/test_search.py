import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoped_retrieval.jobs import search as search_jobs
from scoped_retrieval.jobs import search_sql
from scoped_retrieval.operators import keyword, reranking, scoring, search
from scoped_retrieval.operators.access_review import filter_visible_passages
from scoped_retrieval.operators.search import SearchConfig
from scoped_retrieval.plans.skew import fan_out_join
from scoped_retrieval.sources.inputs import InputTables
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    read_deduplicated_rows,
    read_rows,
    run_sql,
)
from tests.support.sessions import configured, get_executed_plan

PASSAGES = [
    ("1_0", [1.0, 0.0], ["ben", "cy"], "en", "a"),
    ("2_0", [0.8, 0.6], ["ben", "cy"], "de", "a"),
    ("3_0", [0.6, 0.8], ["ana", "ben"], None, "b"),
    ("4_0", [0.0, 1.0], ["ana", "ben"], "de", "b"),
    ("5_0", [0.0, -1.0], ["ana", "dee"], "en", "b"),
    ("6_0", [1.0, 0.0], [], "en", "a"),
    ("7_0", [1.0, 0.0], None, "en", "a"),
    ("8_0", [-1.0, 0.0], ["cy", None], "en", "a"),
]


@pytest.fixture
def passages(spark):
    schema = """
        id STRING, embedding ARRAY<FLOAT>, access_list ARRAY<STRING>, lang STRING, site STRING"""
    return spark.createDataFrame(PASSAGES, schema)


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({"access_list": ["ana"]}, ["3_0", "4_0"]),
        ({"access_list": ["ana", "ben", "cy"]}, ["1_0", "2_0"]),
        ({"access_list": ["dee"]}, ["5_0"]),
        ({"access_list": ["eve", None]}, []),
        ({"access_list": []}, []),
        ({}, []),
        ({"access_list": ["ben"], "lang": ["de"]}, ["2_0", "4_0"]),
        ({"access_list": ["ben"], "lang": ["de", None], "site": ["b"]}, ["4_0"]),
        ({"access_list": ["ben"], "owner": ["ben"]}, []),
    ],
)
def test_filters_are_applied_before_top_k(passages, filters, expected):
    hits = search.top_k(passages, [1, 0], filters).sort("rank")
    assert [hit.id for hit in hits.collect()] == expected


def test_filter_visible_passages_returns_only_authorized_rows(passages):
    assert {
        row.id
        for row in filter_visible_passages(passages, ["cy"], lang=["en"]).collect()
    } == {"1_0", "8_0"}
    assert filter_visible_passages(passages, []).isEmpty()


@pytest.mark.parametrize("matrix_pairs", [1, 10**9])
def test_filters_support_array_and_numeric_columns(passages, monkeypatch, matrix_pairs):
    monkeypatch.setattr(scoring, "_MATRIX_PAIRS", matrix_pairs)
    tagged_df = passages.selectExpr(
        "*", "access_list AS tags", "int(left(id, 1)) AS number"
    )
    filters = {"tags": ["cy", "dee"], "number": [2, 3, 5]}
    hits = search.top_k(
        tagged_df, [1, 0], {"access_list": ["ana", "ben"], **filters}
    ).sort("rank")
    visible_df = filter_visible_passages(tagged_df, ["ana", "ben"], **filters).sort(
        "id"
    )
    for result in (hits, visible_df):
        assert [row.id for row in result.collect()] == ["2_0", "5_0"]


def test_ranking_is_exact_for_scores_that_tie_in_float32(spark):
    slope = 1e-3 - F.col("id") * 2e-6
    passages = spark.range(20, numPartitions=1).select(
        F.col("id").cast("string"),
        F.array(F.lit(1.0), slope).cast("array<float>").alias("embedding"),
        F.lit(["ana"]).alias("access_list"),
    )
    queries = spark.range(20).selectExpr(
        "id AS request_id", "array(1F, 0F) AS embedding", "array('ana') AS principals"
    )
    hits = search.knn_join(queries, passages, 2).select("rank", "id").distinct()
    assert sorted(hits.collect()) == [(1, "19"), (2, "18")]


def test_invalid_search_options_raise_value_error(passages):
    for options in ({"k": None}, {"k": 0}):
        with pytest.raises(ValueError):
            SearchConfig(**options)
    with pytest.raises(ValueError, match="manhattan"):
        search.top_k(passages, [1, 0], {}, metric="manhattan")


@pytest.mark.parametrize("matrix_pairs", [1, 10**9])
@pytest.mark.parametrize(
    "name",
    """similarity_topk retrieve_above_threshold retrieve_distinct_articles retrieve_as_of
    retrieve_keyword retrieve_diverse""".split(),
)
def test_matrix_and_pairwise_scoring_match_reference_sql(
    spark, awkward_dir, monkeypatch, name, matrix_pairs
):
    monkeypatch.setattr(scoring, "_MATRIX_PAIRS", matrix_pairs)
    monkeypatch.setattr(scoring, "_MATRIX_HEIGHT", 3)
    monkeypatch.setattr(scoring, "_MATRIX_WIDTH", 5)
    monkeypatch.setattr(scoring, "_PAIRS_PER_OUTPUT", 7)
    expected = run_sql(awkward_dir, getattr(search_sql, name.upper()))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_rows_equal(getattr(search_jobs, name)(spark, awkward_dir), expected)


def test_tiled_knn_join_handles_duplicate_vectors_under_hot_principal(
    spark, large_plans
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    passage_rows = [
        {
            "id": str(n),
            "embedding": v.tolist(),
            "access_list": ["all", f"team_{n % 40}"],
        }
        for n, v in enumerate(vectors)
    ]
    query_rows = [
        {
            "request_id": n,
            "embedding": vectors[n].tolist(),
            "principals": ["all", f"team_{n}"],
        }
        for n in range(100)
    ]
    expected = [
        {
            "request_id": query["request_id"],
            "rank": rank,
            "id": hit["id"],
            "score": hit["score"],
        }
        for query in query_rows
        for rank, hit in enumerate(
            brute_force.rank_passages(
                query | {"filters": {"access_list": ["all"]}}, passage_rows, 8
            )[:5],
            1,
        )
    ]
    input_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (query_rows, passage_rows)
    ]
    assert_rows_equal(search.knn_join(*input_dfs, 8, SearchConfig(k=5)), expected)


def test_mmr_join_matches_brute_force_for_k_above_two(spark, awkward_dir):
    rows = read_rows(awkward_dir, "passages")
    expected = []
    for request in read_deduplicated_rows(awkward_dir, "requests"):
        candidates, selected = brute_force.rank_passages(request, rows)[:10], []

        def mmr_sort_key(hit, selected=selected):
            similarity = max(
                (brute_force.normalize(hit["embedding"]) @ v for v in selected),
                default=0,
            )
            return round(0.3 * similarity - 0.7 * hit["score"], 9), hit["id"]

        while candidates and len(selected) < 4:
            candidates.remove(best := min(candidates, key=mmr_sort_key))
            selected.append(brute_force.normalize(best["embedding"]))
            expected.append((request["request_id"], len(selected), best["id"]))
    inputs = InputTables(spark, awkward_dir)
    input_dfs = inputs.distinct("requests"), inputs.read("passages")
    hits = reranking.mmr_join(
        *input_dfs, 64, SearchConfig(k=4), candidates=10, relevance=0.7
    )
    assert sorted(hits.drop("score").collect()) == sorted(expected)


def test_unauthorized_passages_do_not_affect_results(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    unauthorized_matches = requests.select(
        F.col("request_id").cast("string").alias("id"),
        "embedding",
        F.lit(["someone_else"]).alias("access_list"),
    )
    combined_df = passages.unionByName(unauthorized_matches, allowMissingColumns=True)
    assert_rows_equal(
        search.knn_join(requests, combined_df, 64),
        search.knn_join(requests, passages, 64),
    )


def test_keyword_join_prunes_candidates_for_common_terms(spark, monkeypatch):
    texts = [f"common rare{n // 2} " + "filler " * (n % 50) for n in range(1000)]
    passages = spark.createDataFrame(
        [(f"{n:03}", text, ["all"]) for n, text in enumerate(texts)],
        "id STRING, chunk STRING, access_list ARRAY<STRING>",
    )
    queries = spark.createDataFrame(
        [
            (n, text, {"access_list": ["all"]})
            for n, text in enumerate(["Common rare7", "common"])
        ],
        "request_id INT, query STRING, filters MAP<STRING, ARRAY<STRING>>",
    )
    joined_dfs = []
    monkeypatch.setattr(
        keyword,
        "fan_out_join",
        lambda *args: joined_dfs.append(fan_out_join(*args)) or joined_dfs[0],
    )
    hits = keyword.keyword_join(queries, passages, SearchConfig(filter_columns=()))
    expected = [(0, 1, "014"), (0, 2, "015"), (1, 1, "000"), (1, 2, "050")]
    assert sorted(hits.drop("score").collect()) == expected
    pair_counts = dict(joined_dfs[0].groupBy("request_id").count().collect())
    assert pair_counts[0] == 2 and pair_counts[1] < 200
    assert "chunk" not in get_executed_plan(hits)
