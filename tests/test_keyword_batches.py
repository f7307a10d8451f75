"""Keyword search for batches that are too large to be joined with postings."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from scoped_retrieval.jobs import search, search_sql
from scoped_retrieval.operators import keyword
from scoped_retrieval.plans import sizing
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.sessions import configured, get_executed_plan


@pytest.fixture
def no_pair_join(spark):
    join_error = AssertionError("queries were joined with postings")
    with (
        configured(spark, {sizing.TASK_ROWS: 1}),
        mock.patch.object(keyword, "fan_out_join", side_effect=join_error),
    ):
        yield


def test_hybrid_search_fuses_long_rankings_without_postings_join(
    spark, data_dir, no_pair_join
):
    expected = run_sql(data_dir, search_sql.RETRIEVE_HYBRID)
    assert_rows_equal(search.retrieve_hybrid(spark, data_dir), expected)


def test_keyword_search_returns_top_k_without_postings_join(
    spark, data_dir, no_pair_join
):
    expected = run_sql(data_dir, search_sql.RETRIEVE_KEYWORD)
    assert_rows_equal(search.retrieve_keyword(spark, data_dir), expected)


def test_deduplicates_passages_and_excludes_non_matches(spark, no_pair_join):
    rows = [("a", "fox")] * 3 + [("b", "red fox"), ("c", "sea"), ("d", None)]
    passages = spark.createDataFrame(
        [(*row, ["ana"]) for row in rows],
        "id STRING, chunk STRING, access_list ARRAY<STRING>",
    )
    queries = spark.createDataFrame(
        [(None, "fox", {"access_list": ["ana"]})],
        "request_id INT, query STRING, filters MAP<STRING, ARRAY<STRING>>",
    )
    hits = keyword.keyword_join(
        queries, passages, keyword.SearchConfig(k=3, filter_columns=())
    )
    assert sorted(hits.select("rank", "id").collect()) == [(1, "a"), (2, "b")]


def search_rare_words(spark, query_count):
    """Run ``query_count`` queries, each with 20 principals and a term unique to one passage."""
    term = F.format_string("word%d", "id")
    principals = F.lit([f"group{n}" for n in range(20)])
    passages = spark.range(2000).select(
        F.col("id").cast("string"),
        term.alias("chunk"),
        F.lit(["group0"]).alias("access_list"),
    )
    filters = F.create_map(F.lit("access_list"), principals).alias("filters")
    queries = spark.range(query_count).select(
        F.col("id").alias("request_id"), term.alias("query"), filters
    )
    hits = keyword.keyword_join(
        queries, passages, keyword.SearchConfig(filter_columns=())
    )
    assert sorted(hits.select("request_id", "id").collect()) == [
        (n, str(n)) for n in range(query_count)
    ]
    return hits


def test_many_principals_trigger_tiled_plan_even_for_rare_terms(spark):
    with mock.patch.object(
        keyword, "fan_out_join", side_effect=AssertionError("a join of pairs")
    ):
        search_rare_words(spark, 2000)


def test_postings_join_broadcasts_only_size_checked_data(spark):
    with mock.patch.object(
        sizing, "materialize", wraps=sizing.materialize
    ) as materialize_spy:
        hits = search_rare_words(spark, 10)
    plans = [
        get_executed_plan(df)
        for df in (hits, *(call.args[0] for call in materialize_spy.mock_calls))
    ]
    broadcast_joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    # Only the size-checked list of principals and terms is broadcast, to filter the postings.
    assert len(broadcast_joins) == 1 and "LeftSemi" in broadcast_joins[0]
