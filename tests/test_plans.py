"""Tests for physical plan structure and the helpers that mitigate data skew."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoped_retrieval.jobs import access, search, serving
from scoped_retrieval.operators import chunking, readership, requests
from scoped_retrieval.plans import sizing, skew, sums, tiles
from scoped_retrieval.sources.inputs import InputTables
from tests.support.sessions import configured, get_executed_plan


@pytest.fixture
def hot_rows(spark):
    choice = random.Random(0).choice
    rows = [
        (n, choice(["hot", str(n % 9)]), choice(range(-40, 41)), choice([None, n % 97]))
        for n in range(400)
    ]
    return rows, spark.createDataFrame(
        rows, "n INT, key STRING, position LONG, value INT"
    )


def test_word_chunking_runs_in_jvm_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        chunking.chunk_words(InputTables(spark, sample_dir).read("articles"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1


def test_token_chunking_allows_predicate_pushdown_and_column_pruning(spark, sample_dir):
    chunks = chunking.chunk_tokens(InputTables(spark, sample_dir).read("articles"))
    plan = get_executed_plan(chunks.filter("lang = 'de'").select("id", "chunk"))
    assert (
        "EqualTo(lang,de)" in plan
        and "struct<id:bigint,lang:string,text:string>" in plan
    )
    assert plan.count("ArrowEvalPython") == 1


def test_small_query_batch_does_not_shuffle_passages(spark, awkward_dir):
    downstream, upstream = get_executed_plan(search.knn_join(spark, awkward_dir)).split(
        "MapInArrow"
    )
    assert downstream.count("Exchange") == 1 and "Exchange" not in upstream
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", downstream)
    assert "chunk" not in upstream


def test_large_query_batch_is_tiled_without_cross_join(spark, awkward_dir, large_plans):
    plan = get_executed_plan(search.knn_join(spark, awkward_dir))
    assert re.search(r"MapInArrow.*\n.*Sort \[tile", plan)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_tile_size_grows_with_scope_and_each_pair_is_compared_once(spark, large_plans):
    tile_rows = sizing.limit(spark, sizing.TILE_ROWS)

    def compare(queries, batches):
        assert len(queries) <= tile_rows
        total = sum(int(batch["id"].to_numpy().sum()) for batch in batches)
        yield pa.record_batch({"id": queries["id"], "total": [total] * len(queries)})

    def run_and_count_partitions(num_rows: int) -> int:
        df = spark.range(num_rows).withColumn("scopes", F.lit(["all"]))
        schema = df.select("id", F.col("id").alias("total")).schema.toNullable()
        compared_df = tiles.compare_by_scope(df, df, compare, schema)
        totals = compared_df.groupBy("id").agg(F.sum("total")).collect()
        assert dict(totals) == dict.fromkeys(range(num_rows), sum(range(num_rows)))
        return compared_df.rdd.getNumPartitions()

    scope_size = 2 * tile_rows * spark.sparkContext.defaultParallelism
    assert run_and_count_partitions(2 * scope_size) == run_and_count_partitions(
        scope_size
    )


def test_access_reports_prune_chunk_and_embedding_columns(spark, sample_dir):
    for job in (access.acl_coverage, access.acl_classes, access.acl_stale_exposure):
        assert not re.search(
            r"\b(chunk|embedding)#", get_executed_plan(job(spark, sample_dir))
        )


def test_requests_are_parsed_once_and_responses_are_decoded_in_jvm(spark, sample_dir):
    parsed_df = requests.parse_requests(
        InputTables(spark, sample_dir).read("request_lines")
    )
    assert (
        get_executed_plan(parsed_df.filter("NOT malformed")).count("ArrowEvalPython")
        == 1
    )
    assert "Python" not in get_executed_plan(serving.response_decode(spark, sample_dir))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    numbers = spark.range(60_000, numPartitions=8)
    facts = numbers.selectExpr("if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS v")
    totals = facts.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_conf):
        baseline_plan, skew_plan = (
            get_executed_plan(joined_df.groupBy("key").agg(F.max("v"), F.max("count")))
            for joined_df in (
                facts.join(totals, "key"),
                skew.skew_join(facts, totals, "key"),
            )
        )
    assert "skew=true" in skew_plan and "skew=true" not in baseline_plan


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    wide_df = spark.range(10).select(
        "id", F.array(F.struct(F.repeat(F.lit("x"), 1000))).alias("v")
    )
    measured = sizing.materialize_with_size(wide_df)
    assert measured.count == 10 and 10_000 < measured.size < 11_000
    for limit, expect_broadcast in [(20_000, True), (5000, False)]:
        conf = {
            sizing.BROADCAST_BYTES: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with configured(spark, conf):
            plan = get_executed_plan(spark.range(100).join(measured.for_join(), "id"))
        assert ("Broadcast" in plan) == expect_broadcast


def test_ranks_are_consecutive_across_range_partitions(hot_rows, large_plans, spark):
    rows, df = hot_rows
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = skew.rank_rows(df, ["key"], [F.desc("position"), "n"]).collect()
    assert len(ranked) == len(rows)
    for row in ranked:
        sort_key = -row.position, row.n
        assert row.rank == sum(
            key == row.key and (-pos, n) <= sort_key for n, key, pos, _ in rows
        )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_min_propagates_across_buckets(hot_rows, inclusive):
    rows, df = hot_rows
    result = skew.running_min(
        df, ["key"], F.col("position"), 7, F.col("value"), "low", inclusive
    )
    assert result.count() == len(rows)
    for row in result.collect():
        preceding = {
            v
            for _, key, pos, v in rows
            if key == row.key and pos < row.position + inclusive
        }
        assert row.low == min(preceding - {None}, default=None)


@pytest.mark.parametrize("collected_bytes", [0, 1 << 20])
def test_tree_sum_aggregates_matrices(spark, monkeypatch, collected_bytes):
    monkeypatch.setattr(sums, "_COLLECTED_BYTES", collected_bytes)
    monkeypatch.setattr(sums, "_BLOCK_VALUES", 1)
    df_class, collected = type(spark.range(0)), []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected.extend(collect(df)) or collected
    )

    def compute_partial_sum(batch):
        return np.array([[len(batch), sum(batch["id"].to_pylist())]])

    total = sums.tree_sum(
        spark.range(0, 1000, 1, 70), compute_partial_sum, np.zeros((1, 2), np.int64)
    )
    assert total.tolist() == [[1000, 499_500]]
    assert len(collected) == (140 if collected_bytes else 2)


def test_fan_out_join_spreads_hot_key_across_partitions(spark, large_plans):
    left = spark.range(60).selectExpr("if(id < 40, 0, id) AS key", "id AS a")
    right = left.withColumnRenamed("a", "b")
    joined_df = skew.fan_out_join(left, right, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(left.join(right, "key").collect())
    assert len({row.task for row in rows if row.key == 0}) > 2


def test_sum_readable_avoids_pairwise_join_for_many_hot_principals(
    spark, large_plans, monkeypatch
):
    readers = spark.range(4800).selectExpr(
        "id AS reader", "string(id % 1200) AS principal"
    )
    items = readers.selectExpr("reader AS item", "principal", "1L AS weight")
    inner_join_counts = []

    def spy_skew_join(left, right, keys, how="inner"):
        if how == "inner":
            inner_join_counts.append(left.count())
        return skew.skew_join(left, right, keys, how)

    monkeypatch.setattr(readership, "skew_join", spy_skew_join)
    counts = readership.sum_readable(readers, items, {"items": F.lit(True)})
    assert counts.groupBy("items").count().collect() == [
        (4, 4800)
    ] and inner_join_counts == [0]
