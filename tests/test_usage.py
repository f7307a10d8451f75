import bisect
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoped_retrieval.jobs import audits
from scoped_retrieval.operators import usage
from tests.support.compare import index_by_key, read_deduplicated_rows, read_rows


def test_latency_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    requests = index_by_key(read_rows(data_dir, "requests"), "request_id")
    latencies = defaultdict(list)
    for response in read_deduplicated_rows(data_dir, "responses"):
        if request := requests.get(response["request_id"]):
            latency_ms = (response["served_at"] - request["received_at"]) / timedelta(
                milliseconds=1
            )
            bisect.insort(
                latencies[request["received_at"].date(), response["status_code"]],
                latency_ms,
            )
    rows = audits.latency_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(latencies)
    for row in rows:
        group_latencies = latencies[row[:2]]
        assert (row.responses, row.max_ms) == (
            len(group_latencies),
            group_latencies[-1],
        )
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            ranks = np.flatnonzero(np.array(group_latencies) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(group_latencies)).min()
                <= 0.005 * len(group_latencies) + 1
            )


def test_estimates_daily_and_overall_reach(spark, data_dir):
    caller_by_request = {
        row["request_id"]: row["caller"] for row in read_rows(data_dir, "requests")
    }
    site_by_chunk = {row["id"]: row["site"] for row in read_rows(data_dir, "passages")}
    hits = defaultdict(list)
    for response in read_deduplicated_rows(data_dir, "responses"):
        for chunk_id in response["hit_ids"] or []:
            for day in (
                (response["served_at"].date(), None)
                if site_by_chunk.get(chunk_id) is not None
                else ()
            ):
                hits[site_by_chunk[chunk_id], day].append(
                    (chunk_id, caller_by_request.get(response["request_id"]))
                )
    rows = audits.served_reach_estimate(spark, data_dir).collect()
    assert len(rows) == len(hits)
    for row in rows:
        chunk_ids, callers = zip(*hits[row.site, row.served_on])
        assert row.hits == len(chunk_ids)
        assert row.chunks == pytest.approx(len(set(chunk_ids)), rel=0.03)
        assert row.callers == pytest.approx(len(set(callers) - {None}), rel=0.03)


def test_sketches_are_size_bounded_and_mergeable(spark):
    ids_df = spark.range(200_000)
    responses_df = ids_df.selectExpr(
        "id AS request_id",
        "timestamp_seconds(id) AS served_at",
        "array(string(id % 9000)) AS hit_ids",
    )
    requests_df = ids_df.selectExpr("id AS request_id", "string(id % 120000) AS caller")
    daily_df = usage.daily_reach(
        responses_df, requests_df, ids_df.selectExpr("string(id)", "'a' AS site")
    )
    assert daily_df.agg(F.max(F.octet_length("caller_sketch"))).first()[0] < 17_000
    overall = usage.estimate_reach(daily_df).filter("served_on IS NULL").first()
    assert overall[2:] == pytest.approx((200_000, 9000, 120_000), rel=0.03)
