"""Usage statistics from the service logs. Requests and responses must already be deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.messages import last_message
from scoped_retrieval.functions.text import normalize_text
from scoped_retrieval.functions.times import micros_between, utc_date
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_SKETCH_BITS = 14
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_latency_quantiles(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute approximate latency quantiles in milliseconds per UTC request date and status code."""
    joined = skew_join(
        responses, requests.select("request_id", "received_at"), "request_id"
    )
    latency_ms = micros_between("received_at", "served_at") / 1000
    quantiles = F.percentile_approx(
        latency_ms, list(_QUANTILES.values()), accuracy=10_000
    )
    return joined.groupBy(
        utc_date("received_at").alias("received_on"), "status_code"
    ).agg(
        F.count("*").alias("responses"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        F.max(latency_ms).alias("max_ms"),
    )


def find_frequent_queries(requests: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return queries that make up at least ``min_share`` of the total, ignoring case and spacing."""
    counts, totals = sizing.materialize_with_aggregates(
        requests.groupBy(normalize_text(last_message()).alias("query"))
        .agg(F.count("*").alias("asked"))
        .filter(F.col("query") != ""),
        asked=F.coalesce(F.sum("asked"), F.lit(0)),
    )
    return counts.filter(F.col("asked") >= min_share * totals["asked"])


def daily_reach(
    responses: DataFrame, requests: DataFrame, passages: DataFrame
) -> DataFrame:
    """Aggregate hit counts and HyperLogLog sketches of passages and callers per site and UTC date."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch would skip empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _SKETCH_BITS)

    with_caller = skew_join(
        responses, requests.select("request_id", "caller"), "request_id", "left"
    )
    hits = with_caller.select(
        utc_date("served_at").alias("served_on"),
        "caller",
        F.explode("hit_ids").alias("id"),
    )
    return (
        skew_join(hits, passages.select("id", "site").dropna(), "id")
        .groupBy("site", "served_on")
        .agg(
            F.count("*").alias("hits"),
            build_sketch("id").alias("chunk_sketch"),
            build_sketch("caller").alias("caller_sketch"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct passages and callers per site and date, plus a null-date total per site."""
    return summaries.groupingSets(
        [["site", "served_on"], ["site"]], "site", "served_on"
    ).agg(
        F.sum("hits").alias("hits"),
        F.hll_sketch_estimate(F.hll_union_agg("chunk_sketch")).alias("chunks"),
        F.hll_sketch_estimate(F.hll_union_agg("caller_sketch")).alias("callers"),
    )
