"""Streaming aggregations of request traffic by caller, time window and principal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.functions.access import claimed_principals
from scoped_retrieval.functions.times import MICROS_PER_MINUTE, micros_between
from scoped_retrieval.operators.requests import validate_requests
from scoped_retrieval.plans.skew import skew_join
from scoped_retrieval.sources.keyed_table import KeyedTable
from scoped_retrieval.streaming import runner

_WINDOW_COUNTS_SCHEMA = """
    window_start TIMESTAMP, principal STRING, caller STRING, requests BIGINT, rejected BIGINT"""
_SLOTS_SCHEMA = """
    caller STRING, slot TIMESTAMP, claim ARRAY<STRING>, started_at TIMESTAMP, ended_at TIMESTAMP,
    requests BIGINT"""


class RequestWindows:
    """Sliding-window request counts for each claimed principal.

    Counts are stored per caller, giving exact distinct caller counts without a set in window state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "30 minutes",
    ):
        self.folder = folder
        self.length = length
        self.slide = slide
        self.counts = KeyedTable(
            spark, f"{folder}/counts", ["window_start", "principal", "caller"]
        )

    def start(
        self,
        requests_df: DataFrame,
        every: str | None = None,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that deduplicates requests and upserts the windowed counts."""
        counts_df = (
            validate_requests(requests_df)
            .select("request_id", "received_at", "caller", "principals", "error")
            .transform(runner.once_each, "request_id", "received_at", max_lateness)
            .withColumn("principal", F.explode_outer("principals"))
            .groupBy(
                F.window("received_at", self.length, self.slide), "principal", "caller"
            )
            .agg(F.count("*").alias("requests"), F.count("error").alias("rejected"))
            .select(F.col("window.start").alias("window_start"), "*")
            .drop("window")
        )
        return runner.start(
            counts_df,
            self.folder,
            lambda batch_df, _: self.counts.upsert(batch_df),
            every,
            "update",
        )

    def read(self) -> DataFrame:
        """Return request, distinct caller and rejection counts per window and principal."""
        return (
            self.counts.read(_WINDOW_COUNTS_SCHEMA)
            .groupBy("window_start", "principal")
            .agg(
                F.sum("requests").alias("requests"),
                F.count("caller").alias("callers"),
                F.sum("rejected").alias("rejected"),
            )
        )


class CallerSessions:
    """Sessionizes requests per caller, ending a session after more than ``gap_minutes`` idle.

    The stream pre-aggregates requests into tumbling windows (slots) as long as the gap, so no slot
    can span two sessions. Sessions are built from the slots at read time. This lets a late request
    merge two existing sessions, and a high-volume caller contributes one row per slot to the
    window function instead of one per request.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        self.folder = folder
        self.gap_minutes = gap_minutes
        self.slots = KeyedTable(spark, f"{folder}/slots", ["caller", "slot", "claim"])

    def start(
        self,
        requests_df: DataFrame,
        every: str | None = None,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that upserts slot aggregates, ignoring null callers."""
        slot_window = F.window("received_at", f"{self.gap_minutes} minutes")
        slots_df = (
            requests_df.filter(F.col("caller").isNotNull())
            .select(
                "request_id",
                "received_at",
                "caller",
                claimed_principals().alias("claim"),
            )
            .transform(runner.once_each, "request_id", "received_at", max_lateness)
            .groupBy("caller", slot_window, "claim")
            .agg(
                F.min("received_at").alias("started_at"),
                F.max("received_at").alias("ended_at"),
                F.count("*").alias("requests"),
            )
            .withColumn("slot", F.col("window.start"))
            .drop("window")
        )
        return runner.start(
            slots_df,
            self.folder,
            lambda batch_df, _: self.slots.upsert(batch_df),
            every,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the sessions so far, each with its distinct claim count and claimed principals."""
        claims_df = self.slots.read(_SLOTS_SCHEMA)
        slots_df = claims_df.groupBy("caller", "slot").agg(
            F.min("started_at").alias("first"), F.max("ended_at").alias("last")
        )
        caller_window = Window.partitionBy("caller").orderBy("slot")
        gap_micros = micros_between(F.lag("last").over(caller_window), "first")
        sessions_df = slots_df.withColumn(
            "opens", gap_micros > self.gap_minutes * MICROS_PER_MINUTE
        ).select(
            "caller", "slot", F.count_if("opens").over(caller_window).alias("session")
        )

        is_first_principal = F.coalesce("place", F.lit(0)) == 0
        return (
            skew_join(claims_df, sessions_df, ["caller", "slot"])
            .groupBy("caller", "session", "claim")
            .agg(*_time_span_aggregates(), F.sum("requests").alias("requests"))
            .select("*", F.posexplode_outer("claim").alias("place", "name"))
            .groupBy("caller", "session")
            .agg(
                *_time_span_aggregates(),
                F.sum(F.when(is_first_principal, F.col("requests"))).alias("requests"),
                F.count_if(F.col("place") == 0).alias("claims"),
                F.sort_array(F.collect_set("name")).alias("principals"),
            )
            .drop("session")
        )


def _time_span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
