"""Streaming jobs that join responses to their requests, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.functions.access import claimed_principals, has_read_access
from scoped_retrieval.operators.audits import explode_served_hits
from scoped_retrieval.operators.requests import STATUS_OK
from scoped_retrieval.operators.search import join_passage_columns
from scoped_retrieval.plans.skew import salted_join
from scoped_retrieval.sources.batch_folder import BatchFolder
from scoped_retrieval.sources.keyed_table import KeyedTable
from scoped_retrieval.streaming import runner

# The two logs use different clocks, so a response may be timestamped this long before its request.
CLOCK_SKEW = timedelta(minutes=1)

_ALERTS_SCHEMA = """
    response_id BIGINT, rank INT, request_id BIGINT, caller STRING, id STRING,
    served_at TIMESTAMP"""
_RESPONSE_COUNTS_SCHEMA = """
    request_id BIGINT, received_at TIMESTAMP, caller STRING, answered BOOLEAN, failures BIGINT,
    last STRUCT<served_at: TIMESTAMP, response_id: BIGINT, status_code: INT>"""


def match(
    requests: DataFrame,
    responses: DataFrame,
    deadline: timedelta,
    max_lateness: str | None = None,
    num_salts: int = 4,
) -> DataFrame:
    """Join deduplicated responses to their requests, keeping those served within ``deadline``.

    The join key is salted to spread one request's retry storm over ``num_salts`` state partitions.
    """
    joined_df = salted_join(
        runner.once_each(responses, "response_id", "served_at", max_lateness),
        runner.once_each(requests, "request_id", "received_at", max_lateness),
        ["request_id"],
        num_salts,
    )
    received_at = F.col("received_at")
    return joined_df.filter(
        F.col("served_at").between(received_at - CLOCK_SKEW, received_at + deadline)
    )


class LeakAlerts:
    """Emits an alert for each served passage that none of the claimed principals can read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(minutes=10),
    ):
        self.folder, self.deadline = folder, deadline
        self.alerts = BatchFolder(spark, f"{folder}/alerts", _ALERTS_SCHEMA)

    def start(
        self,
        requests: DataFrame,
        responses: DataFrame,
        passages: DataFrame,
        every: str | None = None,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start consuming both logs, checking hits against the access lists in ``passages``."""
        claims = claimed_principals().alias("claims")
        matched_df = match(
            requests.select("request_id", "received_at", "caller", claims),
            responses.select("response_id", "request_id", "served_at", "hit_ids"),
            self.deadline,
            max_lateness,
        )

        def detect_leaks(batch_df: DataFrame, batch_id: int) -> None:
            hits_df = join_passage_columns(
                explode_served_hits(batch_df), passages, ["access_list"]
            )
            leaks_df = hits_df.filter(~has_read_access("access_list", "claims"))
            columns = "response_id", "rank", "request_id", "caller", "id", "served_at"
            self.alerts.add(leaks_df.select(*columns), batch_id)

        return runner.start(matched_df, self.folder, detect_leaks, every)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.alerts.read()


class UnansweredRequests:
    """Tracks requests that have no successful response within ``deadline``.

    A state table aggregates each request's on-time responses. A request is reported as soon as it
    is ingested and until an on-time success is ingested, no matter how late that record arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(minutes=2),
    ):
        self.folder, self.deadline = folder, deadline
        self.tallies = KeyedTable(spark, f"{folder}/tallies", ["request_id"])

    def start(
        self,
        requests: DataFrame,
        responses: DataFrame,
        every: str | None = None,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the request and response logs."""
        requests_df = requests.select("request_id", "received_at", "caller")
        responses_df = responses.select(
            "response_id", "request_id", "served_at", "status_code"
        )
        on_time_df = match(requests_df, responses_df, self.deadline, max_lateness)
        events_df = on_time_df.unionByName(requests_df, allowMissingColumns=True)
        return runner.start(events_df, self.folder, self._tally, every)

    def read(self) -> DataFrame:
        """Return currently unanswered requests with their failure count and latest status."""
        return (
            self.tallies.read(_RESPONSE_COUNTS_SCHEMA)
            .filter(~F.col("answered"))
            .withColumn("last_status", F.col("last.status_code"))
            .drop("answered", "last")
        )

    def _tally(self, events_df: DataFrame, batch_id: int) -> None:
        if self.tallies.properties().get("batch_id", -1) >= batch_id:
            return
        counts_df = events_df.groupBy("request_id", "received_at", "caller").agg(
            (F.count_if(F.col("status_code") == STATUS_OK) > 0).alias("answered"),
            F.count_if(F.col("status_code") != STATUS_OK).alias("failures"),
            F.max(F.struct("served_at", "response_id", "status_code")).alias("last"),
        )
        if self.tallies.exists():
            merge_exprs = {
                "answered": F.greatest("answered", "stored.answered"),
                "failures": F.col("failures") + F.coalesce("stored.failures", F.lit(0)),
                "last": F.greatest("last", "stored.last"),
            }
            counts_df = (
                self.tallies.with_stored(counts_df)
                .withColumns(merge_exprs)
                .drop("stored")
            )
        self.tallies.upsert(counts_df, batch_id=batch_id)
