"""Streaming jobs that process all available files, stop, and return the resulting state.

When rerun with the same settings, each job resumes from its checkpoint and reads only new files.
To run one continuously, start its class in :mod:`scoped_retrieval.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.embedders.base import Embedder
from scoped_retrieval.functions.vectors import unpack_vector
from scoped_retrieval.jobs.indexing import open_or_create_index
from scoped_retrieval.jobs.ingest import FIRST_READERS, table_rows
from scoped_retrieval.jobs.search import build_search
from scoped_retrieval.operators.exports import with_access_list
from scoped_retrieval.plans import sizing
from scoped_retrieval.settings import Settings
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.streaming import loading
from scoped_retrieval.streaming.access import CoverageCounts, GrantState
from scoped_retrieval.streaming.responses import LeakAlerts, UnansweredRequests
from scoped_retrieval.streaming.serving import AnswerService
from scoped_retrieval.streaming.traffic import CallerSessions, RequestWindows
from scoped_retrieval.workspace import Workspace


def stream_ingest(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Chunk incoming articles, attach access lists and write each to the chunk table once."""
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    articles_df = InputTables(spark, data_dir).stream("articles")

    def build_chunks(batch_df: DataFrame) -> DataFrame:
        return with_access_list(table_rows(batch_df, workspace), FIRST_READERS)

    loading.ingest(
        articles_df, build_chunks, table, workspace.folder("streams/ingest")
    ).awaitTermination()
    chunks_df = (
        table.read()
        if table.exists()
        else build_chunks(sizing.empty(spark, articles_df.schema))
    )
    columns = (
        "id",
        "parent_id",
        "chunk_no",
        "title",
        "lang",
        "site",
        "chunk",
        "access_list",
    )
    return chunks_df.select(*columns)


def stream_index_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Merge unprocessed changes into the index and return its entries, including tombstones."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = open_or_create_index(inputs, workspace, embedder)
    changes_df = inputs.stream("passage_changes").drop("embedding")
    loading.sync_index(
        changes_df, index, workspace.folder("streams/index_sync")
    ).awaitTermination()
    entries_df = (
        index.open().entries().withColumn("embedding", unpack_vector("embedding"))
    )
    return entries_df.select(
        "id", "commit_version", "deleted", "chunk", "access_list", "embedding"
    )


def stream_retrieve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Serve each incoming raw JSON request exactly once."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = open_or_create_index(inputs, workspace, embedder)
    stream_dir = workspace.folder("streams/retrieve")
    service = AnswerService(spark, stream_dir, index, build_search(settings))
    service.start(inputs.stream("request_lines")).awaitTermination()
    return service.read().select("request_id", "received_at", "chunks", "error")


def stream_retrieve_during_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Serve requests while a second stream syncs the index.

    ``index_syncs`` is the number of syncs completed when an answer's micro-batch opened the index.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = open_or_create_index(inputs, workspace, embedder)
    stream_dir = workspace.folder("streams/retrieve_during_sync")
    service = AnswerService(spark, stream_dir, index, build_search(settings))
    changes_df = inputs.stream("passage_changes").drop("embedding")
    sync_query = loading.sync_index(
        changes_df, index, workspace.folder("streams/index_sync")
    )
    try:
        service.start(inputs.stream("requests")).awaitTermination()
    finally:
        sync_query.awaitTermination()
    return service.read()


def stream_grant_state(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Track the latest grant or revoke per article and principal, handling out-of-order events."""
    state = GrantState(spark, Workspace(spark, settings).folder("streams/grant_state"))
    state.start(InputTables(spark, data_dir).stream("grant_events")).awaitTermination()
    return state.read()


def stream_acl_coverage(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally update each principal's readable chunk count without recounting the corpus."""
    inputs = InputTables(spark, data_dir)
    counts = CoverageCounts(
        spark, Workspace(spark, settings).folder("streams/acl_coverage")
    )
    counts.start(
        inputs.read("passages"), inputs.stream("passage_changes")
    ).awaitTermination()
    return counts.read()


def stream_leak_alerts(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Emit an alert for each served passage that the request's claimed principals may not read."""
    inputs = InputTables(spark, data_dir)
    alerts = LeakAlerts(spark, Workspace(spark, settings).folder("streams/leak_alerts"))
    requests_df = inputs.stream("requests")
    responses_df = inputs.stream("responses")
    alerts.start(requests_df, responses_df, inputs.read("passages")).awaitTermination()
    return alerts.read()


def stream_unanswered_requests(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report requests with no successful response before the timeout, so they can be retried."""
    inputs = InputTables(spark, data_dir)
    report = UnansweredRequests(
        spark, Workspace(spark, settings).folder("streams/unanswered")
    )
    report.start(
        inputs.stream("requests"), inputs.stream("responses")
    ).awaitTermination()
    return report.read()


def stream_request_windows(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count requests per claimed principal in 1-hour sliding windows to detect bursts and sharing."""
    windows = RequestWindows(
        spark, Workspace(spark, settings).folder("streams/request_windows")
    )
    windows.start(InputTables(spark, data_dir).stream("requests")).awaitTermination()
    return windows.read()


def stream_caller_sessions(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Sessionize each caller's requests to detect changes in the claimed identity."""
    sessions = CallerSessions(
        spark, Workspace(spark, settings).folder("streams/caller_sessions")
    )
    sessions.start(InputTables(spark, data_dir).stream("requests")).awaitTermination()
    return sessions.read()
