"""Serves retrieval requests from a stream, as an alternative to an online endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.indexes.vector_index import VectorIndex
from scoped_retrieval.operators.requests import parse_requests
from scoped_retrieval.operators.retrieval import retrieve
from scoped_retrieval.operators.search import SearchConfig
from scoped_retrieval.sources.batch_folder import BatchFolder
from scoped_retrieval.streaming import runner

_ANSWERS_SCHEMA = """
    request_id BIGINT, received_at TIMESTAMP, index_syncs INT, hit_ids ARRAY<STRING>,
    chunks ARRAY<STRING>, error STRING"""


class AnswerService:
    """Writes one answer or one error per request ID.

    The index is reopened for every micro-batch, so a revocation takes effect as soon as its sync
    completes and a partial sync is never visible. ``index_syncs`` records how many syncs had been
    applied when the answer was produced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: VectorIndex,
        search: SearchConfig = SearchConfig(),
    ):
        self.folder = folder
        self.index, self.search = index, search
        self.answers = BatchFolder(spark, f"{folder}/answers", _ANSWERS_SCHEMA)

    def start(
        self,
        requests: DataFrame,
        every: str | None = None,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Serve a stream of requests with a raw JSON ``body`` or parsed messages and filters."""
        requests_df = requests.drop("embedding")
        deduped_df = runner.once_each(
            requests_df, "request_id", "received_at", max_lateness
        )
        parsed_df = (
            parse_requests(deduped_df).drop("body")
            if "body" in requests.columns
            else deduped_df
        )
        return runner.start(parsed_df, self.folder, self._answer, every)

    def read(self) -> DataFrame:
        """Return all answers written so far."""
        return self.answers.read()

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        if self.answers.has(batch_id):
            return
        index_snapshot = self.index.open()
        answers_df = retrieve(
            requests, index_snapshot, self.index.embedder, self.search
        ).select(
            "request_id",
            "received_at",
            F.lit(index_snapshot.syncs).alias("index_syncs"),
            "hit_ids",
            "chunks",
            "error",
        )
        self.answers.add(answers_df, batch_id)
