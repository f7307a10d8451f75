"""Streaming jobs that track read permissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.operators.access_review import explode_by_principal
from scoped_retrieval.operators.changes import get_latest_index_entries, is_newer_than
from scoped_retrieval.operators.grants import get_latest_decisions
from scoped_retrieval.plans import sizing
from scoped_retrieval.sources.keyed_table import KeyedTable
from scoped_retrieval.streaming import runner

_DECISIONS_SCHEMA = """
    parent_id BIGINT, principal STRING, granted BOOLEAN, event_id BIGINT, happened_at TIMESTAMP"""


class GrantState:
    """Maintains the latest access decision per article and principal, even with late events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.decisions = KeyedTable(
            spark, f"{folder}/decisions", ["parent_id", "principal"]
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of grant and revocation events."""

        def upsert_decisions(updates_df: DataFrame, _: int) -> None:
            self.decisions.upsert(updates_df)

        return runner.start(
            get_latest_decisions(events), self.folder, upsert_decisions, every, "update"
        )

    def read(self) -> DataFrame:
        """Return the current access decisions."""
        return self.decisions.read(_DECISIONS_SCHEMA)


class CoverageCounts:
    """Counts readable chunks and articles per principal, incrementally from the change feed.

    State is kept in three tables: each chunk's version and access list, chunk counts per principal
    and article, and totals per principal. Each table's delta depends on the previous state of the
    table before it, so they are written in reverse order, and a replayed batch skips the tables it
    has already updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.chunks = KeyedTable(spark, f"{folder}/chunks", ["id"])
        self.articles = KeyedTable(
            spark, f"{folder}/articles", ["principal", "parent_id"]
        )
        self.totals = KeyedTable(spark, f"{folder}/totals", ["principal"])

    def start(
        self, snapshot: DataFrame, changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming a change feed. ``snapshot`` seeds the counts on the first run only."""
        if not self.chunks.exists():
            self._count(snapshot)
        projected_df = changes.select(
            "id", "parent_id", "access_list", "commit_version", "change_type"
        )
        return runner.start(projected_df, self.folder, self._adjust, every)

    def read(self) -> DataFrame:
        """Return the current counts for principals with at least one readable chunk."""
        return self.totals.read().filter(F.col("chunks") > 0)

    def _count(self, snapshot: DataFrame) -> None:
        by_principal_article = explode_by_principal(snapshot, "parent_id").groupBy(
            "principal", "parent_id"
        )
        self.articles.replace(
            by_principal_article.agg(F.count("*").alias("chunks")), batch_id=-1
        )
        by_principal = self.articles.read().groupBy("principal")
        self.totals.replace(
            by_principal.agg(
                F.sum("chunks").alias("chunks"), F.count("*").alias("articles")
            ),
            batch_id=-1,
        )
        access_lists_df = snapshot.select(
            "id", "commit_version", "parent_id", "access_list"
        )
        self.chunks.replace(access_lists_df, batch_id=-1)

    def _adjust(self, changes: DataFrame, batch_id: int) -> None:
        latest_df = self.chunks.with_stored(
            get_latest_index_entries(changes, ["parent_id", "access_list"])
        )
        updates_df = sizing.materialize(
            latest_df.filter(is_newer_than(F.col("stored.commit_version")))
        )

        def explode_deltas(prefix: str, delta: int) -> DataFrame:
            return updates_df.select(
                F.explode(normalize_names(f"{prefix}access_list")).alias("principal"),
                f"{prefix}parent_id",
                F.lit(delta).alias("step"),
            )

        grouped_deltas = (
            explode_deltas("", 1)
            .union(explode_deltas("stored.", -1))
            .groupBy("principal", "parent_id")
        )
        net_deltas_df = grouped_deltas.agg(F.sum("step").alias("step")).filter(
            F.col("step") != 0
        )
        articles_df = self.articles.with_stored(net_deltas_df).withColumn(
            "chunks", _add_to_stored_count("chunks")
        )

        article_count_delta = (F.col("chunks") > 0).cast("int") - (
            F.col("chunks") > F.col("step")
        ).cast("int")
        principal_deltas_df = articles_df.groupBy("principal").agg(
            F.sum("step").alias("step"), F.sum(article_count_delta).alias("opened")
        )
        totals_df = self.totals.with_stored(principal_deltas_df).select(
            "principal",
            _add_to_stored_count("chunks").alias("chunks"),
            _add_to_stored_count("articles", "opened").alias("articles"),
        )
        for table, df in [
            (self.totals, totals_df),
            (self.articles, articles_df.drop("step", "stored")),
            (self.chunks, updates_df.drop("deleted", "stored")),
        ]:
            if table.properties()["batch_id"] < batch_id:
                table.upsert(df, batch_id=batch_id)


def _add_to_stored_count(count_col: str, delta_col: str = "step") -> Column:
    return F.coalesce(f"stored.{count_col}", F.lit(0)) + F.col(delta_col)
