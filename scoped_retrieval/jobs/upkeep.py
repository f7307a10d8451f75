"""Maintenance jobs: incremental updates, index monitoring, history purging and compaction."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder
from scoped_retrieval.jobs import access, ingest
from scoped_retrieval.jobs.indexing import RESTORE_POINT
from scoped_retrieval.jobs.search import build_search
from scoped_retrieval.operators import changes, exports, requests, retrieval
from scoped_retrieval.plans import sizing
from scoped_retrieval.settings import Settings
from scoped_retrieval.sources.history import HistoryStore
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

logger = logging.getLogger(__name__)

# Exports to append, in order, mapped to the access list for their new rows.
APPENDS = {"articles": ("user_b", "user_c"), "articles_next": ("all_staff", "user_c")}


def ingest_append_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    appends: Mapping[str, Sequence[str]] = APPENDS,
) -> DataFrame:
    """Append exports to the chunk table, each with its own access list, preserving all grants.

    An export can be any table in ``data_dir``. Previously appended rows are skipped, so the job is
    idempotent. A missing chunk table is first created from the passages and the owners' grants.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = access.open_or_create_passage_table(inputs, workspace)
    if (
        "source_version" in table.read().columns
        and table.version() == table.first_version()
    ):
        access.merge_grants(table, inputs)
    for export_name, principals in appends.items():
        table.recover()
        batch = exports.find_unchunked_rows(inputs.read(export_name), table.read())
        chunks = exports.with_access_list(
            ingest.token_chunker(workspace)(batch), principals
        )
        table.append(changes.align_to_schema(table.read(), chunks))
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
    return table.read().select(*columns)


def updates_to_answers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Merge edits, then grants, into the table, sync the index after each, and answer all requests.

    Every step applies only pending changes, so rerunning the job completes an interrupted run.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = access.open_or_create_passage_table(inputs, workspace)
    index = workspace.index(embedder)
    table.recover()
    if not index.exists():
        index.follow(table)

    change_feed = inputs.read("passage_changes")
    table.merge(
        changes.get_unmerged_changes(table.read(), table.changes(), change_feed)
    )
    index.follow(table)
    access.merge_grants(table, inputs)
    index.follow(table)

    requests_df = requests.select_search_fields(inputs.distinct("requests"))
    answers = retrieval.retrieve(
        requests_df, index.open(), index.embedder, build_search(settings)
    )
    return answers.select("request_id", "hit_ids", "chunks", "error")


def index_lag(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Report how far the deployed index lags behind the chunk table, without modifying either.

    Without ``settings`` there is no deployment, so the job first indexes one export and appends
    the next to the table.
    """
    workspace = Workspace(spark, settings)
    if settings is None:
        inputs = InputTables(spark, data_dir)
        table = ingest.load_first_export(inputs, workspace)
        workspace.index(embedder).follow(table)
        table.append(ingest.incremental_batch(inputs, workspace))
    return _get_index_lag(workspace, embedder)


def index_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Reload and reindex, merge the later export and sync, reporting the lag after each step."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = ingest.load_distinct_articles(inputs, workspace)
    index = workspace.index(embedder)

    def report_lag(stage: str) -> DataFrame:
        lag = _get_index_lag(workspace, embedder)
        return sizing.materialize(lag.select(F.lit(stage).alias("stage"), "*"))

    index.follow(table, rebuild=True)
    lag_after_build = report_lag("built")
    ingest.merge_later_export(table, inputs, workspace)
    lag_after_merge = report_lag("merged")
    index.follow(table)
    return lag_after_build.union(lag_after_merge).union(report_lag("synced"))


def history_purge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    cut_off: datetime = RESTORE_POINT,
) -> DataFrame:
    """Purge texts that were replaced or deleted as of ``cut_off`` from the table's stored history.

    A missing history is first built from the passages and their change feed. Superseded files from
    this run are deleted immediately. Those from earlier runs are no longer read, and are logged and
    listed under ``reports/folders_to_erase`` for the storage administrator to delete.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    history = HistoryStore(
        spark, workspace.folder(f"{workspace.settings.source_table}_history")
    )
    if not history.exists():
        snapshot = inputs.read("passages")
        change_feed = inputs.read("passage_changes")
        history.store(changes.build_full_history(snapshot, change_feed))
    history.store(changes.purge_history(history.read(), cut_off))
    if stale_folders := history.erase_superseded():
        logger.warning(
            "Purged texts remain in folders of earlier runs: %s", stale_folders
        )
        folders_df = spark.createDataFrame(
            [(folder,) for folder in stale_folders], "folder STRING"
        )
        workspace.save(folders_df, "reports/folders_to_erase")
    deleted = changes.is_delete().alias("deleted")
    return history.read().select(
        "id", "commit_version", deleted, "title", "chunk", "access_list"
    )


def chunk_table_compact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    part_rows: int = 200_000,
) -> DataFrame:
    """Compact the small partitions that appends and streaming writes leave in the chunk table.

    Reports partition and row counts before and after. Without ``settings`` there is no deployment,
    so the job first loads one export and appends the next.
    """
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    if settings is None:
        inputs = InputTables(spark, data_dir)
        ingest.load_first_export(inputs, workspace).append(
            ingest.incremental_batch(inputs, workspace)
        )

    def report_partition_stats(stage: str) -> DataFrame:
        stats = table.partition_sizes().select(
            F.lit(stage).alias("stage"),
            F.count("*").alias("partitions"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        )
        return sizing.materialize(stats)

    table.recover()
    stats_before = report_partition_stats("before")
    table.compact(part_rows)
    return stats_before.union(report_partition_stats("after"))


def _get_index_lag(workspace: Workspace, embedder: Embedder | None) -> DataFrame:
    table = workspace.chunk_table()
    index = workspace.index(embedder)
    filter_columns = workspace.settings.filter_columns
    counts = changes.count_differences(
        index.read(packed=True), table.read(), filter_columns
    )
    return counts.withColumns(
        {
            "dimension": F.lit(index.embedder.dimension),
            "table_version": F.lit(table.version()).cast("long"),
            "indexed_version": F.lit(index.followed_version(table)).cast("long"),
        }
    )
