"""Jobs that audit and update access control lists (ACLs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.operators import access_review, grants, groups, readership
from scoped_retrieval.settings import Settings, get_filter_columns
from scoped_retrieval.sources.chunk_table import ChunkTable
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

# Maps each audience to its principals.
AUDIENCES = {
    "user_a": ["user_a"],
    "user_b": ["user_b"],
    "user_c": ["user_c"],
    "user_a_staff": ["user_a", "all_staff"],
}


def acl_filter(
    spark: SparkSession,
    data_dir: str,
    audiences: Mapping[str, Sequence[str]] = AUDIENCES,
) -> DataFrame:
    """Return the passages that each audience is permitted to read."""
    views = access_review.build_audience_views(
        InputTables(spark, data_dir).read("passages"), audiences
    )
    return views.select("audience", "id", "parent_id", "chunk")


def metadata_filter(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count the passages that pass each request's filters, to diagnose short or empty results."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    return readership.count_permitted(requests, passages, get_filter_columns(settings))


def acl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks and articles that list each principal, and flag those with full access."""
    return access_review.compute_coverage(InputTables(spark, data_dir).read("passages"))


def acl_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct reader sets, so that access can be audited per policy instead of per row."""
    return access_review.classes(InputTables(spark, data_dir).read("passages"))


def acl_apply_grants(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge owners' grants and revocations into the chunk table's ACLs and flag changed rows.

    The table is created from the passages if it does not exist.
    """
    inputs = InputTables(spark, data_dir)
    table = open_or_create_passage_table(inputs, Workspace(spark, settings))
    is_changed = F.col("commit_version") > table.version()
    merge_grants(table, inputs)
    return table.read().select(
        "id",
        "parent_id",
        normalize_names("access_list").alias("access_list"),
        is_changed.alias("changed"),
    )


def acl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each principal's access intervals for each chunk from the change feed."""
    inputs = InputTables(spark, data_dir)
    return access_review.compute_access_periods(
        inputs.read("passages"), inputs.read("passage_changes")
    )


def acl_stale_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks that the stale index wrongly exposes to, or hides from, each principal."""
    inputs = InputTables(spark, data_dir)
    return access_review.compute_stale_exposure(
        inputs.read("passages"), inputs.read("passage_changes")
    )


def acl_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned passages that no user in the directory can retrieve."""
    inputs = InputTables(spark, data_dir)
    orphans = access_review.find_orphaned_passages(
        inputs.read("passages"), inputs.read("memberships")
    )
    return orphans.select("id", "parent_id", "site", "dead_names", "reason")


def acl_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restricted passages whose text is exposed to other principals through a duplicate."""
    return access_review.find_duplicate_acl_conflicts(
        InputTables(spark, data_dir).read("passages")
    )


def access_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus into the smallest indexes such that no principal needs more than one."""
    return access_review.assign_access_domains(
        InputTables(spark, data_dir).read("passages")
    )


def group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group that each user or group belongs to, directly or transitively."""
    return groups.compute_transitive_closure(
        InputTables(spark, data_dir).read("memberships")
    )


def effective_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks and articles that each user can read after resolving nested groups."""
    inputs = InputTables(spark, data_dir)
    return readership.effective_coverage(
        inputs.read("memberships"), inputs.read("passages")
    )


def open_or_create_passage_table(
    inputs: InputTables, workspace: Workspace
) -> ChunkTable:
    """Return the chunk table, creating it from the passages if it does not exist."""
    table = workspace.chunk_table()
    if not table.exists():
        metadata_columns = {
            "source_version": F.col("commit_version"),
            "article_digest": F.lit(None).cast("binary"),
        }
        passages = inputs.read("passages").withColumn(
            "access_list", normalize_names("access_list")
        )
        table.create(passages.withColumns(metadata_columns))
    return table


def merge_grants(table: ChunkTable, inputs: InputTables) -> None:
    """Apply the owners' latest grants and revocations to the affected access lists."""
    table.recover()
    decisions = grants.get_latest_decisions(inputs.read("grant_events"))
    table.merge(grants.compute_access_updates(table.read(), decisions))
