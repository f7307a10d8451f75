"""Diff corpus exports and compute incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.functions.text import digest, row_digest
from scoped_retrieval.operators.changes import (
    change_type,
    diff_snapshots,
    latest_versions,
    join_old_and_new,
)
from scoped_retrieval.operators.chunking import Chunker
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join


def with_access_list(df: DataFrame, readers: Sequence[str] | Column) -> DataFrame:
    """Add an ``access_list`` column from a fixed list of principals or a column expression."""
    if isinstance(readers, str):
        raise TypeError("Readers must be a list of names, not one string.")
    principals = readers if isinstance(readers, Column) else F.lit(list(readers))
    return df.withColumn("access_list", principals.cast("array<string>"))


def with_site_access_list(articles: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``access_list`` to each article, with a ``reason`` if it is null or empty."""
    site_acls = sites.select(
        "site", normalize_names("access_list").alias("access_list")
    )
    reason = (
        F.when(F.col("site").isNull(), "no_site")
        .when(F.col("access_list").isNull(), "unknown_site")
        .when(F.size("access_list") == 0, "no_readers")
    )
    joined = skew_join(articles, site_acls, "site", "left")
    return joined.select(*articles.columns, "access_list", reason.alias("reason"))


def build_trial_batches(
    articles: DataFrame, batch_size: int = 10, num_batches: int = 2
) -> DataFrame:
    """Split the articles with the smallest ids into deduplicated batches numbered from 1."""
    first_ids = (
        articles.select("id").distinct().orderBy("id").limit(batch_size * num_batches)
    )
    row_number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("id"))
    batched_ids = first_ids.withColumn(
        "batch", F.ceil(row_number / batch_size).cast("int")
    )
    return articles.join(F.broadcast(batched_ids), "id").dropDuplicates(["id"])


def find_new_rows(
    export: DataFrame, loaded: DataFrame, key: str | None = None
) -> DataFrame:
    """Return the rows of ``export`` that are not in ``loaded``.

    Without ``key``, this is a multiset difference over all columns, so an edited row counts as new.
    With ``key``, it is an anti join on that column, which avoids reading the text in ``loaded``.
    """
    if key is None:
        # exceptAll leaves all duplicates of a row in one partition, so rebalance to avoid skew.
        return export.exceptAll(loaded.select(export.columns)).hint("rebalance")
    return skew_join(export, loaded.select(key).distinct(), key, "left_anti").select(
        export.columns
    )


def find_unloaded_articles(export: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ``export`` rows that have no chunks, reading only ``parent_id`` from ``chunks``."""
    export_ids = sizing.materialize_with_size(export.select("id")).for_join()
    parent_ids = chunks.select(F.col("parent_id").alias("id"))
    loaded_ids = sizing.materialize_with_size(
        skew_join(parent_ids, export_ids, "id", "left_semi").distinct()
    )
    return export.join(loaded_ids.for_join(), "id", "left_anti")


def find_unchunked_rows(export: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the multiset difference between ``export`` and the source rows of ``chunks``.

    Rows are compared by ``article_digest``, which is added to the output, so chunk text is not read.
    """
    export = with_article_digest(export)
    increments = export.select("article_digest", F.lit(1).alias("copies"))
    decrements = chunks.filter(F.col("chunk_no") == 0).select(
        "article_digest", F.lit(-1)
    )
    net_counts = (
        increments.union(decrements)
        .groupBy("article_digest")
        .agg(F.sum("copies").alias("_copies"))
    )
    pending_counts = sizing.materialize_with_size(
        net_counts.filter(F.col("_copies") > 0)
    ).for_join()
    deduplicated = skew_join(export, pending_counts, "article_digest").dropDuplicates(
        ["article_digest"]
    )
    replicated = deduplicated.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return replicated.select(export.columns).hint("rebalance")


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each article's change ``state`` between two exports, with both revision ids."""
    metadata_columns = [name for name in new.columns if name not in ("id", "text")]

    def summarize(export: DataFrame) -> DataFrame:
        return export.select(
            "id", digest("text").alias("text"), *metadata_columns
        ).dropDuplicates(["id"])

    before, after = F.col("old"), F.col("new")
    state = (
        F.when(before.isNull(), "new")
        .when(after.isNull(), "removed")
        .when(~before["text"].eqNullSafe(after["text"]), "text_changed")
        .when(before != after, "metadata_changed")
        .otherwise("unchanged")
    )
    return join_old_and_new(summarize(old), summarize(new)).select(
        "id",
        state.alias("state"),
        before["revision_id"].alias("old_revision_id"),
        after["revision_id"].alias("new_revision_id"),
    )


def compute_chunk_changes(
    old: DataFrame, new: DataFrame, chunker: Chunker, compare_columns: Sequence[str]
) -> DataFrame:
    """Compute the change feed between the chunk tables of two exports, as full chunk rows.

    A chunk counts as updated if any of ``compare_columns`` differs. Changed articles are detected
    by digest, and only those are shuffled and chunked.
    """
    old = with_article_digest(old)
    new = with_article_digest(new)
    changed_ids = find_changed_article_ids(old, new)
    return diff_snapshots(
        chunker(_select_articles_by_id(old, changed_ids)),
        chunker(_select_articles_by_id(new, changed_ids)),
        compare_columns,
    )


def find_changed_article_ids(old: DataFrame, new: DataFrame) -> sizing.SizedDataFrame:
    """Return the ids with an ``article_digest`` that appears in only one of the two inputs."""
    old, new = (df.select("id", "article_digest").distinct() for df in (old, new))
    digest_counts = old.union(new).groupBy(old.columns).count()
    return sizing.materialize_with_size(
        digest_counts.filter(F.col("count") == 1).select("id").distinct()
    )


def with_article_digest(export: DataFrame) -> DataFrame:
    """Add ``article_digest``, a content hash that later merges use to skip unchanged articles."""
    content_columns = [name for name in export.columns if name != "access_list"]
    return export.withColumn("article_digest", row_digest(*content_columns))


def compute_merge_changes(
    stored_chunks: DataFrame, export: DataFrame, chunker: Chunker
) -> DataFrame:
    """Compute the change feed that brings the stored chunks in sync with ``export``.

    Only new and edited articles are chunked. Edits never change access: an existing chunk keeps its
    stored access list, and a new trailing chunk inherits that of the article's last stored chunk.
    The export's own ``access_list`` applies only to articles with no stored chunks.
    """
    export = with_article_digest(export)
    changed_ids = find_changed_article_ids(
        stored_chunks.withColumn("id", F.col("parent_id")), export
    )
    changed_parent_ids = changed_ids.for_join().withColumnRenamed("id", "parent_id")
    stale_chunks = latest_versions(
        skew_join(stored_chunks, changed_parent_ids, "parent_id", "left_semi")
    )

    # Wrap access lists in structs so that coalesce inherits a stored null instead of skipping it.
    last_chunk_acls = stale_chunks.groupBy(F.col("parent_id").alias("id")).agg(
        F.max_by(F.struct("access_list"), "chunk_no").alias("last")
    )
    inherited_acl = F.coalesce("last", F.struct("access_list"))["access_list"]
    articles = skew_join(
        _select_articles_by_id(export, changed_ids), last_chunk_acls, "id", "left"
    )
    new_chunks = chunker(articles.withColumn("access_list", inherited_acl).drop("last"))

    old, new = F.col("old"), F.col("new")
    row = F.coalesce(new, old).withField(
        "access_list", F.coalesce(old, new)["access_list"]
    )
    return (
        join_old_and_new(stale_chunks.select(new_chunks.columns), new_chunks)
        .select("id", change_type(old, new), row.alias("row"))
        .select("id", "change_type", "row.*")
    )


def _select_articles_by_id(export: DataFrame, ids: sizing.SizedDataFrame) -> DataFrame:
    return skew_join(export, ids.for_join(), "id", "left_semi").dropDuplicates(["id"])
