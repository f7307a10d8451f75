"""Change data capture (CDC): derive change feeds, compact them and apply them to snapshots.

A feed contains full rows with ``change_type``, ``commit_version`` and ``committed_at``. The highest
version of each id takes precedence and ties go to the snapshot, so results are unaffected by
out-of-order, late or duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.functions.text import digest
from scoped_retrieval.functions.times import MICROS_PER_MINUTE
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import top_k_per_key, running_min, skew_join

# An id has at most one state per commit, so this bounds the row count of a window partition.
VERSIONS_PER_WINDOW = 4096

_TOMBSTONE_COLUMNS = (
    "id",
    "parent_id",
    "chunk_no",
    "commit_version",
    "change_type",
    "committed_at",
)


def is_delete() -> Column:
    """Return whether a feed row is a delete. Any other row is treated as an upsert."""
    return F.col("change_type").eqNullSafe("delete")


def is_newer_than(stored_version: Column) -> Column:
    """Return whether a feed row is newer than the stored version, or true if that is null."""
    return F.coalesce(F.col("commit_version") > stored_version, F.lit(True))


def join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on ``id``, with each side as an ``old`` or ``new`` struct, null if absent."""

    def pack_as_struct(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", F.struct(*rows.drop("id").columns).alias(name))

    return pack_as_struct(old, "old").join(pack_as_struct(new, "new"), "id", "full")


def change_type(old: Column, new: Column) -> Column:
    """Derive ``change_type`` from the structs returned by :func:`join_old_and_new`."""
    operation = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return operation.alias("change_type")


def diff_snapshots(
    old: DataFrame, new: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots with unique ids.

    Each row has the new values (the last known values for a delete) and the previous row as
    ``old``. Only differences in ``compare_columns`` count as updates.
    """
    before, after = F.col("old"), F.col("new")
    old_values, new_values = (
        F.struct(*(side[c].alias(c) for c in compare_columns))
        for side in (before, after)
    )
    return (
        join_old_and_new(old.select(new.columns), new)
        .filter(before.isNull() | after.isNull() | ~old_values.eqNullSafe(new_values))
        .withColumn("row", F.coalesce(after, before))
        .select("id", change_type(before, after), "row.*", "old")
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the highest ``commit_version``."""
    return top_k_per_key(rows, ["id"], [F.desc("commit_version")], 1).drop("rank")


def get_latest_index_entries(
    changes: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Return each id's latest change as an index entry, with null content if ``deleted``."""
    masked_columns = [
        F.when(~is_delete(), F.col(name)).alias(name) for name in content_columns
    ]
    return latest_versions(
        changes.select(
            "id", "commit_version", is_delete().alias("deleted"), *masked_columns
        )
    )


def get_pending_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that are newer than the matching snapshot row or have no match."""
    stored_versions = snapshot.select("id", F.col("commit_version").alias("_stored"))
    is_newer = is_newer_than(F.col("_stored"))
    return (
        skew_join(changes, stored_versions, "id", "left")
        .filter(is_newer)
        .drop("_stored")
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a snapshot, without shuffling its wide rows if few ids changed."""
    latest_changes = sizing.materialize(
        get_pending_changes(
            snapshot, latest_versions(changes.select(*snapshot.columns, "change_type"))
        )
    )
    changed_ids = sizing.materialize_with_size(latest_changes.select("id")).for_join()
    unchanged = snapshot.join(changed_ids, "id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).drop("change_type")
    )


def get_before_after_images(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each id's ``columns`` before (``old``) and after (``new``) applying the changes.

    Either struct is null where the id is absent. ``commit_version`` is the id's highest version
    across both inputs.
    """
    columns = ["commit_version", *columns]
    latest_changes = latest_versions(
        changes.select("id", *columns, is_delete().alias("deleted"))
    )
    old, change = F.col("old"), F.col("new")
    is_newer = F.coalesce(
        change["commit_version"] > old["commit_version"], old.isNull()
    )
    after_image = F.when(~change["deleted"], change.dropFields("deleted"))
    return join_old_and_new(snapshot.select("id", *columns), latest_changes).select(
        "id",
        F.greatest(old["commit_version"], change["commit_version"]).alias(
            "commit_version"
        ),
        old,
        F.when(is_newer, after_image).otherwise(old).alias("new"),
    )


def build_state_history(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per id and version, starting from the snapshot.

    Each row has ``commit_version``, ``committed_at`` (null for snapshot rows) and ``deleted``.
    """
    columns = ["id", "commit_version", *columns]
    feed_states = changes.select(*columns, "committed_at", is_delete().alias("deleted"))
    initial_states = snapshot.select(
        *columns,
        F.lit(None).cast("timestamp").alias("committed_at"),
        F.lit(False).alias("deleted"),
    )
    return initial_states.unionByName(
        get_pending_changes(
            snapshot, feed_states.dropDuplicates(["id", "commit_version"])
        )
    )


def build_validity_periods(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, valid from ``valid_from`` up to but excluding ``valid_to``.

    A null bound is open-ended. A row is superseded as soon as any higher version is committed.
    Versions that never took effect are omitted.
    """
    periods = running_min(
        build_state_history(snapshot, changes, columns).withColumnRenamed(
            "committed_at", "valid_from"
        ),
        keys=["id"],
        position=-F.col("commit_version"),
        span=VERSIONS_PER_WINDOW,
        value=F.col("valid_from"),
        name="valid_to",
        inclusive=False,
    )
    has_duration = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    return periods.filter(has_duration & ~F.col("deleted")).drop("deleted")


def join_state_as_of(
    events: DataFrame, history: DataFrame, timestamp_column: str
) -> DataFrame:
    """As-of join each event to its ``id``'s state in ``history`` (see :func:`build_state_history`).

    The added columns are null if no state existed at that time. Events and commits are unioned
    into one timeline instead of range joined, so a hot key costs O(events + commits) rather than
    O(events * commits).
    """
    min_timestamp = F.lit(-(2**62))
    commits = history.select(
        "id",
        F.coalesce(F.unix_micros("committed_at"), min_timestamp).alias("_at"),
        "commit_version",
    )
    events = events.withColumn("_at", F.unix_micros(timestamp_column))
    event_times = events.select("id", "_at").dropna().distinct()
    timeline = running_min(
        commits.unionByName(event_times, allowMissingColumns=True),
        keys=["id"],
        position=F.col("_at"),
        span=MICROS_PER_MINUTE,
        value=-F.col("commit_version"),
        name="_negated_version",
    )
    as_of_versions = timeline.filter(F.col("commit_version").isNull()).select(
        "id", "_at", (-F.col("_negated_version")).alias("commit_version")
    )
    versioned_events = skew_join(events, as_of_versions, ["id", "_at"], "left").drop(
        "_at"
    )
    return skew_join(versioned_events, history, ["id", "commit_version"], "left")


def plan_sync(
    snapshot: DataFrame, changes: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return one net action per changed id. Changes to ``metadata_columns`` need no re-embedding."""
    content = F.struct(
        digest("chunk").alias("text"), F.struct(*metadata_columns).alias("labels")
    )
    stored = snapshot.select(
        "id", F.col("commit_version").alias("stored"), content.alias("old")
    )
    feed = changes.select(
        "id", "commit_version", F.when(~is_delete(), content).alias("new")
    ).dropDuplicates(["id", "commit_version"])

    version = F.col("commit_version")
    old = F.col("old")
    new = F.col("new")
    pending_version = F.when(is_newer_than(F.col("stored")), version)
    action = (
        F.when((F.col("pending") == 0) | old.eqNullSafe(new), "none")
        .when(new.isNull(), "delete")
        .when(old.isNull(), "insert")
        .when(~old["text"].eqNullSafe(new["text"]), "embed")
        .otherwise("metadata")
    )
    return (
        skew_join(feed, stored, "id", "left")
        .groupBy("id")
        .agg(
            F.count(pending_version).alias("pending"),
            F.max(pending_version).alias("commit_version"),
            F.first(old).alias("old"),
            F.max_by(new, version).alias("new"),
        )
        .select("id", "pending", "commit_version", action.alias("net_action"))
    )


def summarize_index_lag(index: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize in one row how far an index lags its source table, given the pending ``changes``."""

    def with_comparison_columns(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"text": digest("chunk"), "readers": normalize_names("access_list")}
        )

    images = get_before_after_images(
        with_comparison_columns(index).withColumn(
            "dimension", F.array_size("embedding")
        ),
        with_comparison_columns(changes).withColumn(
            "dimension", F.lit(None).cast("int")
        ),
        ["text", "readers", "dimension"],
    )
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    return images.agg(
        F.count(old).alias("indexed_rows"),
        F.count(new).alias("source_rows"),
        F.count_if(old.isNull() & new.isNotNull()).alias("missing_rows"),
        F.count_if(old.isNotNull() & new.isNull()).alias("surplus_rows"),
        F.count_if(in_both & ~old["text"].eqNullSafe(new["text"])).alias("stale_text"),
        F.count_if(in_both & (old["readers"] != new["readers"])).alias("stale_access"),
        F.mode(old["dimension"], deterministic=True).alias("dimension"),
        F.max(old["commit_version"]).alias("indexed_version"),
        F.max("commit_version").alias("source_version"),
    )


def count_differences(
    index: DataFrame, table: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Reconcile an index with its table, returning one row of id counts and mismatch counts."""

    def select_comparison_columns(rows: DataFrame) -> DataFrame:
        filter_values = F.struct("access_list", *filter_columns).alias("guards")
        return rows.select(
            "id", "commit_version", digest("chunk").alias("text"), filter_values
        )

    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    return join_old_and_new(
        select_comparison_columns(index),
        latest_versions(select_comparison_columns(table)),
    ).agg(
        F.count(new).alias("table_rows"),
        F.count(old).alias("indexed_rows"),
        F.count_if(old.isNull()).alias("missing_rows"),
        F.count_if(new.isNull()).alias("surplus_rows"),
        F.count_if(in_both & ~old["text"].eqNullSafe(new["text"])).alias("stale_text"),
        F.count_if(in_both & ~old["guards"].eqNullSafe(new["guards"])).alias(
            "stale_filters"
        ),
    )


def get_unmerged_changes(
    target: DataFrame, target_feed: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the upstream changes not yet merged into the target table, aligned to its schema.

    The target has its own commit versions and stores the upstream version as ``source_version``.
    Its change feed retains that version for deleted ids, so replaying a change cannot overwrite
    newer data or restore a deleted row.
    """
    merged_versions = (
        target.select("id", "source_version", F.lit(True).alias("_live"))
        .union(
            target_feed.filter(is_delete()).select("id", "source_version", F.lit(False))
        )
        .groupBy("id")
        .agg(F.max("source_version").alias("_merged"), F.max("_live").alias("_live"))
    )
    operation = (
        F.when(is_delete(), "delete").when(F.col("_live"), "update").otherwise("insert")
    )
    pending = (
        latest_versions(changes)
        .join(merged_versions, "id", "left")
        .filter(is_newer_than(F.col("_merged")))
    )
    pending = pending.withColumns(
        {"source_version": F.col("commit_version"), "change_type": operation}
    )
    return align_to_schema(target.withColumn("change_type", F.lit("")), pending)


def align_to_schema(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Project ``rows`` onto the table's columns, filling missing columns with null."""
    return (
        table.limit(0).unionByName(rows, allowMissingColumns=True).select(table.columns)
    )


def build_full_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a snapshot and its feed, keeping one row per id and version.

    Snapshot rows have a null ``committed_at``.
    """
    combined = changes.unionByName(snapshot, allowMissingColumns=True)
    order = [F.col("committed_at").asc_nulls_first()]
    return top_k_per_key(combined, ["id", "commit_version"], order, 1).drop("rank")


def purge_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Purge versions superseded or deleted by ``cutoff`` from a :func:`build_full_history` result.

    Each id's latest version as of the cutoff is retained. If it is a delete, it becomes a
    tombstone with null content.
    """
    committed_by_cutoff = F.coalesce(F.col("committed_at") <= cutoff, F.lit(True))
    base_versions = (
        history.filter(committed_by_cutoff)
        .groupBy("id")
        .agg(F.max("commit_version").alias("_base"))
    )
    retained = skew_join(history, base_versions, "id", "left").filter(
        is_newer_than(F.col("_base") - 1)
    )
    is_tombstone = is_delete() & F.col("commit_version").eqNullSafe(F.col("_base"))
    content_columns = history.drop(*_TOMBSTONE_COLUMNS).columns
    purged = retained.withColumns(
        {name: F.when(~is_tombstone, F.col(name)) for name in content_columns}
    )
    return purged.select(history.columns)
