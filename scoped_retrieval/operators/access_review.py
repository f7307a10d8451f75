"""Access control list (ACL) reports for a chunk table.

These are reports only. They do not authenticate users or protect the underlying files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scoped_retrieval.functions.access import has_read_access, normalize_names, no_names
from scoped_retrieval.functions.text import digest, row_digest
from scoped_retrieval.operators import changes as feeds
from scoped_retrieval.operators import groups
from scoped_retrieval.operators.components import connected_components
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import rank_rows, running_min, skew_join


def filter_visible_passages(
    passages: DataFrame, principals: Sequence[str], **filters: Sequence[object]
) -> DataFrame:
    """Return passages readable by any of the principals that match filters like ``lang=["en"]``.

    An array column matches if it contains any allowed value. Filters on other columns are pushed
    down to the scan.
    """
    for column, allowed in [("access_list", principals), *filters.items()]:
        if isinstance(allowed, str):
            raise TypeError(f"{column} needs a list of values, not one string.")
        if isinstance(passages.schema[column].dataType, ArrayType):
            passages = passages.filter(F.arrays_overlap(column, F.lit(list(allowed))))
        else:
            passages = passages.filter(F.col(column).isin(list(allowed)))
    return passages


def build_audience_views(
    passages: DataFrame, audiences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per passage and ``audience`` with read access to it, in a single scan."""
    audience_matches = [
        F.when(has_read_access("access_list", F.lit(list(principals))), audience)
        for audience, principals in audiences.items()
    ]
    views = passages.select(
        F.explode(F.array(*audience_matches)).alias("audience"), "*"
    )
    return views.filter(F.col("audience").isNotNull())


def explode_by_principal(passages: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with one row per distinct ``principal`` in each passage's ACL."""
    return passages.select(
        *columns, F.explode(normalize_names("access_list")).alias("principal")
    )


def compute_coverage(passages: DataFrame) -> DataFrame:
    """Compute each principal's chunk count, article count and share of all chunks from the ACLs."""
    total_chunks = passages.agg(F.count("*")).scalar()
    return (
        explode_by_principal(passages, "parent_id")
        .groupBy("principal")
        .agg(
            F.count("*").alias("chunks"),
            F.count_distinct("parent_id").alias("articles"),
        )
        .withColumn("share", F.col("chunks") / total_chunks)
        .withColumn("reads_all", F.col("share") == 1)
    )


def classes(passages: DataFrame) -> DataFrame:
    """Count the chunks, articles and sites for each distinct set of ``readers``."""
    return passages.groupBy(normalize_names("access_list").alias("readers")).agg(
        F.count("*").alias("chunks"),
        F.count_distinct("parent_id").alias("articles"),
        F.count_distinct("site").alias("sites"),
    )


def find_orphaned_passages(passages: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the passages that no user can read, with their ``dead_names`` and a ``reason``."""
    active = groups.get_active_principals(memberships)
    readable = skew_join(
        explode_by_principal(passages, "id"), active, "principal", "left_semi"
    )
    reason = F.when(F.size("dead_names") == 0, "no_names").otherwise("no_users")
    return (
        passages.join(readable.select("id"), "id", "left_anti")
        .withColumn("dead_names", normalize_names("access_list"))
        .withColumn("reason", reason)
    )


def find_duplicate_acl_conflicts(passages: DataFrame) -> DataFrame:
    """Return the passages whose text is exposed to additional principals by an exact duplicate.

    To avoid comparing duplicates pairwise, each text's readers are ranked by name. An ACL's extra
    reader count is then a difference of counts, and its first extra reader is its lowest missing
    rank.
    """
    hashed = sizing.materialize(
        passages.filter(F.octet_length("chunk") > 0)
        .withColumns(
            {"text": digest("chunk"), "readers": normalize_names("access_list")}
        )
        .select(
            "id", "parent_id", "text", "readers", row_digest("readers").alias("list")
        )
    )
    conflicts = (
        hashed.groupBy("text")
        .agg(
            F.count("*").alias("copies"),
            (F.min("list") != F.max("list")).alias("differ"),
        )
        .filter("differ")
    )
    duplicates = sizing.materialize(skew_join(hashed, conflicts, "text"))
    acl_entries = duplicates.dropDuplicates(["text", "list"]).select(
        "text", "list", F.explode("readers").alias("name")
    )
    ranked = rank_rows(
        acl_entries.select("text", "name").distinct(), ["text"], ["name"]
    )

    acl_ranks = F.sort_array(F.collect_list("rank"))
    prefix_lengths = (
        skew_join(acl_entries, ranked, ["text", "name"])
        .groupBy("text", "list")
        .agg(
            F.size(F.filter(acl_ranks, lambda rank, i: rank == i + 1)).alias("unbroken")
        )
    )
    with_gap = skew_join(
        duplicates, prefix_lengths, ["text", "list"], "left"
    ).withColumn("rank", F.coalesce("unbroken", F.lit(0)) + 1)
    reader_counts = ranked.groupBy("text").agg(F.count("*").alias("all_readers"))
    return skew_join(
        skew_join(with_gap, ranked, ["text", "rank"]), reader_counts, "text"
    ).select(
        "id",
        "parent_id",
        "copies",
        (F.col("all_readers") - F.size("readers")).alias("extra_readers"),
        F.col("name").alias("first_extra"),
    )


def assign_access_domains(passages: DataFrame) -> DataFrame:
    """Assign each passage an access domain: a connected component of principals that share ACLs.

    A domain is named after its lexicographically smallest principal. Each ACL adds edges from its
    first principal to the others, which gives the same components as connecting every pair.
    """
    acls = passages.select(normalize_names("access_list").alias("names")).distinct()
    edges = acls.select(F.get("names", 0).alias("a"), F.explode("names").alias("b"))
    components = connected_components(
        edges.select(F.col("b").alias("node")).distinct(), edges
    )
    domains = components.groupBy("component").agg(
        F.min("node").alias("domain_name"), F.count("*").alias("principals")
    )
    passage_nodes = passages.select("id", F.array_min("access_list").alias("node"))
    return (
        skew_join(
            passage_nodes, skew_join(components, domains, "component"), "node", "left"
        )
        .select("id", "domain_name", "principals")
        .fillna(0, ["principals"])
    )


def compute_access_periods(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per continuous period in which a principal had read access to a chunk."""
    commit = F.struct("commit_version", "committed_at")
    readers = F.when(F.col("deleted"), no_names()).otherwise(
        normalize_names("access_list")
    )
    history = feeds.build_state_history(snapshot, changes, ["access_list"]).select(
        "id", "commit_version", commit.alias("commit"), readers.alias("readers")
    )

    def with_following_min(
        df: DataFrame, keys: list[str], value: Column, name: str, inclusive: bool
    ):
        newest_first = -F.col("commit_version")
        return running_min(
            df, keys, newest_first, feeds.VERSIONS_PER_WINDOW, value, name, inclusive
        )

    with_next = with_following_min(
        history, ["id"], F.struct("commit", "readers"), "next", inclusive=False
    )
    next_readers = F.coalesce("next.readers", "readers")
    grants = _explode_by_outcome(
        sizing.materialize(with_next),
        kept=F.array_intersect("readers", next_readers),
        lost=F.array_except("readers", next_readers),
    ).select(
        "id",
        "principal",
        "commit_version",
        "commit",
        F.when(F.col("fate") == "lost", F.col("next.commit")).alias("loss"),
    )
    return (
        with_following_min(
            grants, ["id", "principal"], F.col("loss"), "end", inclusive=True
        )
        .groupBy("id", "principal", "end")
        .agg(F.min("commit").alias("start"))
        .select(
            "id",
            "principal",
            F.col("start.commit_version").alias("from_version"),
            F.col("end.commit_version").alias("to_version"),
            F.col("start.committed_at").alias("granted_at"),
            F.col("end.committed_at").alias("revoked_at"),
        )
    )


def compute_stale_exposure(index: DataFrame, changes: DataFrame) -> DataFrame:
    """Count, per principal, the chunks that a stale index still exposes or does not yet serve."""
    acl_images = feeds.get_before_after_images(index, changes, ["access_list"]).select(
        normalize_names("old.access_list").alias("before"),
        normalize_names("new.access_list").alias("after"),
        F.col("new").isNull().alias("removed"),
    )
    outcomes = _explode_by_outcome(
        acl_images,
        kept=F.array_intersect("before", "after"),
        lost=F.array_except("before", "after"),
        gained=F.array_except("after", "before"),
    )
    is_revoked = F.col("fate") == "lost"
    is_granted = F.col("fate") == "gained"
    return outcomes.groupBy("principal").agg(
        F.count_if(~is_granted).alias("indexed"),
        F.count_if(~is_revoked).alias("entitled"),
        F.count_if(is_revoked).alias("exposed"),
        F.count_if(is_revoked & F.col("removed")).alias("exposed_deleted"),
        F.count_if(is_granted).alias("awaiting"),
    )


def _explode_by_outcome(df: DataFrame, **principals_by_outcome: Column) -> DataFrame:
    """Explode each array into one row per ``principal``, with the array's keyword as ``fate``."""
    tagged = [
        F.struct(F.lit(outcome).alias("fate"), principals.alias("_names"))
        for outcome, principals in principals_by_outcome.items()
    ]
    return df.select("*", F.inline(F.array(*tagged))).withColumn(
        "principal", F.explode("_names")
    )
