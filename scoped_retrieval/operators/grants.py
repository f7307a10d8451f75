"""Apply owners' grant and revoke events to access lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.operators.access_review import explode_by_principal
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join


def get_latest_decisions(events: DataFrame) -> DataFrame:
    """Return the latest event per article and principal, breaking ties by highest event id.

    This is a plain aggregation, so it works on both batch and streaming DataFrames.
    """
    decision = F.struct(
        "happened_at", "event_id", (F.col("op") == "grant").alias("granted")
    )
    return (
        events.filter(
            F.col("principal").isNotNull() & F.col("op").isin("grant", "revoke")
        )
        .groupBy("parent_id", "principal")
        .agg(F.max(decision).alias("last"))
        .select(
            "parent_id",
            "principal",
            "last.granted",
            "last.event_id",
            "last.happened_at",
        )
    )


def compute_access_updates(chunks: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return an update with the new ``access_list`` for each chunk whose readers change.

    Changes are detected from keys and access lists only. Text and embeddings are passed through.
    """
    decisions = sizing.materialize(decisions)
    keys = ["parent_id", "principal"]
    revocations = decisions.filter(~F.col("granted")).select(keys)
    revoked_by_chunk = (
        skew_join(
            explode_by_principal(chunks, "id", "parent_id"),
            revocations,
            keys,
            "left_semi",
        )
        .groupBy("id")
        .agg(F.collect_list("principal").alias("lost"))
    )
    granted_by_article = (
        decisions.filter("granted")
        .groupBy("parent_id")
        .agg(F.collect_list("principal").alias("won"))
    )
    current_acls = chunks.select(
        "id", "parent_id", normalize_names("access_list").alias("before")
    )
    new_acl = F.array_union(
        F.array_except("before", normalize_names("lost")), normalize_names("won")
    )
    changed_acls = (
        skew_join(
            current_acls.join(revoked_by_chunk, "id", "left"),
            granted_by_article,
            "parent_id",
            "left",
        )
        .withColumn("access_list", F.sort_array(new_acl))
        .filter(F.col("access_list") != F.col("before"))
        .select("id", "access_list")
    )
    updated_chunks = chunks.drop("access_list").join(
        sizing.materialize_with_size(changed_acls).for_join(), "id"
    )
    return updated_chunks.withColumn("change_type", F.lit("update"))
