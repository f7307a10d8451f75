"""Audits of claimed principals, served hits and withheld results.

Requests and responses must already be deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import claimed_principals, has_read_access
from scoped_retrieval.functions.text import digest, row_digest
from scoped_retrieval.indexes.approximate import ApproximateSearch
from scoped_retrieval.indexes.cell_index import CellIndex
from scoped_retrieval.operators import changes as feeds
from scoped_retrieval.operators import groups
from scoped_retrieval.operators.access_review import explode_by_principal
from scoped_retrieval.operators.readership import group_by_access_list, sum_readable
from scoped_retrieval.operators.requests import decode_responses
from scoped_retrieval.operators.search import (
    SearchConfig,
    knn_join,
    knn_join_unrestricted,
    with_hit_lists,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join


def explode_served_hits(
    responses: DataFrame, column: str = "hit_ids", alias: str = "id"
) -> DataFrame:
    """Explode a response's array column into one row per element, with a 1-based ``rank``."""
    other_columns = responses.drop(column).columns
    exploded = responses.select(
        *other_columns, F.posexplode(column).alias("rank", alias)
    )
    return exploded.withColumn("rank", F.col("rank") + 1)


def audit_probe_queries(
    probes: DataFrame,
    index: DataFrame,
    changes: DataFrame,
    users: Sequence[str],
    dimension: int,
) -> DataFrame:
    """Run each probe query as each user, and count withheld top results and leaked hits.

    A hit is leaked if the pending ``changes`` delete it or remove the user from its ACL.
    """
    keys = ["probe_id", "principal"]
    each_user = F.explode(F.lit(list(users)))
    denied_count = F.count_if(
        ~has_read_access("access_list", F.array("principal"))
    ).cast("int")

    queries = probes.withColumn("principal", each_user).withColumn(
        "principals", F.array("principal")
    )
    config = SearchConfig(keys, carry=["commit_version", "access_list"])
    hits = sizing.materialize(knn_join(queries, index, dimension, config))
    distinct_hits = hits.dropDuplicates(["id"])
    relevant_changes = skew_join(changes, distinct_hits.select("id"), "id", "left_semi")
    images = feeds.get_before_after_images(
        distinct_hits, relevant_changes, ["access_list"]
    )
    leaked = (
        skew_join(
            hits.select(*keys, "id"), images.select("id", "new.access_list"), "id"
        )
        .groupBy(keys)
        .agg(denied_count.alias("leaked"))
    )

    unrestricted = knn_join_unrestricted(
        probes, index, dimension, SearchConfig(["probe_id"])
    )
    withheld = (
        unrestricted.withColumn("principal", each_user)
        .groupBy(keys)
        .agg(denied_count.alias("withheld"))
    )
    return (
        with_hit_lists(queries.select(keys), hits, keys, hit_ids="id")
        .join(withheld, keys, "left")
        .join(leaked, keys, "left")
        .fillna(0, ["withheld", "leaked"])
    )


def explain_hit_access(
    requests: DataFrame, passages: DataFrame, memberships: DataFrame, dimension: int
) -> DataFrame:
    """Explain why the caller has access to each hit of a search with trusted principals.

    ``via`` is the principal in the hit's ACL that is the fewest membership hops from the caller,
    ``steps`` is that hop count, and ``routes`` is how many ACL entries must be revoked to remove
    access.
    """
    resolved = sizing.materialize(
        groups.resolve_caller_principals(requests, memberships)
    )
    queries = groups.with_trusted_principals(requests, resolved)
    hits = knn_join(queries, passages, dimension, SearchConfig(carry=["access_list"]))
    keys = ["request_id", "rank", "id", "caller"]
    acl_entries = explode_by_principal(
        hits.join(requests.select("request_id", "caller"), "request_id"), *keys
    )
    nearest = F.min(F.struct("depth", "principal"))
    return (
        skew_join(acl_entries, resolved, ["caller", "principal"])
        .groupBy(keys)
        .agg(
            nearest["principal"].alias("via"),
            nearest["depth"].alias("steps"),
            F.count("*").alias("routes"),
        )
    )


def audit_claims(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return a verdict per request, with any claimed principals that its caller does not hold."""
    each_claim = F.explode_outer(claimed_principals())
    claims = requests.select("request_id", "caller", each_claim.alias("principal"))
    resolved = groups.resolve_caller_principals(requests, memberships).withColumn(
        "held", F.lit(True)
    )
    joined = skew_join(claims, resolved, ["caller", "principal"], "left")
    invalid_claims = F.sort_array(
        F.collect_list(F.when(F.col("held").isNull(), F.col("principal")))
    )
    verdict = (
        F.when(F.count("principal") == 0, "no_claim")
        .when(F.col("caller").isNull(), "anonymous")
        .when(F.size(invalid_claims) > 0, "overreach")
        .otherwise("ok")
    )
    return joined.groupBy("request_id", "caller").agg(
        invalid_claims.alias("unheld"), verdict.alias("verdict")
    )


def audit_served_hits(
    responses: DataFrame, requests: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return a verdict for each logged hit, based on its ACL as of the time it was served."""
    response_log = responses.select("response_id", "request_id", "served_at", "hit_ids")
    hits = explode_served_hits(_with_claims(response_log, requests))
    history = feeds.build_state_history(snapshot, changes, ["access_list"])
    verdict = (
        F.when(F.col("claims").isNull(), "no_request")
        .when(F.col("commit_version").isNull(), "unknown_passage")
        .when(F.col("deleted"), "deleted")
        .when(has_read_access("access_list", "claims"), "allowed")
        .otherwise("leak")
    )
    hits_with_state = feeds.join_state_as_of(
        sizing.materialize(hits), sizing.materialize(history), "served_at"
    )
    return hits_with_state.select(
        "response_id",
        "rank",
        "request_id",
        "id",
        "commit_version",
        verdict.alias("verdict"),
    )


def audit_served_texts(
    responses: DataFrame, requests: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return a verdict for each served text: allowed if any passage with that text is readable."""
    hashed_responses = decode_responses(responses).select(
        "response_id", "request_id", F.transform("chunks", digest).alias("texts")
    )
    served = sizing.materialize(
        explode_served_hits(
            _with_claims(hashed_responses, requests), "texts", "text"
        ).withColumn("reader", row_digest("text", "claims"))
    )
    sources = sizing.materialize(
        passages.select(digest("chunk").alias("text"), "access_list")
    )
    match_counts = sources.groupBy("text").agg(F.count("*").alias("matches"))
    readers = served.select(
        "reader", "text", F.explode("claims").alias("principal")
    ).distinct()
    readable_counts = sum_readable(
        readers,
        group_by_access_list(sources, ["text"]),
        {"readable": F.lit(True)},
        on=["text"],
    )
    verdict = (
        F.when(F.col("claims").isNull(), "no_request")
        .when(F.col("matches") == 0, "unknown_text")
        .when(F.col("readable") > 0, "allowed")
        .otherwise("leak")
    )
    return (
        skew_join(
            skew_join(served, match_counts, "text", "left"),
            readable_counts,
            "reader",
            "left",
        )
        .fillna(0, ["matches", "readable"])
        .withColumn("verdict", verdict)
        .select("response_id", "rank", "request_id", "matches", "readable", "verdict")
    )


def withheld_demand(requests: DataFrame, index: CellIndex) -> DataFrame:
    """Return the articles that would have been top hits for requests without access to them.

    Each distinct query vector is searched once, with cells pruned by an exact score bound.
    """
    queries = requests.withColumns(
        {"claims": claimed_principals(), "vector": row_digest("embedding")}
    )
    queries = queries.filter(F.size("claims") > 0)
    vectors = queries.select("vector", "embedding").dropDuplicates(["vector"])
    config = SearchConfig(["vector"], carry=["parent_id"])
    unrestricted = ApproximateSearch(index).search_unrestricted(vectors, config)
    is_withheld = ~has_read_access("access_list", "claims")
    return (
        skew_join(
            queries.select("vector", "request_id", "caller", "claims"),
            unrestricted,
            "vector",
        )
        .groupBy("parent_id")
        .agg(
            F.count("*").alias("ideal_hits"),
            F.count_if(is_withheld).alias("withheld_hits"),
            F.count_distinct(F.when(is_withheld, F.col("request_id"))).alias(
                "requests"
            ),
            F.count_distinct(F.when(is_withheld, F.col("caller"))).alias("callers"),
        )
        .filter(F.col("withheld_hits") > 0)
    )


def _with_claims(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's ``claims``, which are null only if there is no matching request."""
    claims = requests.select("request_id", claimed_principals().alias("claims"))
    return skew_join(responses, claims, "request_id", "left")
