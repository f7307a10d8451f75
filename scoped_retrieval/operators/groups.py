"""Resolve nested security groups from ``member_name`` -> ``group_name`` membership edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import claimed_principals
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import fan_out_join, skew_join

# Path doubling produces few duplicates with up to this many frontier paths per member.
_SMALL_FRONTIER_FACTOR = 4


def get_users(memberships: DataFrame) -> DataFrame:
    """Return the ``member_name`` values that never appear as a group."""
    members = memberships.select("member_name").distinct()
    return members.join(_get_groups(memberships), "member_name", "left_anti")


def compute_transitive_closure(
    memberships: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return each member's direct and indirect groups, with the shortest path length as ``depth``.

    Self-memberships are excluded. Only group-to-group edges are processed iteratively. Users, who
    make up most of a directory, are added in one final join, which ``members`` can restrict to
    specific ``member_name`` values.
    """
    edges = _links(memberships)
    group_paths = _compute_shortest_paths(
        skew_join(edges, _get_groups(memberships), "member_name", "left_semi")
    )
    if members is not None:
        edges = skew_join(edges, members, "member_name", "left_semi")
    return _keep_min_depth(edges.unionByName(_extend(edges, group_paths)))


def resolve_member_principals(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Return every ``principal`` of each distinct member, including itself at ``depth`` 0."""
    members = members.select("member_name").dropna().distinct()
    self_principals = members.withColumns(
        {"principal": F.col("member_name"), "depth": F.lit(0)}
    )
    return self_principals.union(compute_transitive_closure(memberships, members))


def resolve_caller_principals(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per ``caller`` in ``requests`` and effective ``principal``."""
    callers = requests.select(F.col("caller").alias("member_name"))
    return resolve_member_principals(memberships, callers).withColumnRenamed(
        "member_name", "caller"
    )


def with_trusted_principals(
    requests: DataFrame, caller_principals: DataFrame
) -> DataFrame:
    """Convert requests to queries restricted to the authenticated ``caller``'s principals.

    ``caller_principals`` comes from :func:`resolve_caller_principals`. Claims narrow that set, and
    a request without claims gets the full set. Each principal gets its own row to avoid oversized
    arrays for callers in very many groups.
    """
    caller_principals = caller_principals.select("caller", "principal")
    claims = requests.withColumn("principal", F.explode_outer(claimed_principals()))
    verified_claims = skew_join(
        claims, caller_principals, ["caller", "principal"], "left_semi"
    )
    requests_without_claims = claims.filter(F.col("principal").isNull()).drop(
        "principal"
    )
    default_claims = fan_out_join(
        requests_without_claims, caller_principals, ["caller"]
    )
    return verified_claims.unionByName(default_claims).withColumn(
        "principals", F.array("principal")
    )


def get_active_principals(memberships: DataFrame) -> DataFrame:
    """Return every ``principal`` held by at least one user."""
    users = get_users(memberships)
    edges = _links(memberships)
    direct_groups = (
        skew_join(edges, users, "member_name", "left_semi")
        .select("group_name")
        .distinct()
    )
    direct_groups = sizing.materialize(direct_groups)
    # Only edges into groups with no direct user members need to be traversed.
    indirect_paths = _compute_shortest_paths(
        skew_join(edges, direct_groups, "group_name", "left_anti")
    )
    inherited = skew_join(
        indirect_paths, direct_groups.toDF("member_name"), "member_name", "left_semi"
    )
    return (
        users.union(direct_groups)
        .union(inherited.select("group_name"))
        .toDF("principal")
        .distinct()
    )


def _get_groups(memberships: DataFrame) -> DataFrame:
    return (
        memberships.select(F.col("group_name").alias("member_name")).dropna().distinct()
    )


def _links(memberships: DataFrame) -> DataFrame:
    non_loop_edges = memberships.filter(F.col("member_name") != F.col("group_name"))
    return (
        non_loop_edges.select("member_name", "group_name")
        .distinct()
        .withColumn("depth", F.lit(1))
    )


def _compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by repeatedly extending the frontier of longest paths.

    On chains, the frontier is extended by every known path, doubling the depth in each iteration.
    With high fan-out, it is extended by a single edge to limit duplicate paths.
    """
    paths, max_depth = edges, 1
    while True:
        is_frontier = F.col("depth") == max_depth
        paths, frontier_stats = sizing.materialize_with_aggregates(
            paths,
            size=F.count_if(is_frontier),
            members=F.approx_count_distinct(
                F.when(is_frontier, F.col("member_name")), rsd=0.2
            ),
        )
        if frontier_stats["size"] == 0:
            return paths
        step = (
            max_depth
            if frontier_stats["size"]
            <= _SMALL_FRONTIER_FACTOR * frontier_stats["members"]
            else 1
        )
        extended_paths = _extend(
            paths.filter(is_frontier), paths.filter(F.col("depth") <= step)
        )
        paths = _keep_min_depth(paths.unionByName(extended_paths))
        max_depth = max_depth + step


def _extend(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    left = paths.select("member_name", F.col("group_name").alias("via"), "depth")
    right = suffixes.select(
        F.col("member_name").alias("via"), "group_name", F.col("depth").alias("further")
    )
    return fan_out_join(left, right, ["via"]).select(
        "member_name", "group_name", (F.col("depth") + F.col("further")).alias("depth")
    )


def _keep_min_depth(paths: DataFrame) -> DataFrame:
    return (
        paths.filter(F.col("member_name") != F.col("group_name"))
        .groupBy("member_name", "group_name")
        .agg(F.min("depth").alias("depth"))
    )
