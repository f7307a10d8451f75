"""Jobs that audit the service and summarize its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.jobs.indexing import open_or_create_cell_index
from scoped_retrieval.jobs.serving import TEST_USERS
from scoped_retrieval.operators import audits, usage
from scoped_retrieval.settings import Settings, get_dimension
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace


def acl_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    users: tuple[str, ...] = TEST_USERS,
) -> DataFrame:
    """Run the probe queries as each user and count leaked hits and top passages withheld by ACLs."""
    inputs = InputTables(spark, data_dir)
    index = inputs.read("passages")
    changes = inputs.read("passage_changes")
    return audits.audit_probe_queries(
        inputs.read("probes"), index, changes, users, get_dimension(settings)
    )


def access_explain(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report which principal or nested group grants the caller access to each hit."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    memberships = inputs.read("memberships")
    return audits.explain_hit_access(
        requests, passages, memberships, get_dimension(settings)
    )


def claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that claim a principal the caller does not have."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_claims(inputs.distinct("requests"), inputs.read("memberships"))


def served_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every logged hit against the ACL in effect when it was served."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_served_hits(
        inputs.distinct("responses"),
        inputs.distinct("requests"),
        inputs.read("passages"),
        inputs.read("passage_changes"),
    )


def served_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit responses that logged only text by matching each text to its source passages."""
    inputs = InputTables(spark, data_dir)
    responses = inputs.distinct("responses")
    requests = inputs.distinct("requests")
    return audits.audit_served_texts(responses, requests, inputs.read("passages"))


def withheld_demand(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report to owners which restricted articles would have been top hits for requests lacking access."""
    inputs = InputTables(spark, data_dir)
    index = open_or_create_cell_index(inputs, Workspace(spark, settings))
    return audits.withheld_demand(inputs.distinct("requests"), index)


def served_reach_estimate(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Save daily sketches of served passages and callers per site, and estimate distinct counts."""
    inputs = InputTables(spark, data_dir)
    responses = inputs.distinct("responses")
    requests = inputs.distinct("requests")
    daily_sketches = usage.daily_reach(responses, requests, inputs.read("passages"))
    return usage.estimate_reach(
        Workspace(spark, settings).save(daily_sketches, "reports/daily_reach")
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency quantiles by status, including cold starts."""
    inputs = InputTables(spark, data_dir)
    return usage.compute_latency_quantiles(
        inputs.distinct("requests"), inputs.distinct("responses")
    )


def frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent queries, whose embeddings are worth caching."""
    return usage.find_frequent_queries(
        InputTables(spark, data_dir).distinct("requests")
    )
