"""Jobs that parse requests and serve them from the persisted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.functions.messages import filter_entries, last_message
from scoped_retrieval.jobs.indexing import open_or_create_index
from scoped_retrieval.jobs.ingest import FIRST_READERS, LATER_READERS, load_both_exports
from scoped_retrieval.jobs.search import build_search
from scoped_retrieval.operators import requests, retrieval
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.batches import small_batches
from scoped_retrieval.settings import Settings, get_filter_columns
from scoped_retrieval.sources import files
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

# Principals used to run the test queries.
TEST_USERS = tuple(sorted({*FIRST_READERS, *LATER_READERS}))


def retrieve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the two most similar passages that match each request's filters."""
    inputs = InputTables(spark, data_dir)
    index = open_or_create_index(inputs, Workspace(spark, settings), embedder)
    requests_df = requests.select_search_fields(inputs.distinct("requests"))
    answers_df = retrieval.retrieve(
        requests_df, index.open(), index.embedder, build_search(settings)
    )
    return answers_df.select("request_id", "chunks", "error")


def serve_request_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Write a JSON line answering each logged raw request, and quarantine rejected requests."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = open_or_create_index(inputs, workspace, embedder)
    requests_df = sizing.materialize(
        requests.parse_requests(inputs.distinct("request_lines"))
    )

    validated_df = requests.validate_requests(requests_df, get_filter_columns(settings))
    rejected_df = validated_df.filter(F.col("error").isNotNull())
    workspace.save(
        rejected_df.select("request_id", "body", "error"), "quarantine/requests"
    )
    answers_df = retrieval.retrieve(
        requests_df, index.open(), index.embedder, build_search(settings)
    )
    return files.write_json_lines(
        answers_df.select("request_id", "chunks", "error"),
        workspace.run_folder("answers"),
        requests.ANSWER_SCHEMA,
    )


def articles_to_answers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Load both exports, index the chunk table and run each test query as each test user."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = workspace.index(embedder)
    index.follow(load_both_exports(inputs, workspace), rebuild=True)

    keys = ["probe_id", "principal"]
    requests_df = requests.build_user_requests(
        inputs.read("probes").select("probe_id", "question"), TEST_USERS
    )
    search = build_search(settings, *keys)
    # Large passage batches only help when searching for many distinct principals at once.
    with small_batches(spark):
        answers_df = retrieval.retrieve(
            requests_df, index.open(), index.embedder, search
        )
    return answers_df.select(*keys, "hit_ids", "chunks", "error")


def request_parse(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Parse raw JSON requests into messages and filters, and quarantine malformed bodies."""
    lines_df = InputTables(spark, data_dir).distinct("request_lines")
    requests_df = sizing.materialize(requests.parse_requests(lines_df))
    malformed_df = requests_df.filter("malformed").select(lines_df.columns)
    Workspace(spark, settings).save(malformed_df, "quarantine/request_lines")
    return requests_df.select(
        "request_id", "malformed", "messages", filter_entries().alias("filters")
    )


def request_validate(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Validate each request against the service's input rules and report any rejection reason."""
    requests_df = InputTables(spark, data_dir).distinct("requests")
    validated_df = requests.validate_requests(requests_df, get_filter_columns(settings))
    return validated_df.select("request_id", "query", "principals", "error")


def request_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    user: str = "user_b",
) -> DataFrame:
    """Convert chat logs into a file of replayable JSON requests issued as ``user``."""
    requests_df = requests.build_requests_from_turns(
        InputTables(spark, data_dir).read("conversations"), user
    )
    output_dir = Workspace(spark, settings).run_folder("built_requests")
    saved_df = files.write_json_lines(
        requests_df, output_dir, requests.REQUEST_LINE_SCHEMA
    )
    return saved_df.select(
        "request_id",
        "messages",
        last_message().alias("query"),
        requests.to_json_body().alias("body"),
    )


def embed_queries(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed each request's last message and last user message in the index's vector space."""
    query_variants = F.create_map(
        F.lit("last"), last_message(), F.lit("last_user"), last_message(role="user")
    )
    requests_df = InputTables(spark, data_dir).distinct("requests")
    queries_df = requests_df.select(
        "request_id", F.explode(query_variants).alias("choice", "query")
    )
    return queries_df.withColumn(
        "embedding", embed("query", embedder or hashing_embedder())
    )


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged responses as a client would: chunk texts on success, else the error text."""
    decoded_df = requests.decode_responses(
        InputTables(spark, data_dir).distinct("responses")
    )
    return decoded_df.select("response_id", "request_id", "chunks", "error")
