"""Jobs that run vector and keyword search over the passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import require_columns
from scoped_retrieval.functions.messages import last_message
from scoped_retrieval.indexes import approximate, quantized
from scoped_retrieval.jobs.indexing import open_or_create_cell_index
from scoped_retrieval.operators import changes, evaluation, groups, reranking, search
from scoped_retrieval.operators.keyword import keyword_join
from scoped_retrieval.operators.scoring import METRICS
from scoped_retrieval.operators.search import SearchConfig
from scoped_retrieval.plans import sizing
from scoped_retrieval.settings import Settings, get_dimension, get_filter_columns
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace


def build_search(settings: Settings | None, *keys: str, **options) -> SearchConfig:
    """Build a search config with the deployment's filter columns, keyed by request by default."""
    return SearchConfig(
        keys or SearchConfig.keys,
        filter_columns=get_filter_columns(settings),
        **options,
    )


def knn_join(
    spark: SparkSession, data_dir: str, settings: Settings | None = None, **options
) -> DataFrame:
    """Find the two nearest permitted passages for each request using exact k-NN search."""
    inputs = InputTables(spark, data_dir)
    config = build_search(settings, **options)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    return search.knn_join(requests, passages, get_dimension(settings), config)


def retrieve_above_threshold(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    cosine: float = 0.75,
) -> DataFrame:
    """Return all permitted passages that meet the cosine similarity threshold for each request."""
    return knn_join(spark, data_dir, settings, k=None, min_score=cosine)


def retrieve_distinct_articles(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the top two hits for each request, with at most one hit per article."""
    return knn_join(spark, data_dir, settings, one_per="parent_id")


def similarity_topk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    user: str = "user_b",
) -> DataFrame:
    """Rank the passages ``user`` can read against each probe query, using all three metrics."""
    inputs = InputTables(spark, data_dir)
    passages = inputs.read("passages")
    probes = inputs.read("probes").withColumn("principals", F.lit([user]))
    hits = search.knn_join(
        probes, passages, get_dimension(settings), SearchConfig(["probe_id"]), METRICS
    )
    return search.join_passage_columns(hits, passages, ["chunk"])


def retrieve_with_context(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    columns: tuple[str, ...] = ("title", "site", "chunk"),
) -> DataFrame:
    """Return each hit with the selected columns and its permitted adjacent chunks."""
    inputs = InputTables(spark, data_dir)
    hits = knn_join(spark, data_dir, settings, carry=["parent_id", "chunk_no"]).drop(
        "score"
    )
    hits_with_filters = hits.join(
        inputs.distinct("requests").select("request_id", "filters"), "request_id"
    )
    passages = inputs.read("passages")
    filter_columns = get_filter_columns(settings)
    return reranking.with_adjacent_chunks(
        hits_with_filters, passages, columns, filter_columns
    ).drop("chunk_no")


def retrieve_trusted(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Search with the caller's verified principals, so that a spoofed claim grants no access."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    principals = sizing.materialize(
        groups.resolve_caller_principals(requests, inputs.read("memberships"))
    )
    queries = groups.with_trusted_principals(requests, principals)
    passages = inputs.read("passages")
    return search.knn_join(
        queries, passages, get_dimension(settings), build_search(settings)
    )


def retrieve_as_of(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Replay each request against the vectors and ACLs in effect when it was received."""
    inputs = InputTables(spark, data_dir)
    periods = changes.build_validity_periods(
        inputs.read("passages"),
        inputs.read("passage_changes"),
        ["embedding", "access_list", *get_filter_columns(settings)],
    )
    config = build_search(settings, carry=["commit_version"], as_of="received_at")
    requests = inputs.distinct("requests")
    return search.knn_join(
        requests, sizing.materialize(periods), get_dimension(settings), config
    )


def retrieve_diverse(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Diversify results by selecting the second hit with maximal marginal relevance (MMR)."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    return reranking.mmr_join(
        requests, passages, get_dimension(settings), build_search(settings)
    )


def retrieve_keyword(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    k: int = search.DEFAULT_K,
) -> DataFrame:
    """Run keyword search over permitted passages to match rare terms that vector search misses."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    queries = requests.select("request_id", last_message().alias("query"), "filters")
    return keyword_join(queries, inputs.read("passages"), build_search(settings, k=k))


def retrieve_hybrid(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fuse each request's vector and keyword rankings into a single ranking."""
    return reranking.fuse_rankings(
        {
            "vector_rank": knn_join(
                spark, data_dir, settings, k=reranking.DEFAULT_NUM_CANDIDATES
            ),
            "keyword_rank": retrieve_keyword(
                spark, data_dir, settings, k=reranking.DEFAULT_NUM_CANDIDATES
            ),
        }
    )


def ann_join(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find each request's two nearest permitted passages using approximate (ANN) search.

    Only part of the index is scored. The cell index is trained and saved on the first run.
    """
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    index = open_or_create_cell_index(inputs, Workspace(spark, settings))
    return approximate.ApproximateSearch(index).search(requests, build_search(settings))


def ann_recall_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    percents: tuple[int, ...] = (2, 10, 30, 100),
) -> DataFrame:
    """Measure per-request recall at each percentage of cells scanned, and save a summary."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    index = open_or_create_cell_index(inputs, workspace)
    requests = inputs.distinct("requests")
    filter_columns = get_filter_columns(settings)
    curve = sizing.materialize(
        approximate.recall_curve(requests, index, percents, filter_columns)
    )
    workspace.save(approximate.recall_summary(curve), "reports/recall")
    return curve


def quantized_search(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Quantize the vectors to 72 bytes each, save them, and search using only the quantized copy."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    dimension = get_dimension(settings)
    config = build_search(settings)
    columns = "id", "embedding", "access_list", *config.filter_columns
    codes = quantized.quantize_passages(
        inputs.read("passages").select(*columns), dimension
    )
    saved_codes = workspace.save(codes, f"{workspace.settings.index_name}_quantized")
    return quantized.quantized_join(
        inputs.distinct("requests"), saved_codes, dimension, config
    )


def retrieve_by_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    within: tuple[str, ...] = ("title", "parent_id"),
) -> DataFrame:
    """Rerun each judged request filtered by the judged passage's title, and separately by its article.

    Filters may only use the configured filter columns. Without settings, ``within`` extends the defaults.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    filter_columns = get_filter_columns(settings) + (() if settings else tuple(within))
    require_columns(inputs.read("passages"), filter_columns)
    vectors = inputs.read("passages").select(
        "id", "embedding", "access_list", *filter_columns
    )
    saved_vectors = workspace.save(
        vectors, f"{workspace.settings.index_name}_filterable"
    )

    keys = ["judgment_id", "filter_column"]
    requests = inputs.distinct("requests")
    queries = evaluation.build_filtered_requests(
        inputs.read("judgments"), requests, inputs.read("passages"), within
    )
    config = SearchConfig(keys, filter_columns=filter_columns)
    hits = search.knn_join(queries, saved_vectors, get_dimension(settings), config)
    return search.with_hit_lists(queries.select(keys), hits, keys, hit_ids="id")
