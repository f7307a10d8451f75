"""Jobs that evaluate retrieval quality and train models to improve it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders import latent
from scoped_retrieval.embedders.base import Embedder, embed_text_column
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.embedders.store import EmbeddingStore
from scoped_retrieval.jobs.ingest import token_chunker
from scoped_retrieval.jobs.serving import TEST_USERS
from scoped_retrieval.operators import evaluation, relevance
from scoped_retrieval.operators.access_review import filter_visible_passages
from scoped_retrieval.operators.requests import build_user_requests
from scoped_retrieval.operators.search import SearchConfig, knn_join, with_hit_lists
from scoped_retrieval.plans import sizing
from scoped_retrieval.settings import Settings, get_dimension, get_filter_columns
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

logger = logging.getLogger(__name__)

# One in every N requests is held out of training as a test set.
HOLD_OUT_EVERY = 5


def retrieval_quality(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Evaluate search against relevance judgments, separating filter exclusions from ranking misses."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    filter_columns = get_filter_columns(settings)
    hits = knn_join(
        requests,
        passages,
        get_dimension(settings),
        SearchConfig(filter_columns=filter_columns),
    )
    return evaluation.quality(
        hits, inputs.read("judgments"), requests, passages, filter_columns
    )


def answer_drift_after_sync(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report which results the pending sync will change and which cached hits must be invalidated."""
    inputs = InputTables(spark, data_dir)
    index = inputs.read("passages")
    changes = inputs.read("passage_changes")
    requests = inputs.distinct("requests")
    filter_columns = get_filter_columns(settings)
    return evaluation.compute_answer_drift(
        requests, index, changes, get_dimension(settings), filter_columns
    )


def embedder_swap_compare(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Compare probe query results between the stored vectors and another embedder."""
    inputs = InputTables(spark, data_dir)
    embedder = embedder or hashing_embedder()
    keys = ["probe_id", "principal"]
    queries = build_user_requests(inputs.read("probes"), TEST_USERS)
    passages = sizing.spread(
        filter_visible_passages(inputs.read("passages"), TEST_USERS)
    )

    stored_hits = knn_join(
        queries, passages, get_dimension(settings), SearchConfig(keys)
    )
    new_hits = knn_join(
        queries.withColumn(
            "embedding", embed_text_column("question", embedder, packed=True)
        ),
        passages.withColumn(
            "embedding", embed_text_column("chunk", embedder, packed=True)
        ),
        embedder.dimension,
        SearchConfig(keys),
    )
    answers = with_hit_lists(queries.select(keys), stored_hits, keys, model_ids="id")
    answers = with_hit_lists(answers, new_hits, keys, text_ids="id")
    return evaluation.compare_answers(answers, "model_ids", "text_ids")


def relevance_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Train and save a relevance model, and score every labelled request-passage pair."""
    inputs = InputTables(spark, data_dir)
    labelled = inputs.read("judgments").dropna(subset="relevant")
    split = labelled.withColumn("held_out", F.col("request_id") % HOLD_OUT_EVERY == 0)
    requests = inputs.distinct("requests")
    passages = inputs.read("passages")
    features = relevance.with_features(
        split, requests, passages, get_dimension(settings)
    )
    pairs = sizing.materialize(features)

    model_dir = Workspace(spark, settings).run_folder("models/relevance")
    relevance.fit(pairs.filter(~F.col("held_out")), model_dir)
    return relevance.score(pairs, model_dir).drop(*relevance.FEATURES)


def embedder_fit(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Train a dense embedder on the passages and use it to index them.

    Relevance judgments are not used in training. The embedder's ROC AUC against them is saved
    as a report.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    passages = inputs.read("passages")
    model_dir = workspace.folder("models/latent")
    latent.fit_latent_model(passages, model_dir)
    embedder = latent.latent_embedder(spark, model_dir)
    index = workspace.index(embedder, variant="latent")
    index.create(passages)

    roc_auc = evaluation.compute_embedder_roc_auc(
        embedder,
        index.read(packed=True),
        inputs.read("judgments"),
        inputs.distinct("requests"),
    )
    logger.info(
        "%s has an ROC area of %s on the raters' labels", embedder.name, roc_auc
    )
    report = spark.range(1, numPartitions=1).select(
        F.lit(embedder.name).alias("embedder_id"),
        F.lit(roc_auc).cast("double").alias("roc_area"),
    )
    workspace.save(report, "reports/embedder")
    return index.read().select("id", "chunk", "access_list", "embedding", "embedder_id")


def embed_with_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    *,
    embedder: Embedder,
) -> DataFrame:
    """Embed every article chunk with a custom model, resuming any interrupted run."""
    workspace = Workspace(spark, settings)
    articles = InputTables(spark, data_dir).distinct("articles").select("id", "text")
    store_dir = workspace.folder("embeddings")
    texts_per_core = workspace.settings.texts_per_core
    store = EmbeddingStore(spark, store_dir, embedder, texts_per_core)
    return store.embed(token_chunker(workspace)(articles))
