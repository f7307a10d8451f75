"""Evaluate search results against relevance judgments, a pending sync or another embedder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed_text_column
from scoped_retrieval.functions import access
from scoped_retrieval.functions.messages import last_message
from scoped_retrieval.functions.text import digest
from scoped_retrieval.functions.vectors import cosine
from scoped_retrieval.operators import changes as feeds
from scoped_retrieval.operators.search import SearchConfig, knn_join, with_hit_lists
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join


def quality(
    hits: DataFrame,
    judgments: DataFrame,
    requests: DataFrame,
    passages: DataFrame,
    filter_columns: Sequence[str] = access.FILTER_COLUMNS,
) -> DataFrame:
    """Compute recall, reciprocal rank and relevant passage counts for each request.

    Relevance is decided by a strict majority of raters. ``reachable`` counts the relevant passages
    that pass the request's filters, and ``found`` counts those that were retrieved.
    """
    relevant_pairs = (
        judgments.groupBy("request_id", F.col("passage_id").alias("id"))
        .agg((F.count_if("relevant") > F.count_if(~F.col("relevant"))).alias("upheld"))
        .filter("upheld")
    )
    relevant_passages = skew_join(
        relevant_pairs, passages.select("id", "access_list", *filter_columns), "id"
    )
    pairs_with_filters = skew_join(
        relevant_passages, requests.select("request_id", "filters"), "request_id"
    )
    reachable_count = F.count_if("permitted")
    found_count = F.count("rank")
    return (
        pairs_with_filters.select(
            "request_id",
            "id",
            access.matches_filters(columns=filter_columns).alias("permitted"),
        )
        .join(hits, ["request_id", "id"], "left")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("relevant"),
            reachable_count.alias("reachable"),
            found_count.alias("found"),
            F.try_divide(found_count, reachable_count).alias("recall"),
            F.coalesce(1 / F.min("rank"), F.lit(0.0)).alias("reciprocal_rank"),
        )
    )


def build_filtered_requests(
    judgments: DataFrame,
    requests: DataFrame,
    passages: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Build one request per judgment and ``filter_column``, filtered to the passage's value."""
    values_by_column = F.map_from_arrays(
        F.lit(list(columns)),
        F.array(*(access.filter_column_values(passages, name) for name in columns)),
    )
    passage_values = passages.select(
        F.col("id").alias("passage_id"), values_by_column.alias("values")
    )
    judged_requests = skew_join(
        skew_join(judgments, passage_values, "passage_id"), requests, "request_id"
    )
    column = F.col("filter_column")
    value = F.col("accepted")
    other_filters = F.map_filter("filters", lambda key, _: key != column)
    filter_entry = F.explode("values").alias("filter_column", "accepted")
    exploded = judged_requests.select(
        "judgment_id", "embedding", "filters", filter_entry
    )
    return exploded.withColumn(
        "filters", F.map_concat(other_filters, F.create_map(column, value))
    )


def compute_answer_drift(
    requests: DataFrame,
    index: DataFrame,
    changes: DataFrame,
    dimension: int,
    filter_columns: Sequence[str] = access.FILTER_COLUMNS,
) -> DataFrame:
    """Compare each request's hits before and after applying the changes.

    ``withdrawn`` counts the original hits that are no longer accessible, and ``rewritten`` counts
    those that are still accessible but whose text changed.
    """
    keys = ["request_id"]
    access_columns = ["access_list", *filter_columns]
    config = SearchConfig(filter_columns=filter_columns)
    requests = sizing.materialize(requests.select(*keys, "filters", "embedding"))
    search_index = index.select("id", "commit_version", "embedding", *access_columns)
    hits_before = sizing.materialize(
        knn_join(requests, search_index, dimension, config)
    )
    hits_after = knn_join(
        requests, feeds.apply_changes(search_index, changes), dimension, config
    )

    text_digest = digest("chunk")
    change_images = feeds.get_before_after_images(
        index.withColumn("text", text_digest),
        changes.withColumn("text", text_digest),
        ["text", *access_columns],
    ).select("id", "new.*", F.col("old.text").alias("old_text"))
    still_permitted = access.matches_filters(columns=filter_columns)
    text_changed = ~F.col("text").eqNullSafe(F.col("old_text"))
    change_counts = (
        skew_join(hits_before, change_images, "id")
        .join(requests, keys)
        .groupBy(keys)
        .agg(
            F.count_if(~still_permitted).cast("int").alias("withdrawn"),
            F.count_if(still_permitted & text_changed).cast("int").alias("rewritten"),
        )
    )
    answers = with_hit_lists(requests.select(keys), hits_before, keys, before_ids="id")
    ranking_changed = F.col("before_ids") != F.col("after_ids")
    return (
        with_hit_lists(answers, hits_after, keys, after_ids="id")
        .join(change_counts, keys, "left")
        .fillna(0, ["withdrawn", "rewritten"])
        .withColumn("changed", ranking_changed | (F.col("rewritten") > 0))
    )


def compare_answers(answers: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Add the number of ids shared by two hit lists and whether their top hits match."""
    same_top = F.coalesce(F.get(first_col, 0) == F.get(second_col, 0), F.lit(False))
    return answers.withColumns(
        {
            "shared": F.size(F.array_intersect(first_col, second_col)),
            "same_top": same_top,
        }
    )


def compute_embedder_roc_auc(
    embedder: Embedder, index: DataFrame, judgments: DataFrame, requests: DataFrame
) -> float | None:
    """Compute the ROC AUC of cosine similarity as a relevance classifier; 0.5 is chance.

    ``index`` must have been built with ``embedder``. Returns ``None`` unless both relevant and
    irrelevant pairs are present.
    """
    labels = judgments.dropna(subset="relevant").withColumnRenamed("passage_id", "id")
    query_embeddings = requests.join(
        labels.select("request_id").distinct(), "request_id"
    ).select(
        "request_id",
        embed_text_column(last_message(), embedder, packed=True).alias("question"),
    )
    pairs = skew_join(
        skew_join(labels, index.select("id", "embedding"), "id"),
        query_embeddings,
        "request_id",
    )
    scored_pairs, label_stats = sizing.materialize_with_aggregates(
        pairs.select(
            F.col("relevant").cast("double").alias("label"),
            F.coalesce(cosine("question", "embedding"), F.lit(0.0)).alias("score"),
        ),
        both=F.coalesce(F.min("label") < F.max("label"), F.lit(False)),
    )
    if not label_stats["both"]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored_pairs
    )
