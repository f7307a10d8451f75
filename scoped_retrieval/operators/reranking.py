"""Post-process first-stage hits: diversity reranking, rank fusion and context expansion."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoped_retrieval.functions import access
from scoped_retrieval.functions.vectors import cosine, quantize_score
from scoped_retrieval.operators.search import (
    SearchConfig,
    hit_sort_order,
    join_passage_columns,
    knn_join,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import top_k_per_key, skew_join

DEFAULT_NUM_CANDIDATES = 20
RRF_RANK_CONSTANT = 60


def mmr_join(
    queries: DataFrame,
    passages: DataFrame,
    dimension: int,
    search: SearchConfig = SearchConfig(),
    candidates: int = DEFAULT_NUM_CANDIDATES,
    relevance: float = 0.5,
) -> DataFrame:
    """Select hits by maximal marginal relevance (Carbonell and Goldstein, 1998).

    The first hit is the nearest passage. Each subsequent hit is the candidate with the best
    trade-off between its cosine similarity to the query, weighted by ``relevance``, and its
    maximum cosine similarity to the hits already selected.
    """
    nearest = knn_join(
        queries, passages, dimension, dataclasses.replace(search, k=candidates)
    )
    pool = join_passage_columns(nearest, passages, ["embedding"]).withColumns(
        {"rank": F.when(F.col("rank") == 1, 1), "_likeness": F.lit(None).cast("double")}
    )
    query_window = Window.partitionBy(*search.keys)
    rank = F.col("rank")
    mmr_score = relevance * F.col("score") - (1 - relevance) * F.col("_likeness")
    mmr_window = query_window.orderBy(
        rank.isNotNull(), quantize_score(mmr_score).desc(), "id"
    )
    for next_rank in range(2, search.k + 1):
        prev_embedding = F.first(
            F.when(rank == next_rank - 1, F.col("embedding")), ignorenulls=True
        )
        pool = (
            pool.withColumn("_newest", prev_embedding.over(query_window))
            .withColumn(
                "_likeness", F.greatest("_likeness", cosine("embedding", "_newest"))
            )
            .withColumn(
                "rank",
                F.coalesce(
                    rank, F.when(F.row_number().over(mmr_window) == 1, next_rank)
                ),
            )
        )
    return pool.filter(rank.isNotNull()).select(nearest.columns)


def fuse_rankings(
    rankings: Mapping[str, DataFrame], search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Merge rankings by reciprocal rank fusion (Cormack et al., 2009).

    A hit's rank in each input ranking is returned in a column named after that ranking.
    """
    ranks = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            hits.select(*search.keys, "id", F.col("rank").alias(n))
            for n, hits in rankings.items()
        ],
    )
    fused = ranks.groupBy(*search.keys, "id").agg(
        *[F.min(n).alias(n) for n in rankings]
    )
    score = sum(
        F.coalesce(1 / (RRF_RANK_CONSTANT + F.col(name)), F.lit(0.0))
        for name in rankings
    )
    top_hits = top_k_per_key(
        fused.withColumn("score", score), search.keys, hit_sort_order(), search.k
    )
    return top_hits.select(*search.keys, "rank", "id", "score", *rankings)


def with_adjacent_chunks(
    hits: DataFrame,
    passages: DataFrame,
    columns: Sequence[str],
    filter_columns: Sequence[str] = access.FILTER_COLUMNS,
) -> DataFrame:
    """Add the given passage columns and the ``chunk_before`` and ``chunk_after`` texts to hits.

    Hits must include ``parent_id``, ``chunk_no`` and their request's ``filters``. Each adjacent
    chunk is checked against those filters independently and is null if it does not match.
    """
    hit_columns = hits.drop("filters").columns
    lookups = hits.withColumn("_step", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "_number", F.col("chunk_no").cast("long") + F.col("_step")
    )
    candidates = passages.select(
        "parent_id",
        F.col("chunk_no").cast("long").alias("_number"),
        F.struct("id", *columns).alias("_row"),
        "chunk",
        "access_list",
        *sorted(set(filter_columns) - {"parent_id", "chunk"}),
    )
    joined = skew_join(
        candidates,
        sizing.materialize_with_size(lookups).for_join(),
        ["parent_id", "_number"],
    )

    def chunk_at_offset(offset: int):
        is_permitted = access.matches_filters(columns=filter_columns)
        return F.min(F.when((F.col("_step") == offset) & is_permitted, F.col("chunk")))

    hit_row = F.first(
        F.when(F.col("_row.id") == F.col("id"), F.col("_row")), ignorenulls=True
    )
    return (
        joined.groupBy(hit_columns)
        .agg(
            hit_row.alias("_row"),
            chunk_at_offset(-1).alias("chunk_before"),
            chunk_at_offset(1).alias("chunk_after"),
        )
        .select(
            *hit_columns,
            *[f"_row.{name}" for name in columns],
            "chunk_before",
            "chunk_after",
        )
    )
