"""Exact top-k search with per-query access control and filters.

Filters are applied before top-k selection, so a query that cannot access the best passage gets the
next best. Scores equal to nine decimal places are treated as ties, which go to the smaller id.

A *query* has key columns and ``principals``, the identities to search as. It may have ``filters``,
which also supply the principals if there is no ``principals`` column. Rows with the same key are
treated as one query. A *passage* has ``id``, ``access_list`` and the filter columns.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from scoped_retrieval.functions import access
from scoped_retrieval.functions.messages import literal_filters
from scoped_retrieval.functions.vectors import quantize_score, valid_vector_mask
from scoped_retrieval.operators import scoring
from scoped_retrieval.plans import sizing, tiles
from scoped_retrieval.plans.skew import top_k_per_key, rank_rows, skew_join

DEFAULT_K = 2


@dataclass(frozen=True)
class SearchConfig:
    """Options that control what a search returns for each query.

    Attributes:
        keys: Columns that identify a query.
        k: Maximum hits per query, or ``None`` for all hits that reach ``min_score``.
        min_score: Minimum similarity of a hit. For ``l2``, this is the negated distance.
        one_per: Passage column to deduplicate on, keeping at most one hit per value.
        carry: Narrow passage columns to return with each hit. Use :func:`join_passage_columns`
            for wide ones.
        filter_columns: Passage columns that filters may reference in addition to the access list.
        as_of: Query timestamp column for point-in-time search. A passage must be valid at that
            time according to its ``valid_from`` and ``valid_to``.
    """

    keys: Sequence[str] = ("request_id",)
    k: int | None = DEFAULT_K
    min_score: float | None = None
    one_per: str | None = None
    carry: Sequence[str] = ()
    filter_columns: Sequence[str] = access.FILTER_COLUMNS
    as_of: str | None = None

    def __post_init__(self):
        if self.k is None and self.min_score is None:
            raise ValueError("A search needs k or min_score.")
        if self.k is not None and self.k < 1:
            raise ValueError("k must be at least 1.")

    @property
    def hit_columns(self) -> list[str]:
        """The passage columns returned with each hit."""
        return _deduplicate_names("id", self.one_per or "id", *self.carry)


@dataclass(frozen=True)
class ScoringMethod:
    """A scorer factory, the query and passage columns it reads, and an optional row validity mask."""

    score: Callable[[pa.RecordBatch], scoring.Scorer]
    query_columns: Sequence[str]
    passage_columns: Sequence[str]
    usable: Callable[[pa.RecordBatch], np.ndarray] | None = None

    def keep_usable(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Drop the rows that cannot be scored from a block of queries or passages."""
        if self.usable is None or (valid_mask := self.usable(block)).all():
            return block
        return block.filter(valid_mask)


def knn_join(
    queries: DataFrame,
    passages: DataFrame,
    dimension: int,
    search: SearchConfig = SearchConfig(),
    metric: str | Sequence[str] = "cosine",
) -> DataFrame:
    """Return each query's nearest permitted passages by ``embedding``: keys, rank, id and score.

    Vectors are skipped if they are all zero or are not exactly ``dimension`` finite numbers.
    ``metric`` is ``cosine``, ``dot`` or ``l2`` (squared distance). A sequence of metrics is ranked
    in a single pass, and ``metric`` then becomes an additional key column in the result.
    """
    metrics = [metric] if isinstance(metric, str) else list(metric)
    if not set(metrics) <= set(scoring.METRICS):
        raise ValueError(f"Unknown metric {metric!r}; choose from {scoring.METRICS}.")
    hits = find_top_matches(
        queries.withColumn("metric", F.explode(F.lit(metrics))),
        passages,
        ScoringMethod(
            scoring.VectorScorer,
            query_columns=["embedding", "metric"],
            passage_columns=["embedding"],
            usable=lambda block: valid_vector_mask(block["embedding"], dimension),
        ),
        (
            search
            if isinstance(metric, str)
            else replace(search, keys=[*search.keys, "metric"])
        ),
    )
    is_distance = (
        F.lit(metric == "l2") if isinstance(metric, str) else F.col("metric") == "l2"
    )
    return hits.withColumn(
        "score", F.when(is_distance, F.abs("score")).otherwise(F.col("score"))
    )


def knn_join_unrestricted(
    queries: DataFrame,
    passages: DataFrame,
    dimension: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's hits without access checks or filters, including their ``access_list``.

    This bypasses access control. Use it for audits only, never to answer requests.
    """
    everyone = F.array(F.lit("everyone"))
    public_passages = passages.withColumns(
        {"_readers": F.col("access_list"), "access_list": everyone}
    )
    public_queries = queries.select(
        *search.keys, "embedding", everyone.alias("principals")
    )
    search = replace(search, carry=[*search.carry, "_readers"])
    return knn_join(
        public_queries, public_passages, dimension, search
    ).withColumnRenamed("_readers", "access_list")


def top_k(
    passages: DataFrame,
    vector: Sequence[float],
    filters: Mapping[str, Sequence[str]],
    k: int = DEFAULT_K,
    metric: str = "cosine",
) -> DataFrame:
    """Return the top k permitted passages for one vector. Filters may use any passage column."""
    query = passages.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit([float(value) for value in vector]).alias("embedding"),
        literal_filters(filters).alias("filters"),
    )
    columns = sorted(set(filters) & set(passages.columns) - {access.ACCESS_KEY})
    search = SearchConfig(k=k, filter_columns=columns)
    return knn_join(query, passages, len(vector), search, metric).drop("request_id")


def find_top_matches(
    queries: DataFrame, passages: DataFrame, method: ScoringMethod, search: SearchConfig
) -> DataFrame:
    """Return each query's top permitted passages using the given scoring method."""
    if "filters" in queries.columns:
        access.require_columns(passages, search.filter_columns)
        queries = queries.filter(
            ~access.has_unknown_filter(columns=search.filter_columns)
        )
    query_exprs, passage_exprs, filter_factories = _build_access_conditions(
        queries, passages, search
    )
    keys = list(search.keys)
    hit_columns = search.hit_columns
    dedup_columns = [*method.passage_columns, *(passage_exprs.keys() - {"scopes"})]
    dedup_columns += [search.one_per] if search.one_per else []
    schema = StructType(
        [*queries.select(keys).schema, *passages.select(hit_columns).schema]
    ).add("score", DoubleType())

    def search_block(
        block: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator:
        block = method.keep_usable(block)
        if len(block) == 0:
            return
        filters = [factory(block) for factory in filter_factories]
        searcher = scoring.BlockSearch(
            block,
            method.score(block),
            filters,
            dedup_columns,
            search.k,
            search.min_score,
            search.one_per,
        )
        for batch in filter(
            len, (method.keep_usable(searcher.in_scope(b)) for b in batches)
        ):
            for q_idx, p_idx, scores in searcher.search(batch):
                key_rows = block.select(keys).take(q_idx)
                hit_rows = batch.select(hit_columns).take(p_idx)
                yield pa.record_batch(
                    [*key_rows.columns, *hit_rows.columns, scores], schema.names
                )

    candidates = tiles.compare_by_scope(
        queries.withColumns(query_exprs).select(
            _deduplicate_names(*keys, *method.query_columns, *query_exprs)
        ),
        passages.withColumns(passage_exprs).select(
            _deduplicate_names(*hit_columns, *method.passage_columns, *passage_exprs)
        ),
        search_block,
        schema.toNullable(),
    )
    return merge_hits(candidates, search).select(*keys, "rank", *hit_columns, "score")


def _build_access_conditions(
    queries: DataFrame, passages: DataFrame, search: SearchConfig
) -> tuple[dict[str, Column], dict[str, Column], list[Callable]]:
    """Return the query and passage access columns, and factories for the filters that read them."""
    query_exprs = {"scopes": get_query_principals(queries)}
    passage_exprs = {"scopes": access.normalize_names("access_list")}
    filter_factories = []
    for name in search.filter_columns if "filters" in queries.columns else ():
        accepted = access.accepted_values(name)
        query_exprs[f"_{name}"] = F.coalesce(accepted, access.no_names())
        query_exprs[f"_{name}_is_open"] = accepted.isNull()
        passage_exprs[f"_{name}"] = access.filter_column_values(passages, name)
        filter_factories.append(
            functools.partial(scoring.ValueFilter, column=f"_{name}")
        )
    if search.as_of:
        query_exprs["moment"] = F.col(search.as_of)
        passage_exprs |= {name: F.col(name) for name in ("valid_from", "valid_to")}
        filter_factories.append(scoring.PeriodFilter)
    return query_exprs, passage_exprs, filter_factories


def get_query_principals(queries: DataFrame) -> Column:
    """Return the ``principals`` column if present, otherwise the principals claimed in filters."""
    if "principals" in queries.columns:
        return access.normalize_names("principals")
    return access.claimed_principals()


def hit_sort_order() -> list[Column]:
    """Return the sort order for hits: descending score, with ties broken by ascending id."""
    return [quantize_score(F.col("score")).desc(), F.col("id").asc()]


def merge_hits(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    """Deduplicate and rank the candidates from separate searches."""
    keys = list(search.keys)
    if search.one_per:
        candidates = top_k_per_key(
            candidates, [*keys, search.one_per], hit_sort_order(), 1
        ).drop("rank")
    if search.k is None:
        return rank_rows(
            candidates.dropDuplicates([*keys, "id"]), keys, hit_sort_order()
        )
    # Duplicate hits share a dense rank, so they can be dropped without a second shuffle.
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*hit_sort_order()))
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= search.k)
    return ranked.dropDuplicates([*keys, "rank", "id"])


def join_passage_columns(
    hits: DataFrame | sizing.SizedDataFrame, passages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the given passage columns onto hits. Passages are not shuffled if the hits are small."""
    hits = (
        hits
        if isinstance(hits, sizing.SizedDataFrame)
        else sizing.materialize_with_size(hits)
    )
    joined = skew_join(passages.select("id", *columns), hits.for_join(), "id")
    return joined.select(*hits.rows.columns, *columns)


def with_hit_lists(
    queries: DataFrame, hits: DataFrame, keys: Sequence[str], **list_columns: str
) -> DataFrame:
    """Collect hit columns into per-query arrays in rank order. Queries without hits get empty arrays.

    For example, ``chunks="chunk"`` adds a ``chunks`` array of the hits' ``chunk`` values.
    """
    ranked = F.sort_array(F.collect_list(F.struct("rank", *list_columns.values())))
    hits_by_query = hits.groupBy(*keys).agg(ranked.alias("_hits"))
    columns = {
        name: F.coalesce(f"_hits.{source}", F.array())
        for name, source in list_columns.items()
    }
    return (
        queries.join(hits_by_query, list(keys), "left")
        .withColumns(columns)
        .drop("_hits")
    )


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
