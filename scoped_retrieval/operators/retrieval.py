"""End-to-end retrieval: validate requests, embed queries, search and assemble answers."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed
from scoped_retrieval.indexes.vector_index import IndexSnapshot
from scoped_retrieval.operators.requests import validate_requests
from scoped_retrieval.operators.search import (
    SearchConfig,
    join_passage_columns,
    knn_join,
    with_hit_lists,
)
from scoped_retrieval.plans import sizing


def retrieve(
    requests: DataFrame,
    index: DataFrame | IndexSnapshot,
    embedder: Embedder,
    search: SearchConfig = SearchConfig(),
    trusted: Column | str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Answer each request with the permitted passages most similar to its last message.

    Adds ``hit_ids`` and ``chunks`` in rank order. An invalid request gets an ``error`` instead and
    never fails the job. Request keys must be unique, and ``index`` must have been built with
    ``embedder``. ``trusted`` and ``role`` are passed to
    :func:`~scoped_retrieval.operators.requests.validate_requests`. For an ``IndexSnapshot``, the
    search is pruned to buckets that the requests' principals can read, and chunk text is loaded
    only from buckets that contain hits.

    This is row-level filtering only. It does not authenticate callers or protect the index files.
    """
    is_snapshot = isinstance(index, IndexSnapshot)
    columns = index.stored.columns if is_snapshot else index.columns
    known_filters = [name for name in search.filter_columns if name in columns]
    search = dataclasses.replace(search, filter_columns=known_filters)
    validated = validate_requests(requests, known_filters, trusted, role)
    is_valid = F.col("error").isNull()

    queries = validated.filter(is_valid).select(
        *search.keys, "query", "principals", "filters"
    )
    principals = queries.select(F.explode("principals").alias("principal"))
    queries = sizing.spread(queries).withColumn(
        "embedding", embed("query", embedder, packed=True)
    )
    passages = index.readable_by(principals) if is_snapshot else index
    knn_config = dataclasses.replace(
        search, carry=["reader_set"] if is_snapshot else []
    )
    matches = sizing.materialize_with_size(
        knn_join(queries, passages, embedder.dimension, knn_config)
    )
    hits = join_passage_columns(
        matches, index.beside(matches.rows) if is_snapshot else index, ["chunk"]
    )

    answers = with_hit_lists(validated, hits, search.keys, hit_ids="id", chunks="chunk")
    return answers.select(
        *requests.columns,
        F.when(is_valid, F.col("hit_ids")).alias("hit_ids"),
        F.when(is_valid, F.col("chunks")).alias("chunks"),
        "error",
    )
