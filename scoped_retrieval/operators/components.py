"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join

_MERGE_SCHEMA = "node STRING, root STRING, order LONG"


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    ``edges`` has string endpoint columns ``a`` and ``b``. Each iteration merges the nodes connected
    within each edge partition, then rewrites the edges to use the resulting roots. Roots are chosen
    by a reseeded hash, so even a long chain shrinks by a constant fraction per iteration.
    """
    labels = nodes.withColumn("component", F.col("node"))
    rows_per_task = sizing.limit(nodes.sparkSession, sizing.TASK_ROWS)
    for seed in itertools.count():
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        undirected_edges = non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        remaining_edges = sizing.materialize_with_size(undirected_edges.distinct())
        if remaining_edges.count == 0:
            return labels
        num_partitions = math.ceil(remaining_edges.count / rows_per_task)
        hashed_edges = remaining_edges.rows.withColumns(
            {
                f"{endpoint}_order": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in "ab"
            }
        )
        if num_partitions == 1:
            # The remaining edges fit in one partition, so a local merge completes the components.
            final_roots = (
                hashed_edges.repartition(1)
                .mapInArrow(_merge_partition_components, _MERGE_SCHEMA)
                .drop("order")
            )
            return _relabel(
                labels,
                sizing.materialize_with_size(final_roots).for_join(),
                "component",
            )
        roots = sizing.materialize(
            hashed_edges.repartitionByRange(num_partitions, "a", "b")
            .mapInArrow(_merge_partition_components, _MERGE_SCHEMA)
            .groupBy("node")
            .agg(F.min_by("root", "order").alias("root"))
        )
        edges = _relabel(_relabel(remaining_edges.rows, roots, "a"), roots, "b")
        labels = sizing.materialize(_relabel(labels, roots, "component"))


def _relabel(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    joined = skew_join(df, roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _merge_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["a_order"], edges["b_order"]])

    sort_indices = np.argsort(hashes)
    a, b = np.argsort(sort_indices)[endpoints.indices].reshape(2, -1)
    root = np.arange(len(hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    node_ids = endpoints.dictionary.take(sort_indices)
    yield pa.record_batch(
        {
            "node": node_ids,
            "root": node_ids.take(root),
            "order": hashes[sort_indices][root],
        }
    )
