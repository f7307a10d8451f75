"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

A routing tree, built on a sample, partitions the space into cells. Each cell's rows are split into
one or more segments of bounded size, each with its own forest, so every vector is stored only once.
A query first searches one segment of its own cell. The resulting distance bound determines which
other cells to probe and how much of their forests to search.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays, batches
from scoped_retrieval.llm.forest import RandomProjectionForest
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import top_k_per_key, skew_join

_SEGMENT_KEYS = ["dimension", "cell", "part"]
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
)
_SAMPLE_ROWS_PER_CELL = 32
# Cell routing uses a single tree, so it needs a wider search margin than a full forest.
_CELL_MARGIN_FACTOR = 2.5


@dataclass(frozen=True)
class ForestIndex:
    """The cell routing tree and a materialized DataFrame with one row per segment."""

    cells: RandomProjectionForest
    segments: DataFrame


def build_index(
    df: DataFrame,
    row_id: str = "vec_id",
    vector: str = "embedding",
    trees: int = 32,
    leaf_rows: int = 32,
    segment_values: int = 1 << 20,
    sample_values: int = 1 << 22,
    seed: int = 0,
) -> ForestIndex:
    """Index every row that has an integer id and a valid vector.

    A vector is invalid if it is null, empty or zero, or has a null or non-finite component. Rows
    are deduplicated by id, keeping the minimum valid vector. A segment holds about
    ``segment_values`` components, even if many vectors are identical. The sample used to build the
    routing tree holds at most ``sample_values`` components. Empty input returns an empty index.
    """
    if trees < 1 or leaf_rows < 2:
        raise ValueError(
            "A forest needs a tree, and a leaf must have room for two rows."
        )
    points, totals = sizing.materialize_with_aggregates(
        _filter_valid_vectors(df, row_id, vector),
        count=F.count("*"),
        values=F.sum("dimension"),
    )
    avg_dim = math.ceil((totals["values"] or 1) / (totals["count"] or 1))
    target_sample_rows = (
        math.ceil((totals["values"] or 1) / segment_values) * _SAMPLE_ROWS_PER_CELL
    )
    sample = (
        points.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(min(target_sample_rows, max(1, sample_values // avg_dim)))
        .select(F.slice("vector", 1, avg_dim))
        .toArrow()
    )
    matrix = (
        _to_matrix(sample[0].combine_chunks(), avg_dim)
        if len(sample)
        else np.zeros((1, avg_dim))
    )
    routing_tree = RandomProjectionForest.grow(
        matrix, 1, _SAMPLE_ROWS_PER_CELL, np.random.default_rng(seed)
    )

    routed_points = points.withColumn("cell", _assign_cell(routing_tree))
    num_parts = F.ceil(F.sum("dimension") / segment_values).alias("parts")
    parts_per_cell = sizing.materialize_with_size(
        routed_points.groupBy("dimension", "cell").agg(num_parts)
    )

    def build_segment(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        key_values = [scalar.as_py() for scalar in key]
        vectors = _to_matrix(group["vector"].combine_chunks(), key_values[0])
        forest = RandomProjectionForest.grow(
            vectors, trees, leaf_rows, np.random.default_rng([seed, *key_values])
        )
        content = _serialize_segment(group["id"].to_numpy(), vectors, forest)
        return (
            group.select(_SEGMENT_KEYS)
            .slice(0, 1)
            .append_column("content", [[content]])
        )

    segments = (
        routed_points.join(parts_per_cell.for_join(), ["dimension", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(
            build_segment, "dimension INT, cell INT, part LONG, content BINARY"
        )
    )
    return ForestIndex(routing_tree, sizing.materialize(segments))


def search(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 10,
    reach: float = 0.5,
    query_id: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the ``rank``, ``id`` and exact ``distance`` of the top ``k`` hits per ``query_id``.

    Ties are broken by the smaller id. Queries are validated and deduplicated like indexed rows, and
    are compared only with vectors of the same dimension. ``exclude_self`` skips the row with the
    query's own id. A query with no candidates returns no rows. The number of candidates is not
    capped: a larger ``reach`` examines more of them, and setting it to the square root of the
    dimension makes the search exact.
    """
    if k < 1 or reach <= 0:
        raise ValueError("Both k and reach must be positive.")
    routing_tree = index.cells
    routing_dim = index.cells.directions.shape[2]

    def find_nearby_cells(vectors: pa.Array, max_distances: pa.Array) -> pa.Array:
        nearby_cells = [
            routing_tree.leaves_near(query, distance, max(reach, _CELL_MARGIN_FACTOR))
            for query, distance in zip(
                _to_matrix(vectors, routing_dim), max_distances.to_numpy()
            )
        ]
        return pa.array(nearby_cells, pa.list_(pa.int32()))

    def run_probes(probes: DataFrame) -> DataFrame:
        return _search_segments(
            index.segments, probes, k, reach, exclude_self, block_rows
        )

    initial_probes = sizing.materialize(
        _filter_valid_vectors(queries, query_id, vector)
        .withColumnRenamed("id", "query_id")
        .withColumns(
            {"cell": _assign_cell(routing_tree), "part": F.lit(0).cast("long")}
        )
    )
    initial_hits = sizing.materialize(
        run_probes(initial_probes.withColumn("within", F.lit(math.inf)))
    )

    kth_distance = F.when(F.count("*") == k, F.max("distance")).alias("within")
    candidate_cells = (
        initial_probes.join(
            initial_hits.groupBy("query_id").agg(kth_distance), "query_id", "left"
        )
        .withColumns(
            {"within": F.coalesce("within", F.lit(math.inf)), "home": F.col("cell")}
        )
        .withColumn(
            "cell",
            batches.sliced_udf(find_nearby_cells, "ARRAY<INT>")("vector", "within"),
        )
        .withColumn("cell", F.explode("cell"))
        .drop("part")
    )
    extra_probes = skew_join(
        candidate_cells, index.segments.select(*_SEGMENT_KEYS), ["dimension", "cell"]
    )
    extra_probes = extra_probes.filter(
        (F.col("cell") != F.col("home")) | (F.col("part") > 0)
    ).drop("home")
    hits = initial_hits.unionByName(run_probes(sizing.materialize(extra_probes)))
    top_hits = top_k_per_key(hits, ["query_id"], ["distance", "id"], k)
    return top_hits.select("query_id", "rank", "id", "distance")


def _search_segments(
    segments: DataFrame,
    probes: DataFrame,
    k: int,
    reach: float,
    exclude_self: bool,
    block_rows: int,
) -> DataFrame:
    """Return each probe's top hits in its target segment. Hot segments are replicated across tasks."""

    def search_block(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not len(segment) or not len(block):
            return _HITS_SCHEMA.empty_table()
        ids, vectors, forest = _deserialize_segment(segment["content"][0].as_py())
        query_vectors = _to_matrix(block["vector"].combine_chunks(), vectors.shape[1])
        hits = []
        for query_id, query, max_distance in zip(
            block["query_id"].to_numpy(), query_vectors, block["within"]
        ):
            exclude_mask = (ids == query_id) & exclude_self
            indices, distances = forest.nearest(
                vectors, query, k, reach, exclude_mask, max_distance.as_py()
            )
            hits.append((np.full(len(indices), query_id), ids[indices], distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
        )

    block_counts = probes.groupBy(*_SEGMENT_KEYS).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    probe_block_id = F.pmod(F.xxhash64("query_id"), F.col("blocks")).alias("block")
    replicas = segments.join(block_counts, _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, all_block_ids, "content"
    )
    salted_probes = skew_join(probes, block_counts, _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, probe_block_id, "query_id", "vector", "within"
    )
    return (
        replicas.groupBy(*_SEGMENT_KEYS, "block")
        .cogroup(salted_probes.groupBy(*_SEGMENT_KEYS, "block"))
        .applyInArrow(search_block, "query_id LONG, id LONG, distance DOUBLE")
    )


def _assign_cell(routing_tree: RandomProjectionForest) -> Column:
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            routing_tree.leaves_of(
                _to_matrix(vectors, routing_tree.directions.shape[2])
            )
        )

    return batches.sliced_udf(find_leaves, "INT")("vector")


def _filter_valid_vectors(df: DataFrame, row_id: str, vector: str) -> DataFrame:
    values = F.col("vector")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return (
        df.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
        .filter(
            F.col("id").isNotNull()
            & is_finite
            & F.exists(values, lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min(values).alias("vector"))
        .withColumn("dimension", F.array_size(values))
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    offsets = arrays.value_offsets(vectors)
    values = vectors.flatten().to_numpy()
    in_bounds = np.arange(width) < np.diff(offsets)[:, None]
    indices = offsets[:-1, None] + np.arange(width)
    return np.where(in_bounds, values.take(indices, mode="clip"), 0).astype(float)


def _serialize_segment(
    ids: np.ndarray, vectors: np.ndarray, forest: RandomProjectionForest
) -> bytes:
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    buffer = io.BytesIO()
    stored_vectors = vectors_f32 if (vectors_f32 == vectors).all() else vectors
    np.savez(buffer, ids=ids, vectors=stored_vectors, **vars(forest))
    return buffer.getvalue()


def _deserialize_segment(
    content: bytes,
) -> tuple[np.ndarray, np.ndarray, RandomProjectionForest]:
    archive = np.load(io.BytesIO(content))
    forest = RandomProjectionForest(
        archive["directions"], archive["thresholds"], archive["orders"]
    )
    return archive["ids"], archive["vectors"], forest
