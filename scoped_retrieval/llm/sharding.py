"""Partitions documents into size-balanced shards by histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by text hash and then by id hash, which randomizes the corpus order and keeps
identical texts adjacent. Spark computes the exact byte count below each candidate range boundary,
and the candidates are refined until every shard boundary is within tolerance. The documents
themselves are shuffled only once, after the boundaries are final.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays, batches
from scoped_retrieval.plans import sizing

ID_BYTES = 8

_Key = tuple[int, int]
_KEY_UPPER_BOUND = 1 << 63
_PROBES_PER_PASS = 1 << 16


class _Splitter(NamedTuple):
    """A range boundary. ``displaced`` is true if a hot key prevents it from meeting its target."""

    key: _Key
    rows_below: int
    displaced: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    tolerance: float = 0.005,
    seed: int = 0,
    task_bytes: int = 512 << 20,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive ``slot`` in that shard.

    ``size`` is the text's UTF-8 byte length (zero for null) plus eight bytes for the id. Each shard
    is within ``tolerance`` of the mean shard size, or within the largest document's size if that is
    greater. Identical texts go to the same shard unless this bound requires splitting them. If it
    requires splitting rows that also share an id (including null), the input is first materialized
    with unique row ids as a tiebreaker. Shards may be empty if the input has few or no rows.

    A shard larger than ``task_bytes`` is sorted as several key ranges. The histogram provides each
    range's row offset, so every task can assign slots independently.
    """
    if num_shards < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "There must be at least one shard, and a tolerance from 0 to below 1."
        )
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ID_BYTES
    sort_key = F.struct(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), text_col), 1).alias("major"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1).alias("minor"),
    )
    keys, stats = sizing.materialize_with_aggregates(
        docs.select(sort_key.alias("key"), size.alias("size")),
        size=F.sum("size"),
        most=F.max("size"),
    )
    total_bytes = stats["size"] or 0
    ranges_per_shard = max(1, math.ceil(total_bytes / num_shards / task_bytes))
    boundaries = _find_range_boundaries(
        keys, total_bytes, num_shards * ranges_per_shard, tolerance, stats["most"]
    )
    if any(boundary.displaced for boundary in boundaries):
        row_id_col = batches.unique_column_name(docs, "number")
        docs_with_ids = sizing.materialize(
            docs.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        sharded = assign_shards(
            docs_with_ids, num_shards, text_col, row_id_col, tolerance, seed, task_bytes
        )
        return sharded.drop(row_id_col)

    rows_below = np.array([0, *(boundary.rows_below for boundary in boundaries)])
    slot_offsets = (
        rows_below
        - rows_below[np.arange(len(rows_below)) // ranges_per_shard * ranges_per_shard]
    )
    key_col = batches.unique_column_name(docs, "key")
    range_col = batches.unique_column_name(docs, "range")
    slot_offset = F.from_json(F.lit(str(slot_offsets.tolist())), "ARRAY<LONG>")[
        F.col(range_col)
    ]
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard = F.floor(F.col(range_col) / ranges_per_shard).cast("int")
    return (
        docs.withColumns({key_col: sort_key, "size": size})
        .withColumn(
            range_col,
            _range_index([boundary.key for boundary in boundaries], F.col(key_col)),
        )
        .repartitionById(num_shards * ranges_per_shard, range_col)
        .withColumns({"shard": shard, "slot": slot_offset + index_in_range})
        .drop(key_col, range_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_range_boundaries(
    keys: DataFrame,
    total_bytes: int,
    num_ranges: int,
    tolerance: float,
    max_doc_bytes: int,
) -> list[_Splitter]:
    """Return the sorted boundaries between ``num_ranges`` key ranges of nearly equal size."""
    targets = (
        [total_bytes * i / num_ranges for i in range(1, num_ranges)]
        if total_bytes
        else []
    )
    tolerance_bytes = tolerance * total_bytes / num_ranges / 2
    probes = _interpolate_keys(
        (0, 0), (_KEY_UPPER_BOUND - 1, 0), num_ranges * _compute_fan_out(num_ranges)
    )
    boundaries = []
    while targets:
        edges = sorted({(0, 0), *probes})
        histogram = _compute_key_histogram(keys, edges[1:])
        bucket_starts = [
            *(edges[bucket] for bucket in histogram["cell"]),
            (_KEY_UPPER_BOUND, 0),
        ]
        bytes_below, rows_below = arrays.offsets_from_lengths(
            histogram["size"]
        ), arrays.offsets_from_lengths(histogram["rows"])

        unresolved, probes = [], []
        for target in targets:
            idx = int(np.searchsorted(bytes_below, target, "right")) - 1
            nearest = min(
                idx, idx + 1, key=lambda edge: abs(bytes_below[edge] - target)
            )
            min_key = histogram["min_major"][idx], histogram["min_minor"][idx]
            max_key = histogram["max_major"][idx], histogram["max_minor"][idx]
            skip_split = (
                min_key[0] == max_key[0] and histogram["size"][idx] <= max_doc_bytes
            )
            converged = (
                abs(bytes_below[nearest] - target) <= tolerance_bytes or skip_split
            )
            if converged or min_key == max_key:
                boundaries.append(
                    _Splitter(
                        bucket_starts[nearest], int(rows_below[nearest]), not converged
                    )
                )
            else:
                unresolved.append(target)
                probes += _interpolate_keys(
                    min_key, max_key, _compute_fan_out(len(targets))
                )
        targets = unresolved
    return sorted(boundaries)


def _compute_fan_out(num_targets: int) -> int:
    return min(64, max(4, _PROBES_PER_PASS // num_targets))


def _interpolate_keys(min_key: _Key, max_key: _Key, steps: int) -> list[_Key]:
    """Return evenly spaced keys covering the range, splitting by id only within one text hash."""

    def linspace(low: int, high: int) -> list[int]:
        return [low + (high + 1 - low) * step // steps for step in range(steps + 1)]

    if min_key[0] < max_key[0]:
        return [(major, 0) for major in linspace(min_key[0], max_key[0])]
    return [(min_key[0], minor) for minor in linspace(min_key[1], max_key[1])]


def _compute_key_histogram(
    keys: DataFrame, probes: Sequence[_Key]
) -> dict[str, list[int]]:
    """Return the bytes, row count and min/max key fields of each non-empty bucket between probes."""
    min_max_aggs = [
        agg_fn(f"key.{field}").alias(f"{agg_fn.__name__}_{field}")
        for agg_fn in (F.min, F.max)
        for field in ("major", "minor")
    ]
    buckets = keys.withColumn("cell", _range_index(probes, F.col("key"))).groupBy(
        "cell"
    )
    histogram = buckets.agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), *min_max_aggs
    )
    return histogram.toArrow().sort_by("cell").to_pydict()


def _range_index(boundaries: Sequence[_Key], key: Column) -> Column:
    """Return a key's range index: the number of sorted boundaries less than or equal to it."""
    edges = _to_sortable_bytes(np.array(boundaries, np.uint64).reshape(-1, 2))

    @F.arrow_udf("int")
    def key_range(major: pa.Array, minor: pa.Array) -> pa.Array:
        keys = _to_sortable_bytes(np.column_stack([major, minor]))
        return pa.array(np.searchsorted(edges, keys, "right"), pa.int32())

    return key_range(key["major"], key["minor"])


def _to_sortable_bytes(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(">u8").view("S16").ravel()
