"""Helpers for measuring DataFrames and choosing query plans based on their size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from scoped_retrieval.sources import files

BROADCAST_BYTES = "spark.scoped_retrieval.broadcastBytes"
TILE_ROWS = "spark.scoped_retrieval.tileRows"
TASK_ROWS = "spark.scoped_retrieval.taskRows"
BUCKET_ROWS = "spark.scoped_retrieval.bucketRows"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 << 20,
    TILE_ROWS: 16_384,
    TASK_ROWS: 500_000,
    BUCKET_ROWS: 200_000,
}
_SCAN_BYTES_PER_CORE = 128 << 20
_SPREAD_BYTES_PER_TASK = 256 << 10


def limit(spark: SparkSession, setting: str) -> int:
    """Return a size limit from the session config, falling back to its default.

    Limits only affect plan selection, never results.
    """
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= limit(spark, BROADCAST_BYTES)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, where they survive executor loss."""
    return files.write_parquet(rows, files.new_scratch_folder(rows.sparkSession))


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *agg_exprs)), observation.get


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        is_broadcastable = can_broadcast(self.rows.sparkSession, self.size)
        return F.broadcast(self.rows) if is_broadcastable else self.rows


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Materialize ``rows`` and measure their count and size in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(
        rows, count=F.count("*"), size=total_bytes(rows.schema)
    )
    return SizedDataFrame(materialized_df, **metrics)


def materialize_with_keys(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` and also return their key columns, with a broadcast hint if small."""
    key_bytes = total_bytes(rows.select(keys).schema)
    materialized_df, metrics = materialize_with_aggregates(
        rows, count=F.count("*"), size=key_bytes
    )
    return (
        materialized_df,
        SizedDataFrame(materialized_df.select(keys), **metrics).for_join(),
    )


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the uncompressed size of the columns in ``schema``."""
    row_bytes = sum(
        _estimate_bytes(F.col(f"`{field.name}`"), field.dataType) for field in schema
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, MapType):
        payload_bytes = F.octet_length(F.to_json(value))
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = F.array_size(value) * (
            4 if kind.elementType == FloatType() else 8
        )
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 8


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before an expensive step.

    Spark splits scans by size, so a few megabytes would be tokenized or scored by a single task.
    An input large enough to saturate the cluster is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scan_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if not _SPREAD_BYTES_PER_TASK < scan_bytes < num_cores * _SCAN_BYTES_PER_CORE:
        return rows
    num_tasks = min(num_cores, scan_bytes // _SPREAD_BYTES_PER_TASK + 1)
    return rows if len(rows.inputFiles()) >= num_tasks else rows.repartition(num_tasks)
