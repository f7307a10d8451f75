"""Joins and window operations that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoped_retrieval.plans import sizing


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Neither holds next to an aggregation on
    the same key. Adding the key's hash to the join keys forces a dedicated shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Inner join by salting the left side and replicating the right side ``num_salts`` times.

    Use this when the join output is skewed even though the inputs look balanced to AQE.
    """
    salted_df = left.withColumn(
        "_salt", F.pmod(F.hash(*left.columns), F.lit(num_salts))
    )
    replicated_df = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    if not left.isStreaming:
        # An explicit partition count stops AQE from coalescing small inputs into one partition.
        num_partitions = left.sparkSession.sparkContext.defaultParallelism
        salted_df, replicated_df = (
            df.repartition(num_partitions, *keys, "_salt")
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> sizing.SizedDataFrame:
    """Return the keys whose join output exceeds the per-task limit, with the ``tasks`` needed."""
    left_counts = left.groupBy(*keys).agg(F.count("*").cast("double").alias("_lefts"))
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("_rights"))
    max_task_rows = sizing.limit(left.sparkSession, sizing.TASK_ROWS)
    num_tasks = F.ceil(F.col("_lefts") * F.col("_rights") / max_task_rows).alias(
        "tasks"
    )
    tasks_per_key = left_counts.join(right_counts, list(keys)).select(*keys, num_tasks)
    return sizing.materialize_with_size(tasks_per_key.filter(F.col("tasks") > 1))


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, salting each key in proportion to the number of rows it produces."""
    skewed_keys = find_skewed_keys(left, right, keys)
    if skewed_keys.count == 0:
        return skew_join(left, right, keys)
    num_salts = F.least(
        F.coalesce("tasks", F.lit(1)), F.lit(_get_shuffle_partitions(left))
    )
    salted_df, replicated_df = (
        df.join(skewed_keys.for_join(), list(keys), "left")
        .withColumn("_salt", salt)
        .drop("tasks")
        for df, salt in [
            (left, F.pmod(F.xxhash64(*_get_hashable_columns(left)), num_salts)),
            (right, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        ]
    )
    salted_df, replicated_df = (
        df.repartition(_get_shuffle_partitions(df), *keys, "_salt")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if "map<" not in dtype]


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank`` column.

    The literal bound lets Spark limit each key to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def reduce_duplicate_keys(
    df: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to rows with duplicate keys. It must be a no-op for unique keys.

    Duplicates are detected from the key column alone. Rows with unique keys are not shuffled
    unless the set of duplicate keys is too large to broadcast.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("_copies"))
    duplicate_keys = sizing.materialize_with_size(
        key_counts.filter(F.col("_copies") > 1).select(F.col(key).alias("_key"))
    )
    if duplicate_keys.count == 0:
        return df
    if not sizing.can_broadcast(df.sparkSession, duplicate_keys.size):
        return reduce_fn(df)
    keys_df = F.broadcast(duplicate_keys.rows)
    join_condition = F.col(key).eqNullSafe(F.col("_key"))
    unique_df, duplicates_df = (
        df.join(keys_df, join_condition, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(reduce_fn(duplicates_df))


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each key, scaling to keys with any number of rows.

    ``order_by`` must be unique within a key, and keys must not be null. Large inputs are range
    partitioned; each partition numbers its own rows and adds an offset for preceding partitions.
    """
    sized = sizing.materialize_with_size(df)
    if sized.count <= sizing.limit(df.sparkSession, sizing.TASK_ROWS):
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return sized.rows.withColumn("rank", F.row_number().over(key_window))

    sorted_df = sizing.materialize(
        sized.rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*keys, "_range", (running_count - F.col("_last")).alias("_shift"))
    )
    rank = (F.col("_place") + F.col("_shift")).cast("int")
    return sorted_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, rank.alias("rank")
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name`` with the running minimum of ``value`` per key, ordered by ``position``.

    ``position`` must be an integer, and keys must not be null. One window runs within buckets of
    ``span`` positions and a second carries the per-bucket minimums forward, so no task has to
    process an entire key. Rows at the current position are included only if ``inclusive``.
    """
    df = df.withColumns(
        {"_position": position, "_stretch": F.floor(position / span), "_value": value}
    )
    frame_start = Window.unboundedPreceding
    preceding_buckets_window = (
        Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(frame_start, -1)
    )
    preceding_min_df = (
        df.groupBy(*keys, "_stretch")
        .agg(F.min("_value").alias("_value"))
        .select(
            *keys,
            "_stretch",
            F.min("_value").over(preceding_buckets_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    bucket_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_position")
        .rangeBetween(frame_start, 0 if inclusive else -1)
    )
    return (
        df.withColumn(name, F.min("_value").over(bucket_window))
        .join(preceding_min_df, [*keys, "_stretch"], "left")
        .withColumn(name, F.least(name, "_carried"))
        .drop("_position", "_stretch", "_value", "_carried")
    )
