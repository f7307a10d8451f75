"""Tree aggregation of per-partition matrices, used for model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_VALUES = 1 << 17
_FAN_IN = 64
_COLLECTED_BYTES = 32 << 20
_BLOCKS = "start LONG, part LONG, values BINARY"


def tree_sum(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum ``map_fn`` over all batches of ``rows``, with the shape and dtype of ``zero_value``.

    Partial sums are split into blocks and tree-reduced until they are small enough to collect or
    only one matrix remains. ``rows`` should be a plain scan, as its partitions are counted first.
    """
    size, dtype = zero_value.size, zero_value.dtype

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            total += map_fn(batch).ravel()
        for start in range(0, size, _BLOCK_VALUES):
            values = total[start : start + _BLOCK_VALUES].tobytes()
            yield pa.record_batch(
                {"start": [start], "part": [partition_id], "values": [values]}
            )

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer(), dtype) for values in group["values"]
        )
        return group.slice(0, 1).set_column(2, "values", [[total.tobytes()]])

    blocks_df = rows.mapInArrow(sum_partition, _BLOCKS)
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > 1 and num_partials * zero_value.nbytes > _COLLECTED_BYTES:
        num_partials = math.ceil(num_partials / _FAN_IN)
        regrouped_df = blocks_df.withColumn("part", F.col("part") % num_partials)
        blocks_df = regrouped_df.groupBy("start", "part").applyInArrow(
            sum_blocks, _BLOCKS
        )

    total = np.zeros(size, dtype)
    for start, _, values in blocks_df.collect():
        total[start : start + _BLOCK_VALUES] += np.frombuffer(values, dtype)
    return total.reshape(zero_value.shape)
