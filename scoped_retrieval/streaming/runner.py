"""Starts streaming queries that process micro-batches with batch DataFrame code."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.sources import files

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTING = threading.Lock()


def once_each(
    log: DataFrame, key: str, event_time: str, max_lateness: str | None
) -> DataFrame:
    """Deduplicate a stream by ``key``.

    A ``max_lateness`` such as ``"7 days"`` sets a watermark on ``event_time``: later rows are
    dropped, and this and downstream stateful operators evict older state.
    """
    if max_lateness is None:
        return log.dropDuplicates([key])
    return log.withWatermark(event_time, max_lateness).dropDuplicates([key, event_time])


def start(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``on_batch(df, batch_id)`` per micro-batch, resuming from the checkpoint in ``folder``.

    By default the query processes all available data and stops. With a trigger interval such as
    ``every="1 minute"`` it keeps running.

    Each batch is staged to Parquet before processing. This updates streaming state exactly once no
    matter how often the rows are reused, and lets ``on_batch`` run with adaptive query execution,
    which is disabled for streaming queries.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with files.scratch_scope():
            staging_path = files.new_scratch_folder(spark)
            batch_df.write.parquet(staging_path)
            on_batch(spark.read.schema(stream.schema).parquet(staging_path), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _STARTING, _default_state_store_conf(spark):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@contextlib.contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies at startup."""
    num_state_partitions = str(spark.sparkContext.defaultParallelism)
    defaults = _STATE_DEFAULTS | {"spark.sql.shuffle.partitions": num_state_partitions}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
