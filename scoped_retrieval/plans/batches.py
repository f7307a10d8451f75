"""Limit the size of the Arrow batches that Spark sends to Python workers."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 1 MB for queries that run within this context.

    A Python worker holds an entire batch in memory, which by default is thousands of texts. If the
    session already configures this limit, it is left unchanged.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    try:
        yield
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
