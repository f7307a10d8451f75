"""Spark session configuration for steps that read, shuffle or write full documents."""

from __future__ import annotations

import contextlib
import threading
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(4 << 20),
}

_LOCK = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str | None]] = {}


@contextlib.contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small batches for wide rows and clean up shuffle files after each query.

    Intended for steps that materialize their results. The original session configuration is
    restored when the last nested or concurrent context exits.
    """
    with _LOCK:
        if not _active_scope_counts[spark]:
            _original_conf[spark] = {
                key: spark.conf.get(key, None) for key in LOW_FOOTPRINT_CONF
            }
            _apply(spark, LOW_FOOTPRINT_CONF)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _apply(spark, _original_conf.pop(spark))


def _apply(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
