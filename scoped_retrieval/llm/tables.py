"""Input tables for corpus preparation, each a Parquet file or directory ``<table>.parquet``.

``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, ``pages`` has
``page_id``, ``url`` and ``html``, and ``embeddings`` has ``vec_id`` and ``embedding``. Any of them
may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.plans import sizing


def read(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read all rows and columns of a table."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")


def read_repartitioned(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table for an expensive step, repartitioning it if it is too small to use all cores."""
    return sizing.spread(read(spark, input_dir, table))
