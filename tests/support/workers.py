"""Helpers to inspect the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS, TEXT_BYTES = 100, 100_003


def texts_with_batch_sizes(spark: SparkSession) -> DataFrame:
    """Return one partition of long texts, each with its Arrow batch size in ``batch_bytes``."""

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    text = F.concat(F.format_string("%03d", "id"), F.repeat(F.lit(" word"), 20_000))
    df = spark.range(TEXTS, numPartitions=1).withColumn("chunk", text)
    return df.withColumn("batch_bytes", batch_bytes("chunk"))


def assert_texts_intact_in_small_batches(df: DataFrame, copies: int = 1) -> None:
    lengths, batch_sizes = zip(*df.select(F.length("chunk"), "batch_bytes").collect())
    assert lengths == (TEXT_BYTES,) * TEXTS * copies
    assert max(batch_sizes) < 2 << 20
