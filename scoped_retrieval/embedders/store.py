"""Persistent embedding cache that avoids running an expensive model twice on the same text."""

from __future__ import annotations

import math
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed
from scoped_retrieval.functions.text import digest
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.batches import small_batches
from scoped_retrieval.plans.skew import skew_join
from scoped_retrieval.sources import files
from scoped_retrieval.sources.batch_folder import BatchFolder

_INITIAL_TEXTS_PER_CORE = 4


class EmbeddingStore:
    """Cache of one embedder's vectors, keyed by text digest.

    Embeddings are committed in batches ("instalments") that start small and double in size up to
    ``texts_per_core`` texts per cluster core. An interrupted run loses at most the batch in
    progress, and the next run embeds only the texts that are still missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        embedder: Embedder,
        texts_per_core: int = 10_000,
    ):
        self.embedder = embedder
        self.texts_per_core = texts_per_core
        embedder_dir = f"{folder}/{quote(embedder.name, safe='')}"
        self.saved = BatchFolder(
            spark, embedder_dir, "text_digest BINARY, embedding ARRAY<FLOAT>"
        )

    def embed(self, df: DataFrame, text_column: str = "chunk") -> DataFrame:
        """Add ``embedding`` and ``embedder_id`` columns, running the model only on cache misses."""
        text = F.coalesce(text_column, F.lit(""))
        keyed_df = df.drop("embedding").withColumn("text_digest", digest(text))
        with small_batches(df.sparkSession):
            keyed_df = sizing.materialize(keyed_df)
            self._fill(keyed_df.select("text_digest", text.alias("text")))
        embedded_df = skew_join(keyed_df, self.saved.read(), "text_digest").drop(
            "text_digest"
        )
        return embedded_df.withColumn("embedder_id", F.lit(self.embedder.name))

    def _fill(self, texts: DataFrame) -> None:
        spark = texts.sparkSession
        distinct_df = texts.dropDuplicates(["text_digest"])
        missing = sizing.materialize_with_size(
            distinct_df.join(self.saved.read(), "text_digest", "left_anti")
        )
        num_cores = spark.sparkContext.defaultParallelism
        missing_per_core = math.ceil(missing.count / num_cores)
        bucket = F.pmod(F.xxhash64("text_digest"), F.lit(max(missing_per_core, 1)))
        num_batches, batch_id_col = self._instalments(missing_per_core, bucket)
        pending_df = missing.rows.withColumn("instalment", batch_id_col)
        if num_batches > 1:
            # Partition by batch so that partition pruning limits each read to that batch's texts.
            folder = files.new_scratch_folder(spark)
            pending_df.hint("rebalance", "instalment").write.partitionBy(
                "instalment"
            ).parquet(folder)
            pending_df = spark.read.parquet(folder)
        for batch_id in range(num_batches):
            batch_df = pending_df.filter(F.col("instalment") == batch_id)
            repartitioned_df = batch_df.repartition(num_cores, "text_digest")
            self.saved.add(
                repartitioned_df.select(
                    "text_digest", embed("text", self.embedder).alias("embedding")
                )
            )

    def _instalments(self, missing_per_core: int, bucket: Column) -> tuple[int, Column]:
        """Return the number of batches and a column that maps each hash bucket to its batch id."""
        size = _INITIAL_TEXTS_PER_CORE
        start = 0
        num_ramp_up_batches = 0
        batch_id = F.lit(0)
        while size < self.texts_per_core and start + size < missing_per_core:
            size, start, num_ramp_up_batches = (
                2 * size,
                start + size,
                num_ramp_up_batches + 1,
            )
            batch_id += (bucket >= start).cast("int")
        full_batch_index = F.floor(
            F.greatest(bucket - start, F.lit(0)) / self.texts_per_core
        )
        return (
            num_ramp_up_batches
            + math.ceil((missing_per_core - start) / self.texts_per_core),
            batch_id + full_batch_index,
        )
