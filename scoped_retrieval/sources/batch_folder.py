"""An append-only Parquet folder with atomic batch writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoped_retrieval.plans import sizing
from scoped_retrieval.sources import files


class BatchFolder:
    """Append-only sink with atomic, idempotent batch writes.

    Each batch is written to a staging path that readers ignore, then renamed to ``batch=<id>``.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, f"{self.folder}/batch={batch_id}")

    def add(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        """Append ``df`` as a new batch. Does nothing if ``batch_id`` is already committed."""
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        if self.has(batch_id):
            return
        staging_path = files.new_folder(f"{self.folder}/_staging")
        df.write.parquet(staging_path)
        files.publish(self.spark, staging_path, f"{self.folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not files.exists(self.spark, self.folder):
            return sizing.empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.folder)
