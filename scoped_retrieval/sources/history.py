"""Full version history of all chunks, used for point-in-time restores of the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.sources import files
from scoped_retrieval.sources.versions import VersionLog


class HistoryStore:
    """Stores change feed rows in a single Parquet folder that each write replaces in full."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = VersionLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any history has been stored."""
        return self.versions.count() > 0

    def read(self) -> DataFrame:
        """Read all rows of the current version."""
        return self.spark.read.parquet(self.versions.current()["rows"])

    def store(self, rows: DataFrame) -> None:
        """Write ``rows`` and commit them as the current version once the write completes."""
        folder = self.versions.new_folder()
        rows.write.parquet(folder)
        self.versions.publish({"rows": folder})

    def erase_superseded(self) -> list[str]:
        """Delete this run's superseded or uncommitted folders; return those from earlier runs."""
        stale_folders = set(self.versions.data_folders()) - {
            self.versions.current()["rows"]
        }
        return files.remove_owned_folders(self.spark, stale_folders)
