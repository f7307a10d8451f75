"""Atomic commits for data stored in plain Parquet folders."""

from __future__ import annotations

import bisect

from pyspark.sql import SparkSession

from scoped_retrieval.sources import files


class VersionLog:
    """A commit log of numbered metadata files that record which folders hold the current data.

    A writer writes to new folders and then commits a version that references them. Readers use
    the latest version, so they never see a partial write, and a failed job leaves only orphaned
    folders. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def new_folder(self) -> str:
        """Return a unique data folder path for a future version to reference."""
        return files.new_folder(f"{self.folder}/data")

    def data_folders(self) -> list[str]:
        """List all data folders, including those that no version references."""
        data_root = f"{self.folder}/data"
        return [
            f"{data_root}/{name}" for name in files.list_folder(self.spark, data_root)
        ]

    def count(self) -> int:
        """Count versions by binary search, so long-running streams avoid listing a large folder."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def latest(self) -> dict | None:
        """Return the latest version's metadata, or ``None`` if the log is empty."""
        latest_version = self.count()
        return (
            files.read_metadata(self.spark, self._path(latest_version))
            if latest_version
            else None
        )

    def current(self) -> dict:
        """Return the latest version's metadata. Raises ``FileNotFoundError`` if there is none."""
        metadata = self.latest()
        if metadata is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.folder} yet.")
        return metadata

    def publish(self, metadata: dict) -> None:
        """Commit ``metadata`` as the next version."""
        staging_path = files.new_folder(f"{self.folder}/versions") + ".tmp"
        files.write_metadata(self.spark, staging_path, metadata)
        files.publish(self.spark, staging_path, self._path(self.count() + 1))

    def _is_free(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"
