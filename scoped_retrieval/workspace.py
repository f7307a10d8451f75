"""Resolves a deployment's settings to its tables, indexes and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.indexes.cell_index import CellIndex
from scoped_retrieval.indexes.vector_index import VectorIndex
from scoped_retrieval.settings import Settings
from scoped_retrieval.sources import catalog, files
from scoped_retrieval.sources.chunk_table import ChunkTable
from scoped_retrieval.sources.versions import VersionLog


class Workspace:
    """Provides access to a deployment's tables, indexes and output folders.

    Jobs that are given the same settings share their tables, indexes and stream checkpoints.
    Without settings the workspace is temporary: it uses a new schema and a new folder under the
    cluster's shared checkpoint directory, which isolates it from real deployments. That folder is
    removed when the application ends.
    """

    def __init__(self, spark: SparkSession, settings: Settings | None = None):
        self.spark = spark
        self.settings = settings or Settings(
            root=files.new_scratch_folder(spark),
            schema=f"trial_{uuid.uuid4().hex[:12]}",
        )

    def folder(self, name: str) -> str:
        """Return the storage path for ``name``, which is stable across runs."""
        settings = self.settings
        return (
            f"{settings.root.rstrip('/')}/{settings.catalog}/{settings.schema}/{name}"
        )

    def run_folder(self, name: str) -> str:
        """Return a unique path for this run's ``name`` output."""
        return files.new_folder(self.folder(name))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report or quarantined records to Parquet and return the saved rows."""
        return files.write_parquet(df, self.run_folder(name))

    def table_name(self, table: str) -> str:
        """Return the fully qualified table name, creating the schema if it does not exist."""
        settings = self.settings
        schema = catalog.build_qualified_name(settings.catalog, settings.schema)
        catalog.create_schema(self.spark, schema, self.folder(""))
        return f"{schema}.{catalog.build_qualified_name(table)}"

    def chunk_table(self) -> ChunkTable:
        """Return the configured chunk table, which may not exist yet."""
        table = self.settings.source_table
        file_format = self.settings.table_format
        return ChunkTable(
            self.spark, self.table_name(table), self.folder(table), file_format
        )

    def index(self, embedder: Embedder | None = None, variant: str = "") -> VectorIndex:
        """Return the configured index or a variant stored alongside it. It may not exist yet."""
        name = self.settings.index_name + (f"_{variant}" if variant else "")
        return VectorIndex(
            self.spark,
            self.folder(name),
            embedder or hashing_embedder(),
            self.settings.key_column,
            self.settings.text_column,
        )

    def cell_index(self) -> CellIndex:
        """Return the cell-partitioned index, which may not exist yet."""
        folder = self.folder(f"{self.settings.index_name}_cells")
        return CellIndex(self.spark, folder, self.settings.dimension)

    def take_version(self) -> int:
        """Reserve a commit version for a change feed produced outside the chunk table.

        The version is higher than those of the initial load, the table, the index and earlier
        external feeds, and the table's next commit will be higher still. Without this ordering,
        a sync would skip changes.
        """
        version_log = VersionLog(self.spark, self.folder("feed_versions"))
        table = self.chunk_table()
        versions = [(version_log.latest() or {"version": 1})["version"]]
        if table.exists():
            versions.append(table.recover()["version"])
        if (index_table := self.index().table).exists():
            versions.append(
                index_table.read().agg(F.max("commit_version")).first()[0] or 0
            )
        next_version = max(versions) + 1
        version_log.publish({"version": next_version})
        if table.exists():
            table.reserve(next_version)
        return next_version
