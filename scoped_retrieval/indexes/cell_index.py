"""An inverted file (IVF) index, partitioned by cell so that searches can prune most partitions."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoped_retrieval.functions.vectors import from_matrix, is_valid_vector, to_matrix
from scoped_retrieval.operators.changes import get_latest_index_entries, is_newer_than
from scoped_retrieval.operators.clustering import IvfCells, fit_centroids
from scoped_retrieval.plans import sizing
from scoped_retrieval.sources.versions import VersionLog

# Partition for rows without a cell: invalid vectors and tombstones.
_NO_CELL = -1


class CellIndex:
    """Stores passages in one partition per cell, along with the centroids that define the cells.

    Adds ``cell`` and ``distance`` columns. Tombstones and rows without a valid ``embedding`` have
    neither; they go in a separate partition so their versions still supersede late changes.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: int):
        self.spark = spark
        self.dimension = dimension
        self.versions = VersionLog(spark, folder)
        self._centres: dict[str, np.ndarray] = {}
        self._last_scan: tuple[list[str], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether a committed index exists."""
        return self.versions.count() > 0

    def create(self, passages: DataFrame, seed: int = 0) -> None:
        """Fit centroids to the passages and write both, replacing any existing index."""
        valid_passages = passages.filter(is_valid_vector("embedding", self.dimension))
        centroids = fit_centroids(valid_passages, self.dimension, seed)
        centroid_folder = self.versions.new_folder()
        centroid_table = pa.table(
            {"cell": np.arange(len(centroids)), "centre": from_matrix(centroids)}
        )
        self.spark.createDataFrame(centroid_table).coalesce(1).write.parquet(
            centroid_folder
        )

        entries = self._placed(
            sizing.spread(passages).withColumn("deleted", F.lit(False)), centroids
        )
        manifest = {"schema": entries.schema.jsonValue(), "centres": centroid_folder}
        self.versions.publish(manifest | {"cells": self._write(entries)})

    def centres(self) -> np.ndarray:
        """Return the stored centroids, one row per cell."""
        folder = self.versions.current()["centres"]
        if folder not in self._centres:
            centroids = self.spark.read.schema(
                "cell LONG, centre ARRAY<DOUBLE>"
            ).parquet(folder)
            self._centres = {
                folder: to_matrix(
                    centroids.toArrow().sort_by("cell")["centre"].combine_chunks()
                )
            }
        return self._centres[folder]

    def entries(self) -> DataFrame:
        """Return all stored rows, including those without a cell."""
        manifest = self.versions.current()
        return self._scan(manifest, map(int, manifest["cells"]))

    def read(self, cells: Iterable[int] | None = None) -> DataFrame:
        """Return searchable rows, scanning only the given cells' partitions (default: all)."""
        manifest = self.versions.current()
        cells = map(int, manifest["cells"]) if cells is None else cells
        return self._scan(manifest, set(cells) - {_NO_CELL}).drop("deleted")

    def sync(self, changes: DataFrame) -> None:
        """Apply a change feed, rewriting only the affected cell partitions."""
        manifest = self.versions.current()
        entries = self._scan(manifest, map(int, manifest["cells"]))
        data_columns = entries.drop(
            "id", "commit_version", "deleted", "cell", "distance"
        ).columns
        feed = get_latest_index_entries(changes, data_columns)
        stored = entries.select(
            "id", F.struct("commit_version", _cell_partition_key()).alias("_stored")
        )
        is_newer = is_newer_than(F.col("_stored.commit_version"))
        newer_changes = feed.join(stored, "id", "left").filter(is_newer)
        # Safe to collect: the sets of cell IDs are bounded by the number of centroids.
        updates, cells = sizing.materialize_with_aggregates(
            self._placed(newer_changes, self.centres()),
            entered=F.collect_set(_cell_partition_key()),
            left=F.collect_set("_stored.cell_folder"),
        )
        affected_cells = {*cells["entered"], *cells["left"]}
        if not affected_cells:
            return
        unchanged = self._scan(manifest, affected_cells).join(
            sizing.materialize_with_size(updates.select("id")).for_join(),
            "id",
            "left_anti",
        )
        new_paths = self._write(unchanged.unionByName(updates.drop("_stored")))
        retained_paths = {
            cell: path
            for cell, path in manifest["cells"].items()
            if int(cell) not in affected_cells
        }
        self.versions.publish(manifest | {"cells": retained_paths | new_paths})

    def _placed(self, df: DataFrame, centroids: np.ndarray) -> DataFrame:
        assignment = IvfCells(self.spark, centroids).assign("embedding")
        return df.withColumn("_placement", assignment).select(
            *df.columns, "_placement.*"
        )

    def _write(self, entries: DataFrame) -> dict[str, str]:
        """Write rows partitioned by cell and return the paths. Skewed cells span several files."""
        folder = self.versions.new_folder()
        observation = Observation()
        (
            entries.select("*", _cell_partition_key())
            .hint("rebalance", "cell_folder")
            .observe(observation, F.collect_set("cell_folder").alias("cells"))
            .write.partitionBy("cell_folder")
            .parquet(folder)
        )
        return {
            str(cell): f"{folder}/cell_folder={cell}"
            for cell in observation.get["cells"]
        }

    def _scan(self, manifest: dict, cells: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = sorted(
            manifest["cells"][str(cell)]
            for cell in cells
            if str(cell) in manifest["cells"]
        )
        if not paths:
            return sizing.empty(self.spark, schema)
        # Partitions are immutable, so reuse the last scan to avoid listing the same files again.
        if self._last_scan is None or self._last_scan[0] != paths:
            self._last_scan = paths, self.spark.read.schema(schema).parquet(*paths)
        return self._last_scan[1]


def _cell_partition_key() -> Column:
    return F.coalesce("cell", F.lit(_NO_CELL)).alias("cell_folder")
