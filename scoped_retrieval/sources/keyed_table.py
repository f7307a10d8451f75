"""A merge-on-read Parquet table optimized for frequent small upserts."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoped_retrieval.plans import sizing
from scoped_retrieval.sources.versions import VersionLog

# Compact a bucket once the total rows written to its patches exceed this fraction of its base.
COMPACTION_RATIO = 0.5
# Rebucket the table once its buckets exceed their target size by this factor.
_BUCKET_OVERFLOW_FACTOR = 4
# Shuffle-free compactions add files to a bucket, so shuffle to consolidate them after this many.
_MAX_IN_PLACE_COMPACTIONS = 3


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """An immutable version of a :class:`KeyedTable`, unaffected by later writes.

    ``bases`` and ``patches`` map each bucket ID, as a string, to its path and size statistics.
    """

    table: KeyedTable
    schema: dict
    properties: dict
    buckets: int
    bases: dict[str, dict]
    patches: dict[str, dict]

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromJson(self.schema).names

    def rows(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the given buckets (default: all) with patches applied. Other buckets are pruned."""
        buckets = set(self.bases | self.patches if buckets is None else buckets)
        patched = buckets & self.patches.keys()
        if not patched:
            return self.scan(self.bases, buckets)
        patch_df = self.scan(self.patches, patched)
        keys_df = patch_df.select(self.table.keys)
        if sizing.can_broadcast(
            patch_df.sparkSession, _sum_bucket_sizes(self.patches, patched, "key_bytes")
        ):
            keys_df = F.broadcast(keys_df)
        merged_df = _upsert_rows(self.scan(self.bases, patched), patch_df, keys_df)
        unpatched = buckets - patched
        return (
            merged_df.unionByName(self.scan(self.bases, unpatched))
            if unpatched
            else merged_df
        )

    def buckets_of(self, rows: DataFrame) -> set[str]:
        """Return the IDs of the buckets that ``rows`` hash to, based on the bucketing columns."""
        if self.buckets == 1:
            return {"0"}
        bucket_ids_df = rows.select(self.table.bucket(self.buckets)).distinct()
        return {str(bucket_id) for (bucket_id,) in bucket_ids_df.collect()}

    def scan(self, manifest: dict[str, dict], buckets: Iterable[str]) -> DataFrame:
        """Read the given buckets from ``manifest`` (``bases`` or ``patches``) without merging."""
        schema = StructType.fromJson(self.schema)
        spark = self.table.spark
        paths = sorted(
            manifest[bucket]["path"] for bucket in buckets if bucket in manifest
        )
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else sizing.empty(spark, schema)
        )


class KeyedTable:
    """A table with one row per key, in buckets of a large base and a small patch of newer rows.

    Rows are bucketed by a hash of the key, or of the subset of key columns in ``placed_by``. An
    upsert rewrites only the patches of the affected buckets, and each bucket's patch is compacted
    into its base once its write cost passes a threshold. Properties are small JSON values that are
    committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        placed_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.placed_by = list(placed_by or keys)
        self.versions = VersionLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.count() > 0

    def properties(self) -> dict:
        """Return the current properties, or an empty dict if the table doesn't exist."""
        return (self.versions.latest() or {}).get("properties", {})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version."""
        return Snapshot(self, **self.versions.current())

    def bucket(self, num_buckets: int) -> Column:
        """Return an expression that hashes each row to one of ``num_buckets`` buckets."""
        return F.pmod(F.xxhash64(*self.placed_by), F.lit(num_buckets)).alias("bucket")

    def read(self, schema_if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If a schema is given, a missing table is read as empty."""
        if schema_if_absent is not None and not self.exists():
            return sizing.empty(self.spark, schema_if_absent)
        return self.snapshot().rows()

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Left join each row to its existing table row, as a nullable ``stored`` struct column.

        Keys must be unique and non-null. Only the matching buckets are read, and they are not
        shuffled unless there are too many keys to broadcast.
        """
        rows, keys_df = sizing.materialize_with_keys(rows, self.keys)
        snapshot = self.snapshot()
        stored_df = snapshot.rows(snapshot.buckets_of(rows)).join(
            keys_df, self.keys, "left_semi"
        )
        stored_struct = F.struct(stored_df.drop(*self.keys).columns).alias("stored")
        return rows.join(stored_df.select(*self.keys, stored_struct), self.keys, "left")

    def replace(self, rows: DataFrame, expected_rows: int = 0, **properties) -> None:
        """Overwrite the table with ``rows`` and ``properties``.

        If the row count far exceeds ``expected_rows``, the data is rewritten into more buckets.
        """
        num_buckets = self._buckets_for(expected_rows)
        bases = self._write(rows, num_buckets)
        self._publish(
            Snapshot(self, rows.schema.jsonValue(), properties, num_buckets, bases, {})
        )

    def upsert(self, rows: DataFrame, **properties) -> None:
        """Upsert ``rows``, which must have unique keys, and update the given properties."""
        if not self.exists():
            self.replace(rows, **properties)
            return
        current = self.snapshot()
        rows = rows.to(StructType.fromJson(current.schema).toNullable())
        if current.patches:
            rows = sizing.materialize(rows)
            existing_patch_df = current.scan(current.patches, current.buckets_of(rows))
            rows = _upsert_rows(existing_patch_df, rows, rows.select(self.keys))
        new_patches = self._write(rows, current.buckets)
        buckets_to_compact = set()
        for bucket, patch in new_patches.items():
            patch["cost"] = patch["rows"] + _sum_bucket_sizes(
                current.patches, [bucket], "cost"
            )
            if patch["cost"] > COMPACTION_RATIO * _sum_bucket_sizes(
                current.bases, [bucket], "rows"
            ):
                buckets_to_compact.add(bucket)
        updated = dataclasses.replace(
            current,
            properties=current.properties | properties,
            patches=current.patches | new_patches,
        )
        self._publish(self._folded(updated, buckets_to_compact))

    def set_properties(self, **properties) -> None:
        """Update the given properties without modifying any rows."""
        metadata = self.versions.current()
        self.versions.publish(
            metadata | {"properties": metadata["properties"] | properties}
        )

    def compact(self) -> None:
        """Merge all patches into their bases, so no current file contains a superseded row."""
        snapshot = self.snapshot()
        self._publish(self._folded(snapshot, snapshot.patches.keys()))

    def _folded(self, snapshot: Snapshot, buckets: Collection[str]) -> Snapshot:
        """Compact buckets, avoiding a shuffle where possible by grouping them to broadcast keys."""
        compaction_counts = {
            bucket: snapshot.bases.get(bucket, {}).get("folds", 0) for bucket in buckets
        }
        broadcast_groups = []
        group_bytes = 0
        shuffle_buckets = []
        for bucket in sorted(buckets):
            key_bytes = snapshot.patches[bucket]["key_bytes"]
            if compaction_counts[
                bucket
            ] >= _MAX_IN_PLACE_COMPACTIONS or not sizing.can_broadcast(
                self.spark, key_bytes
            ):
                shuffle_buckets.append(bucket)
            elif broadcast_groups and sizing.can_broadcast(
                self.spark, group_bytes + key_bytes
            ):
                broadcast_groups[-1].append(bucket)
                group_bytes += key_bytes
            else:
                broadcast_groups.append([bucket])
                group_bytes = key_bytes
        bases = dict(snapshot.bases)
        if shuffle_buckets:
            bases |= self._write(snapshot.rows(shuffle_buckets), snapshot.buckets)
        for group in broadcast_groups:
            for bucket, base in self._write(
                snapshot.rows(group), snapshot.buckets, gather=False
            ).items():
                bases[bucket] = base | {"folds": compaction_counts[bucket] + 1}
        patches = {
            bucket: snapshot.patches[bucket]
            for bucket in snapshot.patches.keys() - buckets
        }
        return dataclasses.replace(snapshot, bases=bases, patches=patches)

    def _publish(self, snapshot: Snapshot) -> None:
        row_count = _sum_bucket_sizes(snapshot.bases, snapshot.bases, "rows")
        if self._buckets_for(row_count) > _BUCKET_OVERFLOW_FACTOR * snapshot.buckets:
            self.replace(snapshot.rows(), row_count, **snapshot.properties)
        else:
            self.versions.publish(
                {k: v for k, v in vars(snapshot).items() if k != "table"}
            )

    def _buckets_for(self, rows: int) -> int:
        return max(1, math.ceil(rows / sizing.limit(self.spark, sizing.BUCKET_ROWS)))

    def _write(
        self, rows: DataFrame, num_buckets: int, gather: bool = True
    ) -> dict[str, dict]:
        """Write rows partitioned by bucket and return each bucket's path and size statistics.

        Skewed buckets are split across several files. Pass ``gather=False`` to skip the rebalance
        shuffle when the rows are read directly from their buckets' files.
        """
        folder = self.versions.new_folder()
        key_bytes = sizing.total_bytes(rows.select(self.keys).schema)
        size_metrics = F.count("*").alias("rows"), key_bytes.alias("key_bytes")
        if num_buckets == 1:
            rows.observe(observation := Observation(), *size_metrics).write.parquet(
                folder
            )
            return (
                {"0": {"path": folder, **observation.get}}
                if observation.get["rows"]
                else {}
            )

        bucketed_df = rows.select("*", self.bucket(num_buckets))
        partitioned_df = (
            bucketed_df.hint("rebalance", "bucket") if gather else bucketed_df
        )
        sorted_df = partitioned_df.sortWithinPartitions("bucket", *self.keys)
        sorted_df.write.partitionBy("bucket").parquet(folder)
        written_df = self.spark.read.schema(bucketed_df.schema).parquet(folder)
        return {
            str(bucket): {
                "path": f"{folder}/bucket={bucket}",
                "rows": row_count,
                "key_bytes": num_bytes,
            }
            for bucket, row_count, num_bytes in written_df.groupBy("bucket")
            .agg(*size_metrics)
            .collect()
        }


def _sum_bucket_sizes(
    manifest: dict[str, dict], buckets: Iterable[str], metric: str
) -> int:
    return sum(manifest[bucket][metric] for bucket in buckets if bucket in manifest)


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, update_keys_df: DataFrame
) -> DataFrame:
    join_conditions = [
        F.col(f"older.{key}").eqNullSafe(F.col(f"newer.{key}"))
        for key in update_keys_df.columns
    ]
    unchanged_df = existing_df.alias("older").join(
        update_keys_df.alias("newer"), join_conditions, "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
