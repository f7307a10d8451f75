"""The chunk table and its change feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.batches import small_batches
from scoped_retrieval.plans.skew import skew_join
from scoped_retrieval.sources import catalog, files
from scoped_retrieval.sources.versions import VersionLog

logger = logging.getLogger(__name__)

# Partition ID = version of the inserting commit * _PARTITIONS_PER_COMMIT + writer task index.
PARTITION_COLUMN = "table_part"
_PARTITIONS_PER_COMMIT = 10_000

_FEED_COLUMNS = ("change_type", "committed_at")


class ChunkTable:
    """A catalog table of chunks that records every change in a change feed.

    The feed is a folder with one subfolder of Parquet files per commit. It has the table's columns
    plus ``change_type`` and ``committed_at``; both table and feed include ``commit_version``.

    Rows are partitioned on ingestion, without a shuffle, and only compaction moves an ID to another
    partition. A merge rewrites only partitions containing a changed ID and swaps each atomically.

    The feed acts as a write-ahead log: a commit is written there before it is applied to the table.
    If a job fails in between, the table stays readable and the next write replays that commit first.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self.versions = VersionLog(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return bool(self.versions.latest())

    def version(self) -> int:
        """Return the latest commit version applied to the table."""
        return self._state()["version"]

    def first_version(self) -> int:
        """Return the version of the commit that created the table."""
        return self._state()["first_version"]

    def feed_folder(self) -> str:
        """Return the change feed's folder. A recreated table gets a new one."""
        return self._state()["feed"]

    def read(self) -> DataFrame:
        """Read the table by its qualified name."""
        self._register(self._state())
        return self.spark.table(self.name).drop(PARTITION_COLUMN)

    def changes(self, after: int | None = None) -> DataFrame:
        """Read the full change feed, or only the commits later than version ``after``."""
        state = self._state()
        if after is None:
            return self._feed_reader(state).parquet(f"{state['feed']}/*")
        logged_versions = map(int, files.list_folder(self.spark, state["feed"]))
        commit_paths = [
            self._commit(state, v)
            for v in logged_versions
            if after < v <= state["version"]
        ]
        return self._feed_reader(state).parquet(*commit_paths)

    def change_stream(self) -> DataFrame:
        """Read the change feed as a streaming DataFrame."""
        state = self._state()
        return self.spark.readStream.schema(_feed_schema(state)).parquet(
            f"{state['feed']}/*"
        )

    def drop(self) -> list[str]:
        """Drop the table and its change feed if they exist.

        Files written by the current run are deleted. Folders written by earlier runs are logged
        and returned so that a storage administrator can delete them.
        """
        if self.exists():
            self.versions.publish({})
        catalog.drop_table(self.spark, self.name)
        feed_root = f"{self.versions.folder}/changes"
        feed_folders = [
            f"{feed_root}/{name}" for name in files.list_folder(self.spark, feed_root)
        ]
        if remaining_folders := files.remove_owned_folders(
            self.spark, feed_folders + self.versions.data_folders()
        ):
            logger.warning(
                "Texts of the dropped table %s remain in %s",
                self.name,
                remaining_folders,
            )
        return remaining_folders

    def create(self, chunks: DataFrame, batches: dict[str, int] | None = None) -> None:
        """Create or replace the table from ``chunks``, logging them as inserts in a new feed.

        Existing ``commit_version`` values are preserved, and later commits continue from the highest.
        """
        version = 1
        if "commit_version" in chunks.columns:
            version = chunks.agg(F.max("commit_version")).first()[0] or 0
        else:
            chunks = chunks.withColumn("commit_version", F.lit(version).cast("long"))
        state = {
            "schema": chunks.schema.jsonValue(),
            "feed": files.new_folder(f"{self.versions.folder}/changes"),
            "first_version": version,
            "version": version,
            "batches": batches or {},
            "parts": {},
        }
        self._apply(self._log(chunks.withColumn("change_type", F.lit("insert")), state))

    def append(self, chunks: DataFrame, batches: dict[str, int] | None = None) -> None:
        """Append ``chunks`` as inserts, matching columns by name, without rewriting existing files.

        Streaming writers pass ``{stream_name: batch_id}``; already committed batches are skipped.
        """
        if not self.exists():
            self.create(chunks, batches)
            return
        state = self.recover()
        batches = batches or {}
        if any(
            batch_id <= state["batches"].get(stream, -1)
            for stream, batch_id in batches.items()
        ):
            return
        state["batches"] |= batches
        self._add_commit(chunks.withColumn("change_type", F.lit("insert")), state)

    def merge(self, changes: DataFrame) -> None:
        """Upsert and delete by ``id``. ``changes`` must contain full rows plus ``change_type``.

        No commit is created if ``changes`` is empty.
        """
        self._add_commit(changes, self.recover())

    def partition_sizes(self) -> DataFrame:
        """Return the row count of each partition in a ``rows`` column."""
        self._register(self._state())
        return (
            self.spark.table(self.name)
            .groupBy(PARTITION_COLUMN)
            .agg(F.count("*").alias("rows"))
        )

    def compact(self, part_rows: int) -> None:
        """Compact partitions below half of ``part_rows`` into ones of about ``part_rows`` or more.

        Other partitions are not rewritten. The data is unchanged, so nothing is added to the feed
        and indexes have nothing to embed. Does nothing with fewer than two small partitions.
        """
        state = self.recover()
        # Safe to collect: at most one row per partition, and the state already lists them all.
        small_partitions = dict(
            self.partition_sizes().filter(2 * F.col("rows") < part_rows).collect()
        )
        if len(small_partitions) < 2:
            return
        state["version"] += 1
        num_partitions = min(
            max(1, sum(small_partitions.values()) // part_rows), _PARTITIONS_PER_COMMIT
        )
        partition_id = state["version"] * _PARTITIONS_PER_COMMIT + F.pmod(
            F.xxhash64("id"), F.lit(num_partitions)
        )
        df = self.spark.table(self.name).filter(
            F.col(PARTITION_COLUMN).isin(*small_partitions)
        )
        self._switch(
            df.withColumn(PARTITION_COLUMN, partition_id).hint(
                "rebalance", PARTITION_COLUMN
            ),
            list(small_partitions),
            state,
        )

    def reserve(self, version: int) -> None:
        """Advance the table version to at least ``version``, which an external feed has used."""
        state = self.recover()
        self.versions.publish(state | {"version": max(state["version"], version)})

    def recover(self) -> dict:
        """Replay any commit that an interrupted job left in the feed, and return the table state."""
        state = self._state()
        self._register(state)
        pending_state_path = f"{self._commit(state, state['version'] + 1)}/_state.json"
        if files.exists(self.spark, pending_state_path):
            state = self._apply(files.read_metadata(self.spark, pending_state_path))
        return state

    def _add_commit(self, changes: DataFrame, state: dict) -> None:
        state["version"] += 1
        versioned_df = changes.withColumn(
            "commit_version", F.lit(state["version"]).cast("long")
        )
        if logged_state := self._log(versioned_df, state):
            self._apply(logged_state)

    def _log(self, changes: DataFrame, state: dict) -> dict | None:
        """Write a commit to the feed and return its state, or None if the commit is a no-op."""
        changes = changes.withColumn("committed_at", F.current_timestamp())
        schema = _feed_schema(state)
        if sorted(changes.columns) != sorted(schema.names):
            mismatched_columns = sorted(set(changes.columns) ^ set(schema.names))
            raise ValueError(
                f"The rows and {self.name} differ in columns {mismatched_columns}."
            )
        staging_path = self.versions.new_folder()
        observation = Observation()
        change_types = F.collect_set("change_type").alias("kinds")
        with small_batches(changes.sparkSession):
            changes.to(schema).observe(observation, change_types).write.parquet(
                staging_path
            )
        if not observation.get["kinds"] and state["version"] > state["first_version"]:
            files.remove_owned_folders(self.spark, [staging_path])
            return None
        state = state | {"only_inserts": set(observation.get["kinds"]) <= {"insert"}}
        files.write_metadata(self.spark, f"{staging_path}/_state.json", state)
        files.publish(self.spark, staging_path, self._commit(state, state["version"]))
        return state

    def _apply(self, state: dict) -> dict:
        """Apply a logged commit by writing and swapping in the partitions it adds or changes."""
        changes = self._feed_reader(state).parquet(
            self._commit(state, state["version"])
        )
        base_partition_id = F.lit(state["version"] * _PARTITIONS_PER_COMMIT).cast(
            "long"
        )
        df = changes.filter(F.col("change_type") != "delete").drop(*_FEED_COLUMNS)
        df = df.withColumn(
            PARTITION_COLUMN,
            base_partition_id + F.spark_partition_id() % _PARTITIONS_PER_COMMIT,
        )
        affected_partitions = []
        if not state["only_inserts"]:
            df, affected_partitions = self._with_neighbours(df, changes)
        return self._switch(df, affected_partitions, state)

    def _switch(
        self, df: DataFrame, affected_partitions: list[int], state: dict
    ) -> dict:
        """Write ``df`` by partition and publish the result in place of ``affected_partitions``."""
        folder = self.versions.new_folder()
        observation = Observation()
        writer = df.observe(
            observation, F.collect_set(PARTITION_COLUMN).alias("parts")
        ).write
        writer.partitionBy(PARTITION_COLUMN).format(self.file_format).save(folder)
        locations = dict.fromkeys(affected_partitions) | {
            partition_id: f"{folder}/{PARTITION_COLUMN}={partition_id}"
            for partition_id in observation.get["parts"]
        }
        partition_updates = {
            str(partition_id): [state["version"], path]
            for partition_id, path in locations.items()
        }
        state = state | {"parts": state["parts"] | partition_updates}
        self.versions.publish(state)
        self._register(state)
        return state

    def _with_neighbours(
        self, upserts_df: DataFrame, changes: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Return the upserts plus the affected partitions' unchanged rows, and the partition IDs."""
        changed_ids = changes.filter(F.col("change_type") != "insert").select("id")
        changed_ids = sizing.materialize_with_size(changed_ids).for_join()
        target_df = self.spark.table(self.name)
        matched_df, metrics = sizing.materialize_with_aggregates(
            skew_join(
                target_df.select("id", PARTITION_COLUMN), changed_ids, "id", "left_semi"
            ),
            touched=F.collect_set(PARTITION_COLUMN),
        )
        affected_df = target_df.filter(F.col(PARTITION_COLUMN).isin(metrics["touched"]))
        unchanged_df = skew_join(affected_df, changed_ids, "id", "left_anti")
        partition_by_id = matched_df.groupBy("id").agg(
            F.min(PARTITION_COLUMN).alias("_home")
        )
        assigned_df = upserts_df.join(partition_by_id, "id", "left").withColumn(
            PARTITION_COLUMN, F.coalesce("_home", PARTITION_COLUMN)
        )
        merged_df = unchanged_df.unionByName(
            assigned_df.drop("_home").hint("rebalance", PARTITION_COLUMN)
        )
        return merged_df, metrics["touched"]

    def _register(self, state: dict) -> None:
        """Sync the catalog with the partitions in ``state``, recreating the table if missing."""
        feed, _, version = catalog.get_data_version(self.spark, self.name).rpartition(
            "@"
        )
        catalog_version = int(version) if feed == state["feed"] else -1
        if catalog_version >= state["version"]:
            self.spark.catalog.refreshTable(self.name)
            return
        if catalog_version < 0:
            catalog.drop_table(self.spark, self.name)
            schema = StructType.fromJson(state["schema"])
            table_location = self.versions.new_folder()
            catalog.create_partitioned_table(
                self.spark,
                self.name,
                schema,
                PARTITION_COLUMN,
                table_location,
                self.file_format,
            )
        new_partitions = {}
        for partition_id, (write_version, location) in state["parts"].items():
            if (
                write_version
                > catalog_version
                >= int(partition_id) // _PARTITIONS_PER_COMMIT
            ):
                catalog.set_partition_location(
                    self.spark, self.name, PARTITION_COLUMN, int(partition_id), location
                )
            elif write_version > catalog_version and location:
                new_partitions[int(partition_id)] = location
        catalog.add_partitions(self.spark, self.name, PARTITION_COLUMN, new_partitions)
        catalog.set_data_version(
            self.spark, self.name, f"{state['feed']}@{state['version']}"
        )

    def _state(self) -> dict:
        state = self.versions.latest()
        if not state:
            raise FileNotFoundError(f"There is no chunk table {self.name}.")
        return state

    def _feed_reader(self, state: dict) -> DataFrameReader:
        return self.spark.read.schema(_feed_schema(state))

    @staticmethod
    def _commit(state: dict, version: int) -> str:
        return f"{state['feed']}/{version:012d}"


def _feed_schema(state: dict) -> StructType:
    table_schema = StructType.fromJson(state["schema"]).toNullable()
    return table_schema.add("change_type", StringType()).add(
        "committed_at", TimestampType()
    )
