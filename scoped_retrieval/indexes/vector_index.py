"""The vector index: a copy of the chunk table with embeddings, synced by primary key."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed, embed_text_column
from scoped_retrieval.functions.access import normalize_names, no_names
from scoped_retrieval.functions.vectors import unpack_vector
from scoped_retrieval.operators.changes import (
    get_latest_index_entries,
    latest_versions,
    is_newer_than,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.batches import small_batches
from scoped_retrieval.plans.skew import reduce_duplicate_keys
from scoped_retrieval.sources import files
from scoped_retrieval.sources.chunk_table import ChunkTable
from scoped_retrieval.sources.keyed_table import KeyedTable, Snapshot

_RESERVED_COLUMNS = (
    "id",
    "commit_version",
    "deleted",
    "embedding",
    "embedder_id",
    "reader_set",
)
_DIRECTORY_SCHEMA = "principal STRING, reader_set LONG"
_DIRECTORY_PARTITIONS = 16


class InvalidKeyError(ValueError):
    """The key column is not a valid primary key."""


class EmbedderMismatchError(ValueError):
    """The index was built with a different embedder."""


class SourceMismatchError(ValueError):
    """The index was not built from the chunk table it is being synced with."""


@dataclass(frozen=True)
class IndexInfo:
    """Index summary: live row count, vector dimension, embedder ID and completed sync count."""

    rows: int
    dimension: int
    embedder_id: str
    syncs: int


@dataclass(frozen=True)
class IndexSnapshot:
    """An immutable snapshot of an index, with packed vectors. Later syncs don't affect it."""

    stored: Snapshot

    @property
    def syncs(self) -> int:
        """The number of syncs applied as of this snapshot."""
        return self.stored.properties["syncs"]

    def entries(self) -> DataFrame:
        """Return one row per ID, including tombstones for deleted rows."""
        return self.stored.rows().filter(~_is_move_tombstone())

    def live_rows(self, buckets: set[str] | None = None) -> DataFrame:
        """Return the searchable rows in the given buckets (default: all)."""
        return self.stored.rows(buckets).filter(~F.col("deleted")).drop("deleted")

    def readable_by(self, principals: DataFrame) -> DataFrame:
        """Return all live rows in buckets where any given ``principal`` may have read access."""
        if not self.stored.properties["directory"]:
            return self.live_rows()
        distinct_principals = sizing.materialize_with_size(
            principals.select("principal").distinct()
        ).for_join()
        directory = _read_directory(
            principals.sparkSession, self.stored.properties["directory"]
        )
        return self.beside(
            directory.join(distinct_principals, "principal", "left_semi")
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Return all live rows in the buckets that contain any ``reader_set`` in ``df``."""
        return self.live_rows(self.stored.buckets_of(df))


class VectorIndex:
    """A keyed copy of a chunk table with an ``embedding`` of each text.

    The key is stored as ``id`` and the text as ``chunk``, regardless of the source column names. A
    deleted row leaves a versioned tombstone so that a late-arriving change cannot restore it.

    Rows with the same readers share a ``reader_set`` and therefore a bucket. A directory maps each
    principal to its reader sets, so a search scans only buckets with rows its users can read. The
    directory may contain stale entries and is used only for pruning, never for access control.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        embedder: Embedder,
        key_column: str = "id",
        text_column: str = "chunk",
    ):
        self.embedder = embedder
        self.key_column = key_column
        self.text_column = text_column
        self.table = KeyedTable(
            spark, folder, ["id", "reader_set"], placed_by=["reader_set"]
        )

    def exists(self) -> bool:
        """Return whether a committed index exists."""
        return self.table.exists()

    def build_id(self) -> str:
        """Return an ID that changes when the index is rebuilt, but not when it is synced."""
        return self.table.snapshot().properties["build_id"]

    def open(self) -> IndexSnapshot:
        """Return the latest committed snapshot of the index.

        Raises :class:`EmbedderMismatchError` if it was built with a different embedder.
        """
        snapshot = IndexSnapshot(self.table.snapshot())
        properties = snapshot.stored.properties
        stored = properties["embedder_id"], properties["dimension"]
        if stored != (self.embedder.name, self.embedder.dimension):
            raise EmbedderMismatchError(
                f"The index was built by {stored[0]} with {stored[1]} dimensions, "
                f"not by {self.embedder.name} with {self.embedder.dimension}."
            )
        return snapshot

    def read(self, packed: bool = False) -> DataFrame:
        """Return the latest snapshot's searchable rows. Search is fastest on packed vectors."""
        df = self.open().live_rows().drop("reader_set")
        return df if packed else df.withColumn("embedding", unpack_vector("embedding"))

    def describe(self) -> IndexInfo:
        """Open the index and return a summary of its state."""
        snapshot = self.open()
        row_count = snapshot.live_rows().count()
        return IndexInfo(
            row_count, self.embedder.dimension, self.embedder.name, snapshot.syncs
        )

    def create(self, chunks: DataFrame, **properties) -> None:
        """Embed and write all chunks, replacing any existing index.

        Raises :class:`InvalidKeyError`, before anything is written, on a null or duplicate key.
        """
        chunks = self._renamed(chunks)
        self._build(chunks, _count_keys(chunks), properties)

    def sync(self, changes: DataFrame, **properties) -> None:
        """Merge a change feed by key, embedding only new or changed text.

        Changes that are no newer than the stored row are ignored, so replays are idempotent.
        """
        snapshot = self.open()
        columns = snapshot.entries().columns
        data_columns = [name for name in columns if name not in _RESERVED_COLUMNS]
        feed, ids = sizing.materialize_with_keys(
            get_latest_index_entries(self._renamed(changes), data_columns), ["id"]
        )

        # Look up IDs using only narrow columns. Read text and vectors only from matching buckets.
        def lookup_stored(df: DataFrame, alias: str, *fields: str) -> DataFrame:
            return df.join(ids, "id", "left_semi").select(
                "id", F.struct(*fields).alias(alias)
            )

        old = F.col("_old")
        cached = F.col("_twin")
        is_live = ~F.col("deleted")
        stored_metadata = lookup_stored(
            snapshot.entries(), "_old", "commit_version", "reader_set"
        )
        newer_changes = feed.join(stored_metadata, "id", "left").filter(
            is_newer_than(old["commit_version"])
        )
        live_set = F.xxhash64(_readers(newer_changes))
        tombstone_set = F.coalesce(old["reader_set"], F.xxhash64("id"))
        newer_changes = sizing.materialize(
            newer_changes.withColumn(
                "reader_set", F.when(is_live, live_set).otherwise(tombstone_set)
            )
        )
        old_reader_sets = newer_changes.filter(is_live & old.isNotNull()).select(
            "_old.reader_set"
        )
        cached_embeddings = lookup_stored(
            snapshot.beside(old_reader_sets), "_twin", "chunk", "embedding"
        )

        reused = F.when(
            is_live & F.col("chunk").eqNullSafe(cached["chunk"]), cached["embedding"]
        )
        new_text = F.when(is_live & reused.isNull(), F.coalesce("chunk", F.lit("")))
        updates = (
            sizing.spread(newer_changes.join(cached_embeddings, "id", "left"))
            .withColumn("_fresh", embed(new_text, self.embedder, packed=True))
            .withColumn("embedding", F.coalesce(reused, "_fresh"))
            .withColumn("embedder_id", F.lit(self.embedder.name))
        )
        move_tombstones = newer_changes.filter(
            F.col("reader_set") != old["reader_set"]
        ).select("id", "_old.reader_set", F.lit(True).alias("deleted"))
        directory = snapshot.stored.properties["directory"]
        with small_batches(updates.sparkSession):
            self.table.upsert(
                updates.select(columns).unionByName(
                    move_tombstones, allowMissingColumns=True
                ),
                syncs=snapshot.syncs + 1,
                directory=directory and self._extended(directory, newer_changes),
                **properties,
            )
        self._start_directory()

    def follow(self, table: ChunkTable, rebuild: bool = False) -> None:
        """Incrementally sync the index with a chunk table, reading only unapplied commits.

        Builds the index if it does not exist. Duplicate keys from unvalidated appends resolve to
        the latest version. An index built from another source may hold deletions that this table
        lacks, so it is replaced only if ``rebuild`` is set; otherwise :class:`SourceMismatchError`
        is raised.
        """
        checkpoint = self.table.properties()
        position = {"feed": table.feed_folder(), "feed_version": table.version()}
        if checkpoint.get("feed") == position["feed"]:
            if checkpoint["feed_version"] < position["feed_version"]:
                self.sync(table.changes(after=checkpoint["feed_version"]), **position)
            return
        if checkpoint and not rebuild:
            raise SourceMismatchError(
                f"The index was not built from this edition of {table.name}."
            )
        chunks = self._renamed(table.read())
        row_count, non_null_count = chunks.agg(F.count("*"), F.count("id")).first()
        if non_null_count < row_count:
            raise InvalidKeyError(f"{table.name} has rows without a key.")
        self._build(
            reduce_duplicate_keys(chunks, "id", latest_versions), row_count, position
        )

    def followed_version(self, table: ChunkTable) -> int | None:
        """Return the last applied commit version, or ``None`` if ``table`` is not the source."""
        checkpoint = self.table.properties()
        return (
            checkpoint["feed_version"]
            if checkpoint.get("feed") == table.feed_folder()
            else None
        )

    def _build(self, chunks: DataFrame, row_count: int, properties: dict) -> None:
        if "commit_version" not in chunks.columns:
            chunks = chunks.withColumn("commit_version", F.lit(0).cast("long"))
        embedder_id = self.embedder.name
        dimension = self.embedder.dimension
        entries = sizing.spread(chunks).withColumns(
            {
                "deleted": F.lit(False),
                "embedding": embed_text_column("chunk", self.embedder, packed=True),
                "embedder_id": F.lit(embedder_id),
                "reader_set": F.xxhash64(_readers(chunks)),
            }
        )
        metadata = {
            "embedder_id": embedder_id,
            "dimension": dimension,
            "build_id": uuid.uuid4().hex,
        }
        with small_batches(entries.sparkSession):
            self.table.replace(
                entries, row_count, syncs=0, directory=[], **metadata, **properties
            )
        self._start_directory()

    def _start_directory(self) -> None:
        """Build the directory once there are several buckets. Until then, searches do full scans."""
        snapshot = self.table.snapshot()
        if snapshot.buckets > 1 and not snapshot.properties["directory"]:
            self.table.set_properties(directory=self._extended([], snapshot.rows()))

    def _extended(self, directory: list[str], df: DataFrame) -> list[str]:
        """Add the principals in ``df`` to the directory, compact if needed and return its paths."""
        entries = df.select(F.explode(_readers(df)).alias("principal"), "reader_set")
        if len(directory) >= _DIRECTORY_PARTITIONS:
            entries = entries.union(_read_directory(self.table.spark, directory[1:]))
            directory = directory[:1]
        folder = self.table.versions.new_folder()
        files.write_parquet(entries.distinct(), folder)
        return [*directory, folder]

    def _renamed(self, df: DataFrame) -> DataFrame:
        other_columns = df.drop(
            self.key_column, self.text_column, "id", "chunk", "embedding"
        ).columns
        key = F.col(self.key_column).cast("string")
        text = F.col(self.text_column)
        return df.select(key.alias("id"), text.alias("chunk"), *other_columns)


def _readers(df: DataFrame) -> Column:
    return normalize_names("access_list") if "access_list" in df.columns else no_names()


def _is_move_tombstone() -> Column:
    """Return whether a row is the tombstone left when an ID moved to another reader set."""
    return F.col("deleted") & F.col("commit_version").isNull()


def _read_directory(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_DIRECTORY_SCHEMA).parquet(*folders)


def _count_keys(chunks: DataFrame) -> int:
    counts = chunks.groupBy("id").agg(F.count("*").alias("copies"))
    invalid_key = F.when(
        F.col("id").isNull() | (F.col("copies") > 1), F.struct("id", "copies")
    )
    key_count, violation = counts.agg(F.count("*"), F.min(invalid_key)).first()
    if violation:
        raise InvalidKeyError(
            f"Keys must be unique and not null, but {violation} was found."
        )
    return key_count
