"""Block nested-loop join of queries and rows that share a scope, using bounded-size blocks.

A scope is a string, usually a principal's name. A plain join on scope would emit the cross product
of a hot principal's queries and rows. Instead, both sides are grouped into blocks, and a
comparison function reduces each pair of blocks to its best matches.
"""

from __future__ import annotations

import itertools
import math
import tempfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoped_retrieval.plans import sizing

CompareFn = Callable[
    [pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

# Target fill factor of a shard's query block, chosen so that few shards need a second block.
_SHARD_FILL = 0.75
_MAX_SHARDS = 65_536
_MAX_TASKS = 200_000
_MAX_FILTER_WORDS = 1 << 15
# Each extra tile replicates rows, so a shard gets only enough tiles to keep all cores busy.
_TILES_PER_CORE = 3
# A tile's rows are buffered in memory up to this size, then spill to a temporary file.
_HELD_BYTES = 16 << 20


def compare_by_scope(
    queries: DataFrame, rows: DataFrame, compare: CompareFn, schema: StructType
) -> DataFrame:
    """Call ``compare(query_block, row_batches)`` to cover all query-row pairs that share a scope.

    Both sides need a ``scopes`` array without nulls. A pair that shares several scopes may be
    compared more than once. If the measured size of the queries is small enough, they are
    broadcast and the rows are scanned in place. Otherwise both sides are shuffled into tiles.
    """
    spark = rows.sparkSession
    queries, metrics = sizing.materialize_with_aggregates(
        queries.filter(F.size("scopes") > 0),
        size=sizing.total_bytes(queries.schema),
        scopes=F.sum(F.size("scopes")),
    )
    if not metrics["scopes"]:
        return sizing.empty(spark, schema)
    if sizing.can_broadcast(spark, metrics["size"]):
        return _scan(queries, rows, compare, schema)
    return _compare_with_shuffle(queries, metrics["scopes"], rows, compare, schema)


def _scan(
    queries: DataFrame, rows: DataFrame, compare: CompareFn, schema: StructType
) -> DataFrame:
    query_block = pa.concat_batches(queries.toArrow().to_batches())
    rows = rows.filter(
        F.exists(
            "scopes", _build_scope_prefilter(pc.unique(query_block["scopes"].flatten()))
        )
    )
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(query_block)
    return sizing.spread(rows).mapInArrow(
        lambda batches: compare(broadcast_queries.value, batches), schema
    )


def _build_scope_prefilter(scopes: pa.Array) -> Callable[[Column], Column]:
    """Build a single-hash Bloom filter on ``scopes`` to drop most non-matching rows in the JVM."""
    bits = np.zeros(64 * min(len(scopes), _MAX_FILTER_WORDS), bool)
    bits[[zlib.crc32(scope.encode()) % len(bits) for scope in scopes.to_pylist()]] = (
        True
    )
    words = np.packbits(bits, bitorder="little").view("<i8").tolist()

    def might_contain(scope: Column) -> Column:
        bit_index = (F.crc32(scope.cast("binary")) % len(bits)).cast("int")
        word = F.from_json(F.lit(str(words)), "ARRAY<LONG>")[F.shiftright(bit_index, 6)]
        return F.getbit(word, bit_index % 64) == 1

    return might_contain


def _compare_with_shuffle(
    queries: DataFrame,
    scopes: int,
    rows: DataFrame,
    compare: CompareFn,
    schema: StructType,
) -> DataFrame:
    """Hash scopes into shards and split each shard into a grid of query blocks by row blocks.

    A typical shard has one query block, so its rows are shuffled once. A shard with a hot scope
    gets more blocks on either side until it saturates the cluster, and larger blocks after that,
    so shuffle size grows with the sum of the two sides rather than their product. Each tile runs
    as its own task, which streams the tile's rows against one bounded block of queries at a time.
    """
    spark = rows.sparkSession
    block_size = sizing.limit(spark, sizing.TILE_ROWS)
    num_shards = min(math.ceil(scopes / (_SHARD_FILL * block_size)), _MAX_SHARDS)
    queries = _explode_by_scope(queries, "query", num_shards)
    rows = _explode_by_scope(rows, "row", num_shards)
    query_scopes = sizing.materialize_with_size(queries.select("scope").distinct())
    if sizing.can_broadcast(spark, query_scopes.size):
        rows = rows.join(F.broadcast(query_scopes.rows), "scope", "left_semi")

    grids_df, num_tiles = _plan_grids(queries, rows, block_size)
    tile_id = (
        F.col("first_tile")
        + F.col("query_block") * F.col("row_blocks")
        + F.col("row_block")
    )
    dfs_by_side = {"query": queries, "row": rows}

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        # There is one grid per shard, so at most _MAX_SHARDS rows are broadcast.
        return (
            dfs_by_side[this_side]
            .join(F.broadcast(grids_df), "shard")
            .withColumn(
                f"{this_side}_block",
                F.pmod(F.xxhash64(this_side), F.col(f"{this_side}_blocks")),
            )
            .withColumn(f"{other_side}_block", other_block_ids)
            .withColumn(
                other_side,
                _empty_struct(dfs_by_side[other_side].schema[other_side].dataType),
            )
            .select(
                tile_id.alias("tile"),
                F.lit(this_side == "row").alias("is_row"),
                *dfs_by_side,
            )
        )

    num_tasks = min(max(num_tiles, 1), _MAX_TASKS)
    return (
        assign_tiles("query", "row")
        .union(assign_tiles("row", "query"))
        .repartitionById(num_tasks, (F.col("tile") % num_tasks).cast("int"))
        .sortWithinPartitions("tile", F.desc("is_row"))
        .mapInArrow(
            lambda batches: _compare_tiles(batches, compare, block_size), schema
        )
    )


def _explode_by_scope(side: DataFrame, name: str, num_shards: int) -> DataFrame:
    """Explode to one row per ``scope``, with its ``shard`` and a single-scope struct of the row."""
    exploded_df = side.withColumn("scope", F.explode("scopes")).withColumn(
        "scopes", F.array("scope")
    )
    shard = F.pmod(F.xxhash64("scope"), F.lit(num_shards))
    return exploded_df.select(
        "scope", shard.alias("shard"), F.struct(side.columns).alias(name)
    )


def _empty_struct(kind: StructType) -> Column:
    """Return a placeholder struct. Arrays are empty, as runs of nulls convert to Arrow slowly."""
    fields = [
        F.array() if isinstance(f.dataType, ArrayType) else F.lit(None) for f in kind
    ]
    return F.struct(*fields).cast(kind.toNullable())


def _plan_grids(
    queries: DataFrame, rows: DataFrame, side: int
) -> tuple[DataFrame, int]:
    """Return each shard's block counts and first tile ID, along with the total number of tiles.

    Shards with the most queries come first, so that the longest tasks start early.
    """

    def count_by_shard(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("shard").agg(F.count("*").cast("double").alias(name))

    target_tiles = _TILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    query_block_size = F.greatest(
        F.lit(side), F.sqrt(F.col("query") * F.col("row") / target_tiles)
    )
    row_blocks = F.least(
        F.ceil(F.col("row") / side), F.floor(target_tiles / F.col("query_blocks"))
    )
    block_counts_df = (
        count_by_shard(queries, "query")
        .join(count_by_shard(rows, "row"), "shard")
        .withColumn("query_blocks", F.ceil(F.col("query") / query_block_size))
        .select(
            "shard",
            "query_blocks",
            F.greatest(row_blocks, F.lit(1)).alias("row_blocks"),
        )
    )
    grids = block_counts_df.toArrow().sort_by([("query_blocks", "descending")])
    tile_counts = grids["query_blocks"].to_numpy() * grids["row_blocks"].to_numpy()
    grids_with_offsets = grids.append_column(
        "first_tile", pa.array(tile_counts.cumsum() - tile_counts)
    )
    return rows.sparkSession.createDataFrame(grids_with_offsets), int(tile_counts.sum())


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], compare: CompareFn, side: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's rows, then compare them against each block of the tile's queries."""
    for _, tile in itertools.groupby(
        _split_batches_by_tile(batches), key=lambda item: item[0][0]
    ):
        with tempfile.SpooledTemporaryFile(_HELD_BYTES) as row_buffer:
            for (_, is_row), group in itertools.groupby(tile, key=lambda item: item[0]):
                group_batches = (batch for _, batch in group)
                if is_row:
                    first_batch = next(group_batches)
                    with pa.ipc.new_stream(row_buffer, first_batch.schema) as writer:
                        for batch in itertools.chain([first_batch], group_batches):
                            writer.write_batch(batch)
                elif row_buffer.tell():
                    for query_block in _blocks(group_batches, side):
                        row_buffer.seek(0)
                        yield from compare(query_block, pa.ipc.open_stream(row_buffer))


def _blocks(batches: Iterable[pa.RecordBatch], side: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into blocks of ``side`` rows. The last block may be smaller."""
    pending, remaining = [], side
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*pending, batch[:remaining]])
            batch = batch[remaining:]
            pending = []
            remaining = side
        pending.append(batch)
        remaining -= len(batch)
    if remaining < side:
        yield pa.concat_batches(pending)


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever ``(tile, is_row)`` changes, yielding each key and slice."""
    for batch in batches:
        keys = np.column_stack([batch["tile"], batch["is_row"]])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            tile_id, is_row = keys[start]
            records = batch["row" if is_row else "query"][start:end]
            yield (tile_id, is_row), pa.RecordBatch.from_struct_array(records)
