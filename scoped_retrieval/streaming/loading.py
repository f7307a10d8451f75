"""Streaming jobs that keep the chunk table and the vector index up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoped_retrieval.indexes.vector_index import VectorIndex
from scoped_retrieval.operators.chunking import Chunker
from scoped_retrieval.operators.exports import find_unloaded_articles
from scoped_retrieval.sources.chunk_table import ChunkTable
from scoped_retrieval.streaming import runner


def ingest(
    articles: DataFrame,
    chunker: Chunker,
    table: ChunkTable,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Chunk articles and append them to the table and its change feed, skipping existing IDs."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            table.recover()
            batch_df = find_unloaded_articles(batch_df, table.read())
        table.append(chunker(batch_df), batches={folder: batch_id})

    return runner.start(articles.dropDuplicates(["id"]), folder, load_batch, every)


def sync_index(
    changes: DataFrame, index: VectorIndex, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge unprocessed changes into the index, with one sync per micro-batch.

    Each index build has its own checkpoint, so a rebuilt index replays the entire change feed and
    cannot miss a revocation that was applied only to the previous build.
    """
    build_folder = f"{folder}/{index.build_id()}"
    return runner.start(
        changes, build_folder, lambda batch_df, _: index.sync(batch_df), every
    )
