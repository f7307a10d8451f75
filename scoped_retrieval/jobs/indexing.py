"""Jobs that build the index, sync it with its source table and report on its state."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder
from scoped_retrieval.functions.vectors import is_valid_vector
from scoped_retrieval.indexes.cell_index import CellIndex
from scoped_retrieval.indexes.projection import Projection
from scoped_retrieval.indexes.vector_index import VectorIndex
from scoped_retrieval.jobs import ingest
from scoped_retrieval.operators import changes, health
from scoped_retrieval.settings import Settings, get_dimension
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

logger = logging.getLogger(__name__)

RESTORE_POINT = datetime(2025, 2, 15, tzinfo=UTC)


def index_create(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Validate the passages' primary key, embed their text and create or overwrite the index."""
    index = Workspace(spark, settings).index(embedder)
    index.create(InputTables(spark, data_dir).read("passages"))
    logger.info("Built %s", index.describe())
    columns = "id", "chunk", "lang", "site", "access_list", "embedding", "embedder_id"
    return index.read().select(*columns)


def index_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Merge the change feed into the stored index, embedding only new text."""
    inputs = InputTables(spark, data_dir)
    index = open_or_create_index(inputs, Workspace(spark, settings), embedder)
    index.sync(inputs.read("passage_changes"))
    columns = (
        "id",
        "chunk",
        "lang",
        "site",
        "access_list",
        "commit_version",
        "embedding",
    )
    return index.read().select(*columns)


def index_follow_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Index the first export, append the later one, and sync from the chunk table's change feed."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = ingest.load_first_export(inputs, workspace)
    index = workspace.index(embedder)
    index.follow(table, rebuild=True)
    table.append(ingest.incremental_batch(inputs, workspace))
    index.follow(table)
    return index.read().select(
        "id", "chunk", "access_list", "commit_version", "embedding"
    )


def index_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index's size and versions, and its missing, surplus and stale row counts."""
    inputs = InputTables(spark, data_dir)
    return changes.summarize_index_lag(
        inputs.read("passages"), inputs.read("passage_changes")
    )


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the change feed to one net action per chunk, showing what the next sync must embed."""
    inputs = InputTables(spark, data_dir)
    metadata_columns = ["title", "lang", "site", "access_list"]
    return changes.plan_sync(
        inputs.read("passages"), inputs.read("passage_changes"), metadata_columns
    )


def chunk_table_restore(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    moment: datetime = RESTORE_POINT,
) -> DataFrame:
    """Rebuild and save a point-in-time snapshot of the chunk table as of ``moment``."""
    inputs = InputTables(spark, data_dir)
    changes_as_of = inputs.read("passage_changes").filter(
        F.col("committed_at") <= moment
    )
    restored = changes.apply_changes(
        inputs.read("passages").drop("embedding"), changes_as_of
    )
    return Workspace(spark, settings).save(restored, "restored")


def index_vector_check(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count valid and invalid vectors by site, and quarantine the ids that need re-embedding."""
    dimension = get_dimension(settings)
    checked = health.with_vector_state(
        InputTables(spark, data_dir).read("passages"), dimension
    )
    invalid_vectors = checked.filter(~is_valid_vector("embedding", dimension)).select(
        "id", "state"
    )
    Workspace(spark, settings).save(invalid_vectors, "quarantine/vectors")
    return health.summarize_vector_states(checked)


def index_partition(
    spark: SparkSession, data_dir: str, settings: Settings | None = None, seed: int = 0
) -> DataFrame:
    """Cluster the vectors into cells, store the passages by cell and return the cell assignments."""
    index = Workspace(spark, settings).cell_index()
    index.create(InputTables(spark, data_dir).read("passages"), seed)
    return index.read().select("id", "cell", "distance")


def index_partition_sync(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Apply the change feed to the cell index and return each id's old and new cell."""
    inputs = InputTables(spark, data_dir)
    index = open_or_create_cell_index(inputs, Workspace(spark, settings))
    before = index.read().select("id", F.col("cell").alias("old_cell"))
    index.sync(inputs.read("passage_changes"))
    after = index.entries().join(before, "id", "left")
    return after.select("id", "commit_version", "old_cell", "cell")


def index_reduce_vectors(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit and save a projection to a quarter of the dimensions, and apply it to the passages."""
    model_dir = Workspace(spark, settings).folder("models/projection")
    passages = InputTables(spark, data_dir).read("passages")
    dimension = get_dimension(settings)
    valid_passages = passages.filter(is_valid_vector("embedding", dimension))
    Projection.fit(valid_passages, dimension, dimension // 4).save(spark, model_dir)
    reduced = Projection.load(spark, model_dir).apply("embedding")
    return valid_passages.select("id", reduced.alias("result")).select("id", "result.*")


def open_or_create_index(
    inputs: InputTables, workspace: Workspace, embedder: Embedder | None = None
) -> VectorIndex:
    """Return the configured index, building it from the passages if it does not exist."""
    index = workspace.index(embedder)
    if not index.exists():
        index.create(inputs.read("passages"))
    return index


def open_or_create_cell_index(inputs: InputTables, workspace: Workspace) -> CellIndex:
    """Return the cell index, building it from the passages if it does not exist."""
    index = workspace.cell_index()
    if not index.exists():
        index.create(inputs.read("passages"))
    return index
