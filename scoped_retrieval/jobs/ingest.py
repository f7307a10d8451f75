"""Jobs that ingest article exports into the chunk table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.operators import chunking, exports, health
from scoped_retrieval.operators.chunking import SlidingWindows
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join
from scoped_retrieval.settings import Settings
from scoped_retrieval.sources.chunk_table import ChunkTable
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

# ACLs for the initial load and for rows added by later exports.
FIRST_READERS = ("user_a", "user_b")
LATER_READERS = ("user_b", "user_c")

# Internal chunk table columns used by later merges and syncs.
BOOKKEEPING = ("article_digest", "commit_version")

SWEEP = (
    SlidingWindows(200, 20),
    SlidingWindows(400, 20),
    SlidingWindows(400, 80),
    SlidingWindows(800, 20),
)


def ingest_initial_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Create or overwrite the chunk table from the first export and return its rows."""
    table = load_first_export(InputTables(spark, data_dir), Workspace(spark, settings))
    return table.read().drop(*BOOKKEEPING)


def ingest_append_batch(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the first export, then append the later export's new rows with a different ACL."""
    table = load_both_exports(InputTables(spark, data_dir), Workspace(spark, settings))
    return table.read().drop(*BOOKKEEPING)


def ingest_by_site(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load each article with its site's ACL, and quarantine articles that no principal can read."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    articles_with_acl = exports.with_site_access_list(
        inputs.read("articles"), inputs.read("sites")
    )
    is_quarantined = F.col("reason").isNotNull()
    workspace.save(
        articles_with_acl.filter(is_quarantined).dropDuplicates(["id"]),
        "quarantine/articles",
    )

    table = workspace.chunk_table()
    valid_articles = (
        articles_with_acl.filter(~is_quarantined).drop("reason").dropDuplicates(["id"])
    )
    table.create(table_rows(valid_articles, workspace))
    return table.read().select(
        "id", "parent_id", "chunk_no", "site", "chunk", "access_list"
    )


def ingest_merge_export(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge the later export into the chunk table by key and report each chunk's outcome.

    If the table does not exist yet, it is created from the first export before the merge.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    if not table.exists():
        load_distinct_articles(inputs, workspace)
    merge_later_export(table, inputs, workspace)

    # Derive outcomes from the exports and change feed so they don't depend on which run did the merge.
    digests = (
        exports.with_article_digest(inputs.read(name))
        for name in ("articles", "articles_next")
    )
    changed_ids = exports.find_changed_article_ids(*digests).for_join()
    changed_ids = changed_ids.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("edited")
    )
    inserts = table.changes(after=table.first_version()).filter(
        F.col("change_type") == "insert"
    )
    outcome = (
        F.when(F.col("edited").isNull(), "kept")
        .when(F.col("change_type").isNull(), "updated")
        .otherwise("inserted")
    )
    columns = (
        "id",
        "parent_id",
        "chunk_no",
        "chunk",
        "title",
        "revision_id",
        "access_list",
    )
    join_keys = ["id", "commit_version"]
    return (
        skew_join(table.read(), changed_ids, "parent_id", "left")
        .join(inserts.select(*join_keys, "change_type").distinct(), join_keys, "left")
        .select(*columns, outcome.alias("outcome"))
    )


def change_feed(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write the chunk inserts, updates and deletes between the two exports as change feed files.

    The files contain full chunk table rows with a commit version higher than any other in the
    deployment, so any of its indexes can be synced from them.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    content_columns = "chunk", "title", "lang", "site"
    changes = exports.compute_chunk_changes(
        inputs.read("articles"),
        inputs.read("articles_next"),
        token_chunker(workspace),
        content_columns,
    )
    is_text_unchanged = (F.col("change_type") == "update") & (
        F.col("chunk") == F.col("old.chunk")
    )
    cdc_columns = {
        "text_changed": ~is_text_unchanged,
        "commit_version": F.lit(workspace.take_version()).cast("long"),
        "committed_at": F.current_timestamp(),
    }
    feed = (
        skew_join(changes, inputs.read("sites"), "site", "left")
        .withColumns(cdc_columns)
        .drop("old")
    )
    saved_feed = workspace.save(feed, "change_feed")
    return saved_feed.select(
        "id", "change_type", *content_columns, "access_list", "text_changed"
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles across the exports as new, removed, changed (text or metadata) or unchanged."""
    inputs = InputTables(spark, data_dir)
    return exports.compare_exports(
        inputs.read("articles"), inputs.read("articles_next")
    )


def source_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two deterministic trial batches: the first ten articles by id, and the next ten."""
    batches = exports.build_trial_batches(InputTables(spark, data_dir).read("articles"))
    return batches.select("id", "batch", "title", "text")


def chunk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into overlapping word windows, which requires no tokenizer vocabulary."""
    return chunking.chunk_words(
        InputTables(spark, data_dir).distinct("articles").select("id", "text")
    )


def chunk_custom_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk articles with a custom splitter, in this case one that packs whole paragraphs."""
    articles = InputTables(spark, data_dir).distinct("articles")
    splitter_input = articles.select("id", "title", "lang", "site", "text")
    return chunking.chunk_with_splitter(splitter_input, chunking.pack_paragraphs)


def chunk_size_sweep(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count chunks and tokens per site for several window sizes."""
    articles = InputTables(spark, data_dir).distinct("articles").select("site", "text")
    return chunking.sweep_chunk_sizes(
        articles, SWEEP, "site", settings and settings.vocabulary
    )


def index_key_check(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find chunk ids duplicated by appends and report whether the duplicates conflict.

    If the chunk table does not exist, check the rows that loading both exports would produce.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    if table.exists():
        return health.find_duplicate_keys(table.read())
    initial_chunks = first_batch(inputs, workspace)
    new_chunks = incremental_batch(inputs, workspace)
    return health.find_duplicate_keys(initial_chunks.unionByName(new_chunks))


def chunk_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag articles with missing chunks, blank chunks or inconsistent ACLs across chunks."""
    return health.check_article_integrity(InputTables(spark, data_dir).read("passages"))


def token_chunker(workspace: Workspace) -> chunking.Chunker:
    """Return the default token chunker, configured with the workspace's vocabulary."""
    return functools.partial(
        chunking.chunk_tokens, vocabulary=workspace.settings.vocabulary
    )


def table_rows(articles: DataFrame, workspace: Workspace) -> DataFrame:
    """Split articles into chunk table rows, including the article digest that later merges need."""
    return token_chunker(workspace)(exports.with_article_digest(articles))


def load_first_export(inputs: InputTables, workspace: Workspace) -> ChunkTable:
    """Drop the chunk table and recreate it from the first export."""
    table = workspace.chunk_table()
    table.drop()
    table.create(first_batch(inputs, workspace))
    return table


def load_distinct_articles(inputs: InputTables, workspace: Workspace) -> ChunkTable:
    """Create the chunk table from the first export, deduplicating articles so that ids are unique."""
    table = workspace.chunk_table()
    table.create(
        exports.with_access_list(
            table_rows(inputs.distinct("articles"), workspace), FIRST_READERS
        )
    )
    return table


def merge_later_export(
    table: ChunkTable, inputs: InputTables, workspace: Workspace
) -> None:
    """Update the chunk table to match the later export, first completing any interrupted merge."""
    first_export = inputs.read("articles")
    later_export = inputs.read("articles_next")
    # Articles loaded without text have no chunks, so the table has no record of their ACL.
    blank_ids = (
        first_export.filter(F.coalesce(F.octet_length("text"), F.lit(0)) == 0)
        .select("id")
        .distinct()
    )
    blank_acls = sizing.materialize_with_size(
        exports.with_access_list(blank_ids, FIRST_READERS)
    ).for_join()
    access_list = F.coalesce("access_list", F.lit(list(LATER_READERS)))
    export = exports.with_access_list(
        skew_join(later_export, blank_acls, "id", "left"), access_list
    )
    table.recover()
    table.merge(
        exports.compute_merge_changes(table.read(), export, token_chunker(workspace))
    )


def load_both_exports(inputs: InputTables, workspace: Workspace) -> ChunkTable:
    """Create the chunk table from the first export and append the later export's new rows."""
    table = load_first_export(inputs, workspace)
    table.append(incremental_batch(inputs, workspace))
    return table


def first_batch(inputs: InputTables, workspace: Workspace) -> DataFrame:
    """Return the chunks of the first export with their ACL attached."""
    return exports.with_access_list(
        table_rows(inputs.read("articles"), workspace), FIRST_READERS
    )


def incremental_batch(inputs: InputTables, workspace: Workspace) -> DataFrame:
    """Return the chunks of rows that appear only in the later export, with their ACL attached."""
    new_rows = exports.find_new_rows(
        inputs.read("articles_next"), inputs.read("articles")
    )
    return exports.with_access_list(table_rows(new_rows, workspace), LATER_READERS)
