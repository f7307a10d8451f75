"""Individual ingestion, indexing and serving steps that can be run and inspected in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import Embedder, embed_text_column
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.functions import messages
from scoped_retrieval.jobs import ingest
from scoped_retrieval.jobs.indexing import open_or_create_index
from scoped_retrieval.jobs.search import knn_join
from scoped_retrieval.operators import chunking, exports, requests, search
from scoped_retrieval.plans import sizing
from scoped_retrieval.settings import Settings
from scoped_retrieval.sources import catalog, files
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.workspace import Workspace

# Table used by the table steps. It is separate from the chunk table and has no change feed.
WORD_TABLE = "word_chunks"


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first export unmodified, using the schema of its source files."""
    return InputTables(spark, data_dir).read("articles")


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the later export that an append would load."""
    inputs = InputTables(spark, data_dir)
    return exports.find_new_rows(inputs.read("articles_next"), inputs.read("articles"))


def chunk_project(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Preview the chunk table's column order: keys, remaining export columns, then the chunk."""
    chunker = ingest.token_chunker(Workspace(spark, settings))
    return chunker(InputTables(spark, data_dir).distinct("articles"))


def chunk_tokens(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Split articles into overlapping token windows without saving them."""
    return chunk_project(spark, data_dir, settings).select(
        "id", "parent_id", "chunk_no", "chunk"
    )


def chunk_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into sentences using a plain Python function."""
    articles_df = InputTables(spark, data_dir).distinct("articles").select("id", "text")
    return chunking.chunk_with_splitter(articles_df, chunking.split_sentences)


def chunk_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into non-empty lines using a column expression."""
    articles_df = (
        InputTables(spark, data_dir).distinct("articles").select("id", "title", "text")
    )
    return chunking.explode_chunks(
        articles_df, F.regexp_extract_all("text", F.lit(r"[^\r\n]+"), 0)
    )


def chunk_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word window's position in its article and its first and last word offsets."""
    first_word = F.col("chunk_no") * chunking.SlidingWindows().stride
    return ingest.chunk_words(spark, data_dir).select(
        "id",
        "chunk_no",
        first_word.alias("first_word"),
        (first_word + F.col("n_words") - 1).alias("last_word"),
    )


def chunk_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source article and revision of each word window."""
    chunks_df = chunking.chunk_words(InputTables(spark, data_dir).distinct("articles"))
    return chunks_df.select("id", "parent_id", "revision_id")


def chunk_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each passage's id from ``parent_id`` and ``chunk_no`` and check the stored id."""
    expected_id = chunking.build_chunk_id("parent_id", "chunk_no")
    passages_df = InputTables(spark, data_dir).read("passages")
    return passages_df.select(
        "id",
        expected_id.alias("expected_id"),
        (expected_id == F.col("id")).alias("matches"),
    )


def acl_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the access list each article inherits from its site, or the reason it has none."""
    inputs = InputTables(spark, data_dir)
    articles_df = inputs.distinct("articles").select("id", "site")
    return exports.with_site_access_list(articles_df, inputs.read("sites"))


def table_overwrite(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Save the first export's word windows as a table, then overwrite it from the later export."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    _, old_table_dir = _save_word_table(inputs.distinct("articles"), workspace)
    table_name, _ = _save_word_table(inputs.distinct("articles_next"), workspace)
    files.remove_owned_folders(spark, [old_table_dir])
    return spark.table(table_name)


def table_append(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Save the first export's word windows as a table, then append those of new articles."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, settings)
    table_name, _ = _save_word_table(inputs.distinct("articles"), workspace)
    new_articles_df = exports.find_new_rows(
        inputs.distinct("articles_next"), inputs.read("articles"), key="id"
    )
    chunks_df = chunking.chunk_words(new_articles_df.select("id", "text"))
    catalog.append_table(chunks_df, table_name, workspace.settings.table_format)
    return spark.table(table_name)


def table_scan(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Read the chunk table by qualified name, creating it from the first export if missing."""
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    if not table.exists():
        ingest.load_first_export(InputTables(spark, data_dir), workspace)
    return table.read().drop(*ingest.BOOKKEEPING)


def table_drop(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Save word windows as a table, count them per article, then drop the table and its files."""
    workspace = Workspace(spark, settings)
    table_name, table_dir = _save_word_table(
        InputTables(spark, data_dir).distinct("articles"), workspace
    )
    counts_df = (
        spark.table(table_name).groupBy("parent_id").agg(F.count("*").alias("chunks"))
    )
    materialized_df = sizing.materialize(counts_df)
    catalog.drop_table(spark, table_name)
    files.remove_owned_folders(spark, [table_dir])
    is_dropped = not spark.catalog.tableExists(table_name) and not files.exists(
        spark, table_dir
    )
    return materialized_df.withColumn("dropped", F.lit(is_dropped))


def embed_chunks(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed every passage's text without building an index."""
    vector = embed_text_column("chunk", embedder or hashing_embedder())
    return (
        InputTables(spark, data_dir)
        .read("passages")
        .select("id", vector.alias("embedding"))
    )


def index_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build the index from the chunk table, or update it from that table's change feed."""
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    index = workspace.index(embedder)
    if not table.exists():
        ingest.load_first_export(InputTables(spark, data_dir), workspace)
    index.follow(table)
    return index.read().select("id", "chunk", "access_list", "embedding", "embedder_id")


def index_open(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Open the index by name and count its rows by site, embedder and embedding dimension."""
    index = open_or_create_index(
        InputTables(spark, data_dir), Workspace(spark, settings), embedder
    )
    grouped = index.read().groupBy(
        "site", "embedder_id", F.size("embedding").alias("dimension")
    )
    return grouped.agg(F.count("*").alias("chunks"))


def request_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each request to the fields used by search: its messages and filters."""
    requests_df = requests.select_search_fields(
        InputTables(spark, data_dir).distinct("requests")
    )
    return requests_df.withColumn("filters", messages.filter_entries())


def last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's last message and last user message."""
    requests_df = InputTables(spark, data_dir).distinct("requests")
    return requests_df.select(
        "request_id",
        messages.last_message().alias("query"),
        messages.last_message(role="user").alias("user_query"),
    )


def request_json(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export the parsed requests as JSON Lines and read them back."""
    requests_df = requests.select_search_fields(
        InputTables(spark, data_dir).distinct("requests")
    )
    output_dir = Workspace(spark, settings).run_folder("exported_requests")
    saved_df = files.write_json_lines(
        requests_df, output_dir, requests.REQUEST_LINE_SCHEMA
    )
    return saved_df.withColumn("filters", messages.filter_entries())


def response_json(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export logged responses as JSON Lines in the current answer schema and read them back."""
    decoded_df = requests.decode_responses(
        InputTables(spark, data_dir).distinct("responses")
    )
    output_dir = Workspace(spark, settings).run_folder("exported_responses")
    answers_df = decoded_df.select("request_id", "chunks", "error")
    return files.write_json_lines(answers_df, output_dir, requests.ANSWER_SCHEMA)


def result_project(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    columns: tuple[str, ...] = ("title", "chunk"),
) -> DataFrame:
    """Return each request's nearest permitted passages with the selected columns."""
    passages_df = InputTables(spark, data_dir).read("passages")
    return search.join_passage_columns(
        knn_join(spark, data_dir, settings), passages_df, columns
    )


def collect_chunks(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate each request's nearest permitted passages into a list of texts in rank order."""
    requests_df = InputTables(spark, data_dir).distinct("requests").select("request_id")
    hits_df = result_project(spark, data_dir, settings, ("chunk",))
    return search.with_hit_lists(requests_df, hits_df, ["request_id"], chunks="chunk")


def _save_word_table(articles: DataFrame, workspace: Workspace) -> tuple[str, str]:
    table_name = workspace.table_name(WORD_TABLE)
    table_dir = workspace.run_folder(WORD_TABLE)
    chunks_df = chunking.chunk_words(articles.select("id", "text"))
    catalog.overwrite_table(
        chunks_df, table_name, table_dir, workspace.settings.table_format
    )
    return table_name, table_dir
