"""Schemas and readers for the input tables, each stored as a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.sources import files

_ARTICLE_SCHEMA = """
    id BIGINT, title STRING, revision_id BIGINT, revised_at TIMESTAMP, lang STRING, site STRING,
    text STRING"""
_PASSAGE_SCHEMA = """
    id STRING, parent_id BIGINT, chunk_no INT, title STRING, lang STRING, site STRING,
    chunk STRING, access_list ARRAY<STRING>, embedding ARRAY<FLOAT>, commit_version BIGINT"""

SCHEMAS = {
    "articles": _ARTICLE_SCHEMA,
    "articles_next": _ARTICLE_SCHEMA,
    "sites": "site STRING, access_list ARRAY<STRING>",
    "passages": _PASSAGE_SCHEMA,
    "passage_changes": _PASSAGE_SCHEMA + ", change_type STRING, committed_at TIMESTAMP",
    "grant_events": """
        event_id BIGINT, happened_at TIMESTAMP, parent_id BIGINT, principal STRING, op STRING""",
    "memberships": "member_name STRING, group_name STRING",
    "requests": """
        request_id BIGINT, received_at TIMESTAMP, caller STRING,
        messages ARRAY<STRUCT<role: STRING, content: STRING>>,
        filters MAP<STRING, ARRAY<STRING>>, embedding ARRAY<FLOAT>""",
    "request_lines": "request_id BIGINT, received_at TIMESTAMP, caller STRING, body STRING",
    "responses": """
        response_id BIGINT, request_id BIGINT, served_at TIMESTAMP, status_code INT, body STRING,
        hit_ids ARRAY<STRING>""",
    "judgments": "judgment_id BIGINT, request_id BIGINT, passage_id STRING, relevant BOOLEAN",
    "probes": "probe_id BIGINT, question STRING, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Deduplication key for each export and log, since they are delivered at least once.
COPY_KEYS = {
    "articles": "id",
    "articles_next": "id",
    "requests": "request_id",
    "request_lines": "request_id",
    "responses": "response_id",
}

# Exports may have extra columns, which the chunk table preserves, so their schema is inferred.
# Tables not listed in SCHEMAS are read the same way.
_OPEN_SCHEMA_TABLES = ("articles", "articles_next")


class InputTables:
    """Reads input tables from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Read a table, including duplicates. Later calls reuse the first call's file listing."""
        if table not in self._opened:
            reader = self.spark.read
            if table in SCHEMAS and table not in _OPEN_SCHEMA_TABLES:
                reader = reader.schema(SCHEMAS[table])
            self._opened[table] = reader.parquet(f"{self.folder}/{table}.parquet")
        return self._opened[table]

    def distinct(self, table: str) -> DataFrame:
        """Read an export or log, deduplicated by its key."""
        return self.read(table).dropDuplicates([COPY_KEYS[table]])

    def stream(self, table: str, batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, with roughly ``batch_bytes`` per micro-batch."""
        path = f"{self.folder}/{table}.parquet"
        if files.is_file(self.spark, path):
            # The file stream source accepts a folder or a glob pattern, but not a single file.
            path = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
