"""Data quality checks to run on a chunk table before indexing or searching it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import normalize_names
from scoped_retrieval.functions.text import digest
from scoped_retrieval.functions.vectors import vector_state


def find_duplicate_keys(chunks: DataFrame) -> DataFrame:
    """Return duplicate ids, flagging those whose rows conflict on text or access list."""
    variants = chunks.groupBy(
        "id", "parent_id", digest("chunk").alias("text"), "access_list"
    )
    return (
        variants.count()
        .groupBy("id")
        .agg(
            F.min("parent_id").alias("parent_id"),
            F.sum("count").alias("copies"),
            F.count_distinct(F.struct("text")).alias("texts"),
            F.count_distinct(F.struct("access_list")).alias("access_lists"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("conflict", F.greatest("texts", "access_lists") > 1)
    )


def check_article_integrity(chunks: DataFrame) -> DataFrame:
    """Count each article's missing chunks, blank chunks and distinct access lists.

    ``sound`` is true when no chunks are missing or blank and all have the same readers.
    """
    valid_chunk_no = F.when(F.col("chunk_no") >= 0, F.col("chunk_no").cast("long"))
    expected_count = F.coalesce(F.max(valid_chunk_no) + 1, F.lit(0))
    issue_count = (
        F.col("missing_chunks") + F.col("blank_chunks") + F.col("reader_sets") - 1
    )
    return (
        chunks.groupBy("parent_id")
        .agg(
            F.count("*").alias("chunks"),
            (expected_count - F.count_distinct(valid_chunk_no)).alias("missing_chunks"),
            F.count_if(F.coalesce("chunk", F.lit("")) == "").alias("blank_chunks"),
            F.count_distinct(normalize_names("access_list")).alias("reader_sets"),
        )
        .withColumn("sound", issue_count == 0)
    )


def with_vector_state(passages: DataFrame, dimension: int) -> DataFrame:
    """Add each embedding's validation ``state`` and a ``searchable`` flag."""
    validated = passages.withColumn(
        "state", vector_state(F.col("embedding"), dimension)
    )
    return validated.withColumn("searchable", F.col("state").isin("ok", "not_unit"))


def summarize_vector_states(validated: DataFrame) -> DataFrame:
    """Count chunks and articles by site and state in the output of :func:`with_vector_state`."""
    return validated.groupBy("site", "state").agg(
        F.count("*").alias("chunks"),
        F.count_distinct("parent_id").alias("articles"),
        F.bool_and("searchable").alias("searchable"),
    )
