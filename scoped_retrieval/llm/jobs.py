"""Jobs that each apply one corpus operator to a folder of tables and return the full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.llm import (
    extraction,
    near_duplicates,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    tables,
    text_measures,
    token_counts,
)

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using its host's template."""
    extracted = extraction.extract_text(tables.read(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the id and size of its cluster of exact and near duplicates."""
    return near_duplicates.duplicate_classes(tables.read(spark, folder, "documents"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    embeddings = tables.read(spark, folder, "embeddings")
    hits = neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
    )
    return hits.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    return token_counts.count_tokens(
        tables.read_repartitioned(spark, folder, "documents")
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they round-trip to its text."""
    encoded = sentence_pieces.encode_and_verify(
        tables.read_repartitioned(spark, folder, "documents")
    )
    n_tokens = F.array_size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    docs = tables.read(spark, folder, "documents")
    return packing.explode_pieces(
        packing.pack_documents(docs, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document a slot in one of 24 shards balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = tables.read(spark, folder, "documents").withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text metrics for every document and flag whether it passes the quality rules."""
    metrics = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < quality_rules.MIN_WORDS) | (
        100 * n_repeat_words > quality_rules.MAX_REPEATED_PERCENT * n_words
    )
    docs = tables.read_repartitioned(spark, folder, "documents")
    evaluated = quality_rules.apply_rules(docs, report=metrics)
    metric_cols = [metric.__name__ for metric in metrics]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on an 80% split of the labels."""
    docs = tables.read_repartitioned(spark, folder, "documents")
    scored = quality_classifier.score_texts(
        docs, train_quality_classifier(spark, folder)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def train_quality_classifier(
    spark: SparkSession, folder: str
) -> quality_classifier.Classifier:
    """Train a classifier on the folder's quality labels, excluding the 20% holdout set."""
    labels = tables.read(spark, folder, "labels").filter(~_is_holdout())
    return quality_classifier.fit_classifier(
        tables.read(spark, folder, "documents"), labels
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
