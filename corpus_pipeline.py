"""Pipeline that turns raw documents into packed training sequences.

Documents are filtered by the quality classifier and the quality rules, deduplicated to one per
near-duplicate cluster, and packed. Each stage's output is written as Parquet to shared storage and
read back by the next stage, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.llm import (
    jobs,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    tables,
)
from scoped_retrieval.plans import sizing


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels in ``sf_dir`` and filter documents by its score."""
    model = jobs.train_quality_classifier(spark, sf_dir)
    return quality_classifier.filter_by_score(docs, model, jobs.QUALITY_THRESHOLD)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences and return one row per piece, with its ids and position."""
    return packing.explode_pieces(
        packing.pack_documents(docs, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = sizing.materialize(stage(spark, docs, sf_dir))
    return docs
