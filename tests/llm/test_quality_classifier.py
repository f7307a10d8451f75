import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoped_retrieval.llm import jobs
from scoped_retrieval.llm.quality_classifier import (
    TrainingConfig,
    features,
    fit_classifier,
    filter_by_score,
    score_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    read_rows,
    collect_rows,
)

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=14, min_steps=100)


def make_spam_text(seed: int, num_words: int = 40) -> str:
    """Generate deliberately low-quality text: all caps with excessive punctuation."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, quality INT")


@pytest.fixture(scope="module")
def training_set(spark):
    docs_df = documents(
        spark, [prose(n, 40) if n % 4 else make_spam_text(n) for n in range(40)]
    )
    return docs_df, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(36)])


@pytest.fixture(scope="module")
def model(training_set):
    return fit_classifier(*training_set, training=SMALL_TRAINING_CONFIG)


def test_score_matches_softmax_of_mean_embedding(spark, model):
    for row in score_texts(
        documents(spark, EDGE_CASE_TEXTS).coalesce(1), model
    ).collect():
        feature_groups = features(pa.array([row.text or ""]), model.hash_bits)
        embedding_groups = [
            model.embeddings[indices].astype(float) for indices, _ in feature_groups
        ]
        mean_embedding = np.mean(
            [group.sum(axis=0) / max(len(group), 1) for group in embedding_groups],
            axis=0,
        )
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_scores_unseen_documents_without_truncation(spark, model):
    texts = [
        prose(100),
        make_spam_text(101),
        prose(102, 1000) + make_spam_text(103, 20_000),
    ]
    assert filter_by_score(documents(spark, texts), model, 0.5).collect() == [
        (0, texts[0])
    ]


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, training_set, model
):
    docs_df, labels_df = training_set
    invalid_labels_df = make_labels_df(
        spark, [(None, 1), (36, None), (37, 2), (38, 0), (38, 1), (999, 0)]
    )
    retrained_model = fit_classifier(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).union(invalid_labels_df),
        training=SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_empty_training_set_scores_every_text_one_half(spark):
    docs_df = documents(spark, [None, "some text"])
    untrained_model = fit_classifier(
        docs_df, make_labels_df(spark, []), training=SMALL_TRAINING_CONFIG
    )
    assert [row.score for row in score_texts(docs_df, untrained_model).collect()] == [
        0.5,
        0.5,
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = collect_rows(jobs.score_quality(spark, sample_dir))
    labels = read_rows(sample_dir, "labels")
    rows_by_id = index_by_key(rows, "doc_id")
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    for quality in (0, 1):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean([row["predicted"] == quality for row in class_rows]) >= 0.9

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_rows_equal(jobs.score_quality(spark, str(tmp_path)), rows)
