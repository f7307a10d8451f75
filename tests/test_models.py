"""Evaluate trained models against held-out labels."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoped_retrieval.embedders.latent import latent_embedder
from scoped_retrieval.jobs import quality
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    read_rows,
    collect_rows,
)


def roc_area(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def read_judged_pairs(data_dir: str) -> list[tuple[dict, dict, dict]]:
    requests = index_by_key(read_rows(data_dir, "requests"), "request_id")
    passages = index_by_key(read_rows(data_dir, "passages"))
    triples = [
        (
            judgment,
            requests.get(judgment["request_id"]),
            passages.get(judgment["passage_id"]),
        )
        for judgment in read_rows(data_dir, "judgments")
    ]
    return [
        triple
        for triple in triples
        if all(triple) and triple[0]["relevant"] is not None
    ]


def compute_stored_embedding_cosines(data_dir: str) -> dict[int, float]:
    return {
        judgment["judgment_id"]: np.dot(
            *(brute_force.normalize(row["embedding"]) for row in pair)
        )
        for judgment, *pair in read_judged_pairs(data_dir)
        if all(brute_force.usable(row["embedding"]) for row in pair)
    }


def test_relevance_model_scores_every_valid_judgment(spark, data_dir):
    scored_df = quality.relevance_model(spark, data_dir)
    cosines = compute_stored_embedding_cosines(data_dir)
    expected = [
        judgment | {"held_out": judgment["request_id"] % 5 == 0}
        for judgment in read_rows(data_dir, "judgments")
        if judgment["judgment_id"] in cosines
    ]
    assert_rows_equal(scored_df.drop("probability"), expected)
    predictions = {
        ((r.request_id, r.passage_id), r.probability) for r in scored_df.collect()
    }
    assert len(predictions) == len(dict(predictions))
    assert all(0 < probability < 1 for _, probability in predictions)


def test_relevance_model_generalizes_without_label_leakage(spark, sample_dir, tmp_path):
    rows = collect_rows(quality.relevance_model(spark, sample_dir))
    cosines = compute_stored_embedding_cosines(sample_dir)
    holdout = [row for row in rows if row["held_out"]]
    labels, predictions = (
        [row[name] for row in holdout] for name in ("relevant", "probability")
    )
    baseline_auc = roc_area([cosines[row["judgment_id"]] for row in holdout], labels)
    assert roc_area(predictions, labels) >= baseline_auc - 0.03

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    base_rate = np.mean([row["relevant"] for row in rows if not row["held_out"]])
    assert log_loss(np.array(predictions)) < log_loss(base_rate)

    for table in ("requests", "passages"):
        shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)
    flipped_rows = [
        row | {"relevant": row["relevant"] != row["held_out"]} for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "judgments.parquet")
    assert_rows_equal(quality.relevance_model(spark, str(tmp_path)), flipped_rows)


def test_latent_embedder_outperforms_hashing_baseline(spark, sample_dir, settings):
    index = index_by_key(
        collect_rows(quality.embedder_fit(spark, sample_dir, settings))
    )
    assert index.keys() == index_by_key(read_rows(sample_dir, "passages")).keys()
    workspace = Workspace(spark, settings)
    model = latent_embedder(spark, workspace.folder("models/latent")).load()

    latent_scores, hashing_scores, labels = [], [], []
    for judgment, request, passage in read_judged_pairs(sample_dir):
        question = ((request["messages"] or [None])[-1] or {}).get("content") or ""
        a, b = (
            np.array(brute_force.text_vector(text))
            for text in (question, passage["chunk"])
        )
        hashing_scores.append(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1))
        latent_scores.append(model([question])[0] @ index[passage["id"]]["embedding"])
        labels.append(judgment["relevant"])
    assert roc_area(latent_scores, labels) > roc_area(hashing_scores, labels)
    report = spark.read.parquet(workspace.folder("reports/embedder/*")).first()
    assert report.roc_area == pytest.approx(roc_area(latent_scores, labels), abs=0.005)
