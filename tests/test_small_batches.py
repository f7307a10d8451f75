"""Check that batches sent to Python workers are bounded in size, regardless of partition size."""

import pytest

from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.embedders.store import EmbeddingStore
from scoped_retrieval.jobs import serving
from scoped_retrieval.operators import retrieval
from scoped_retrieval.plans.batches import MAX_BATCH_BYTES_KEY, small_batches
from scoped_retrieval.workspace import Workspace
from tests.support.sessions import configured
from tests.support.workers import (
    assert_texts_intact_in_small_batches,
    texts_with_batch_sizes,
)


def test_small_batches_restores_session_conf(spark):
    with pytest.raises(KeyError), small_batches(spark):
        with small_batches(spark):
            pass
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
        raise KeyError
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    with configured(spark, {MAX_BATCH_BYTES_KEY: "64k"}):
        with small_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64k"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64k"


def test_retrieval_uses_small_batches(spark, awkward_dir, monkeypatch):
    batch_limits, knn_join = [], retrieval.knn_join

    def spy_knn_join(*args):
        batch_limits.append(spark.conf.get(MAX_BATCH_BYTES_KEY, None))
        return knn_join(*args)

    monkeypatch.setattr(retrieval, "knn_join", spy_knn_join)
    assert (
        serving.articles_to_answers(spark, awkward_dir)
        .filter("size(hit_ids) = 2")
        .count()
        > 0
    )
    assert batch_limits == ["1m"]


def test_index_create_uses_small_batches(spark, settings):
    index = Workspace(spark, settings).index(hashing_embedder(2))
    index.create(texts_with_batch_sizes(spark))
    assert_texts_intact_in_small_batches(index.read())


def test_embedding_store_uses_small_batches(spark, tmp_path):
    store = EmbeddingStore(spark, str(tmp_path), hashing_embedder(2))
    assert_texts_intact_in_small_batches(store.embed(texts_with_batch_sizes(spark)))


def test_chunk_table_create_and_append_use_small_batches(spark, settings):
    table = Workspace(spark, settings).chunk_table()
    table.create(texts_with_batch_sizes(spark))
    table.append(texts_with_batch_sizes(spark))
    assert_texts_intact_in_small_batches(table.read(), copies=2)
