"""Tests that tasks process text in bounded slices, regardless of Spark's batch size."""

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import embed
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.embedders.store import EmbeddingStore
from scoped_retrieval.functions.ragged import iter_text_slices
from scoped_retrieval.operators import chunking
from scoped_retrieval.workspace import Workspace

TEXTS, TEXT_BYTES = 200, 100_003
MAX_SLICE_BYTES = (1 << 20) + TEXT_BYTES


@pytest.fixture
def long_texts(spark):
    text = F.concat(F.format_string("%03d", "id"), F.repeat(F.lit(" word"), 20_000))
    return spark.range(TEXTS, numPartitions=1).withColumn("text", text)


@pytest.fixture
def measuring_embedder():
    """Return an embedder that maps each text to (its length, total text length in the model call)."""

    def model(texts):
        return np.array([(len(text), sum(map(len, texts))) for text in texts])

    return dataclasses.replace(hashing_embedder(2), load=lambda: model)


def assert_texts_intact_within_slice_limit(embedded_df):
    text_sizes, slice_sizes = np.array(
        [row[0] for row in embedded_df.select("embedding").collect()]
    ).T
    assert (
        text_sizes.tolist() == [TEXT_BYTES] * TEXTS
        and slice_sizes.max() <= MAX_SLICE_BYTES
    )


@pytest.mark.parametrize("texts", [[], [None], ["a", "b" * (3 << 20), None, "", "c"]])
def test_slices_preserve_text_content_and_order(texts):
    slices = iter_text_slices([pa.array(texts, pa.string())] * 2)
    assert [
        text for text_slice in slices for text in text_slice.to_pylist()
    ] == texts * 2


def test_embed_passes_long_texts_to_model_in_slices(long_texts, measuring_embedder):
    assert_texts_intact_within_slice_limit(
        long_texts.withColumn("embedding", embed("text", measuring_embedder))
    )


def test_chunking_does_not_copy_entire_batch(long_texts):
    def splitter(text):
        return [text[:3], str(pa.total_allocated_bytes())]

    chunks = chunking.chunk_with_splitter(long_texts, splitter).collect()
    assert [(row.parent_id, row.chunk) for row in chunks[::2]] == [
        (n, f"{n:03}") for n in range(TEXTS)
    ]
    assert max(int(row.chunk) for row in chunks[1::2]) < TEXTS * TEXT_BYTES


def test_index_build_embeds_in_slices(spark, settings, long_texts, measuring_embedder):
    index = Workspace(spark, settings).index(measuring_embedder)
    index.create(long_texts.withColumnRenamed("text", "chunk"))
    assert_texts_intact_within_slice_limit(index.read())


def test_store_embeds_each_batch_in_slices(
    spark, tmp_path, long_texts, measuring_embedder
):
    store = EmbeddingStore(spark, str(tmp_path), measuring_embedder)
    assert_texts_intact_within_slice_limit(store.embed(long_texts, "text"))
