import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scoped_retrieval.embedders.base import Embedder, embed
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.embedders.latent import fit_latent_model, latent_embedder
from scoped_retrieval.embedders.onnx_model import onnx_embedder
from scoped_retrieval.embedders.store import EmbeddingStore
from scoped_retrieval.jobs import quality
from scoped_retrieval.settings import Settings
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    select_columns,
    read_deduplicated_rows,
)
from tests.support.faults import make_counting_embedder, stopped_before_publishing


def build_lookup_model(table: np.ndarray) -> bytes:
    """Build a serialized ONNX model with one Gather node that looks up each token in ``table``."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def field(tag: int, *content: int | bytes) -> bytes:
        if isinstance(content[0], int):
            return encode_varint(8 * tag) + encode_varint(content[0])
        return (
            encode_varint(8 * tag + 2)
            + encode_varint(sum(map(len, content)))
            + b"".join(content)
        )

    float32, int64 = 1, 7
    shape = [field(1, size) for size in table.shape]
    graph = field(
        7,
        field(
            1,
            field(1, b"table"),
            field(1, b"input_ids"),
            field(2, b"out"),
            field(4, b"Gather"),
        ),
        field(
            5, *shape, field(2, float32), field(8, b"table"), field(9, table.tobytes())
        ),
        field(11, field(1, b"input_ids"), field(2, field(1, field(1, int64)))),
        field(12, field(1, b"out"), field(2, field(1, field(1, float32)))),
    )
    return field(1, 8) + graph + field(8, field(2, 17))


@given(st.lists(st.text() | st.text("aAΣσİ_ \t\n'1½é́"), min_size=1))
@example(["ΟΔΟΣ ΟΔΟΣ.Σ İstanbul", "", " "])
@settings(deadline=None)
def test_hashing_embedder_matches_reference_implementation(texts):
    vectors = hashing_embedder().load()(texts)
    assert vectors.tolist() == [brute_force.text_vector(text) for text in texts]


def test_nulls_and_duplicates_are_not_sent_to_model(spark):
    embedder, embed_count = make_counting_embedder(spark)
    texts = spark.createDataFrame(
        [("a",), (None,), ("a",), ("b",)], "text STRING"
    ).coalesce(1)
    vectors = texts.select(embed("text", embedder).alias("vector")).filter(
        "size(vector) > 0"
    )
    assert [row.vector for row in vectors.collect()] == [
        brute_force.text_vector(t) for t in "aab"
    ]
    assert embed_count.value == 2


def test_embed_raises_on_dimension_mismatch(spark):
    mismatched_embedder = Embedder(
        "liar", 4, lambda: lambda texts: np.ones((len(texts), 1))
    )
    with pytest.raises(Exception, match="declares 4 dimensions"):
        spark.createDataFrame([("a",)], "text STRING").select(
            embed("text", mismatched_embedder)
        ).collect()


def test_onnx_embedder_does_not_truncate_long_text(spark):
    table = np.random.default_rng(0).standard_normal((50_257, 4), np.float32)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    embedder = onnx_embedder(
        spark, build_lookup_model(table), tokenizer_path, 4, max_tokens=5, batch_size=2
    )
    texts = [
        "short",
        "a much longer text " * 9 + "with its own ending",
        "<|endoftext|>",
    ]
    df = spark.createDataFrame(
        [(text,) for text in (*texts, "")], "text STRING"
    ).coalesce(1)
    *vectors, empty_text_vector = [
        row[0] for row in df.select(embed("text", embedder)).collect()
    ]
    expected = [
        brute_force.normalize(table[brute_force.tokens(text)].mean(axis=0))
        for text in texts
    ]
    assert np.allclose(vectors, expected, atol=1e-5) and empty_text_vector == [0] * 4


def test_resumed_run_reuses_saved_embeddings(spark, tmp_path):
    embedder, embed_count = make_counting_embedder(spark)
    store = EmbeddingStore(spark, str(tmp_path), embedder, texts_per_core=1)
    text_count = 4 * spark.sparkContext.defaultParallelism
    chunks = spark.range(3 * text_count).selectExpr(
        "id", f"nullif(string(id % {text_count}), '0') AS chunk"
    )
    with stopped_before_publishing(3):
        store.embed(chunks)
    saved_count = store.saved.read().count()
    count_before = embed_count.value
    assert 0 < saved_count < text_count
    for _ in range(2):
        rows = store.embed(chunks).collect()
        assert (
            len(rows) == 3 * text_count
            and embed_count.value - count_before == text_count - saved_count
        )
        assert all(row.embedding == brute_force.text_vector(row.chunk) for row in rows)


def test_interrupted_job_resumes_with_default_settings(spark, sample_dir, tmp_path):
    (embedder, embed_count), job_settings = make_counting_embedder(spark), Settings(
        str(tmp_path)
    )
    with stopped_before_publishing(2):
        quality.embed_with_model(spark, sample_dir, job_settings, embedder=embedder)
    count_before = embed_count.value
    chunks = quality.embed_with_model(
        spark, sample_dir, job_settings, embedder=embedder
    )
    assert (
        0 < embed_count.value - count_before < chunks.select("chunk").distinct().count()
    )


def test_each_chunk_embedding_matches_its_text(spark, awkward_dir):
    expected = brute_force.build_text_index(
        brute_force.chunks(read_deduplicated_rows(awkward_dir, "articles"))
    )
    embedded = quality.embed_with_model(spark, awkward_dir, embedder=hashing_embedder())
    columns = ["id", "parent_id", "chunk_no", "chunk", "embedding"]
    assert_rows_equal(embedded.select(columns), select_columns(expected, columns))


def test_latent_embedder_relates_synonyms_that_never_cooccur(spark, tmp_path):
    texts = [
        "car engine road",
        "automobile engine road",
        "pear fruit tree",
        "apple fruit tree",
        None,
    ]
    fit_latent_model(
        spark.createDataFrame([(t,) for t in texts], "chunk STRING"), str(tmp_path), 2
    )
    model = latent_embedder(spark, str(tmp_path)).load()
    car, automobile, apple, unknown = model(["car", "automobile", "apple", "zebra"])
    assert car @ automobile > 0.9 > 0.3 > abs(car @ apple)
    assert not unknown.any()


def test_latent_embedder_retrieves_single_word_passages_in_large_vocabulary(
    spark, tmp_path
):
    texts = [f"name{n}" for n in range(45_000)]
    chunks = spark.createDataFrame([(text,) for text in texts], "chunk STRING")
    fit_latent_model(chunks, str(tmp_path), 32)
    model = latent_embedder(spark, str(tmp_path)).load()
    target_indices = range(0, 45_000, 450)
    cosines = model([f"NAME{n}?" for n in target_indices]) @ model(texts).T
    assert np.allclose(cosines[range(100), target_indices], 1, atol=1e-5)
    assert np.mean(cosines.argmax(axis=1) == target_indices) >= 0.95
