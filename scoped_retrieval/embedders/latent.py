"""A dense embedder learned from the corpus by latent semantic analysis (Deerwester et al., 1990).

Words that co-occur in passages get similar vectors, so a query can match a passage without any
lexical overlap. The singular vectors are computed by subspace iteration (Halko et al., 2011).

There is no minimum word frequency and no stored word list. Each word is hashed to two signed
buckets, and two words rarely collide in both (Serrà and Karatzoglou, 2017).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.embedders.base import Embedder, Model
from scoped_retrieval.functions.vectors import from_matrix, normalize_rows
from scoped_retrieval.functions.words import count_words, split_words
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.sums import tree_sum
from scoped_retrieval.sources.versions import VersionLog

NUM_HASH_BUCKETS = 1 << 16

_BUCKETS_PER_WORD = 2
_POWER_ITERATIONS = 2
_OVERSAMPLING_DIMS = 8


def fit_latent_model(
    chunks: DataFrame, model_dir: str, dimension: int = 256, seed: int = 0
) -> None:
    """Fit word vectors on the ``chunk`` column and save them to ``model_dir``.

    Texts are deduplicated so that boilerplate does not get its own component. Components are
    whitened to equal variance; otherwise those that only separate languages would dominate.
    """
    spark = chunks.sparkSession
    texts = sizing.materialize_with_size(
        sizing.spread(chunks.select("chunk").dropna().distinct())
    )

    def count_doc_freq(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _hash_word_features(batch["chunk"])[1].ravel(), minlength=NUM_HASH_BUCKETS
        )

    doc_freq = tree_sum(
        texts.rows, count_doc_freq, np.zeros(NUM_HASH_BUCKETS, np.int64)
    )
    used_buckets = np.flatnonzero(doc_freq)
    vocabulary = pa.table(
        {
            "slot": used_buckets,
            "rarity": np.log(1 + texts.count / doc_freq[used_buckets]),
        }
    )
    shape = len(vocabulary), dimension + _OVERSAMPLING_DIMS
    components = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        gram_product = _gram_matrix_product(texts.rows, vocabulary, components)
        components, inv_singular_values = _principal_axes(gram_product)
    basis = (components * np.sqrt(inv_singular_values))[:, :dimension]

    versions = VersionLog(spark, model_dir)
    metadata = {
        "words": versions.new_folder(),
        "dimension": dimension,
        "name": f"latent-{dimension}-{hashlib.sha256(basis.tobytes()).hexdigest()[:12]}",
    }
    model_df = spark.createDataFrame(
        vocabulary.append_column("vector", from_matrix(basis))
    )
    model_df.write.parquet(metadata["words"])
    versions.publish(metadata)


def latent_embedder(spark: SparkSession, model_dir: str) -> Embedder:
    """Load the latest saved embedder. Vectors have unit norm, or are zero if no word is known."""
    metadata = VersionLog(spark, model_dir).current()
    model_table = spark.read.parquet(metadata["words"]).toArrow().sort_by("slot")
    basis = (
        model_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, metadata["dimension"])
    )
    model_broadcast = spark.sparkContext.broadcast(
        (model_table.drop_columns("vector"), basis)
    )

    def load() -> Model:
        vocabulary, vectors = model_broadcast.value

        def model(texts: list[str]) -> np.ndarray:
            return normalize_rows(
                _sparse_dense_matmul(*_tf_idf(texts, vocabulary), vectors, len(texts))
            )

        return model

    return Embedder(metadata["name"], metadata["dimension"], load, batch_size=10_000)


def _hash_word_features(
    texts: pa.Array | list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash buckets and signed weights of each distinct (text, word) pair."""
    rows, codes, distinct_words = split_words(texts)
    rows, codes, term_freq = count_words(rows, codes)
    digest_size = 4 * _BUCKETS_PER_WORD
    digests = (
        hashlib.sha256(word.encode()).digest()[:digest_size]
        for word in distinct_words.to_pylist()
    )
    hashes = np.frombuffer(b"".join(digests), "<i4").reshape(-1, _BUCKETS_PER_WORD)[
        codes
    ]
    return (
        rows,
        hashes % NUM_HASH_BUCKETS,
        np.where(hashes < 0, -1, 1) * (1 + np.log(term_freq))[:, None],
    )


def _tf_idf(
    texts: list[str], vocabulary: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalized TF-IDF matrix of the texts in COO format (rows, columns, values)."""
    rows, buckets, weights = _hash_word_features(texts)
    bucket_to_column = np.full(NUM_HASH_BUCKETS, -1)
    bucket_to_column[vocabulary["slot"]] = np.arange(len(vocabulary))
    in_vocabulary = (bucket_to_column[buckets] >= 0).all(axis=1)
    columns = bucket_to_column[buckets[in_vocabulary]]
    # Collisions only lower a bucket's IDF, so use the highest IDF among the word's buckets.
    values = weights[in_vocabulary] * vocabulary["rarity"].to_numpy()[columns].max(
        axis=1, keepdims=True
    )
    rows = np.repeat(rows[in_vocabulary], _BUCKETS_PER_WORD)
    values = values.ravel()
    norms = np.sqrt(np.bincount(rows, values**2))
    return rows, columns.ravel(), (values / norms[rows]).astype(np.float32)


def _gram_matrix_product(
    texts: DataFrame, vocabulary: pa.Table, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` in one pass, where ``X`` is the TF-IDF matrix of all texts."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast((vocabulary, basis))

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        idf_table, vectors = model_broadcast.value
        rows, columns, values = _tf_idf(batch["chunk"].to_pylist(), idf_table)
        embeddings = _sparse_dense_matmul(rows, columns, values, vectors, len(batch))
        return _sparse_dense_matmul(columns, rows, values, embeddings, len(vectors))

    total = tree_sum(texts, compute_partial_product, np.zeros_like(basis))
    model_broadcast.destroy()
    return total


def _principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and inverse singular values of a tall matrix.

    Both are ordered by descending singular value and are zero beyond the matrix's rank.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T.astype(np.float64) @ matrix)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-10
    inverse = is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    return matrix @ (eigenvectors * inverse)[:, ::-1].astype(np.float32), inverse[
        ::-1
    ].astype(np.float32)


def _sparse_dense_matmul(
    rows, columns, values, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    dense_cols = np.ascontiguousarray(dense.T)
    return np.array(
        [np.bincount(rows, col[columns] * values, num_rows) for col in dense_cols], "f"
    ).T
