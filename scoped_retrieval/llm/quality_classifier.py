"""A text classifier on learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, with all feature types weighted equally, and a softmax
layer maps that mean to class probabilities. The table and the layer are trained by stochastic
gradient descent (SGD) in parallel tasks, whose models are averaged after every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays, batches
from scoped_retrieval.plans import sizing

NUM_CLASSES = 2
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5

_NGRAM_PADDING = " " * (LONGEST_NGRAM - 1)
_NUM_FEATURE_TYPES = 2 + LONGEST_NGRAM - SHORTEST_NGRAM + 1
_SLICE_BYTES = 1 << 18
_PARAMETER_BLOCK_SIZE = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``max_rows`` labelled documents are sampled by id hash and used without truncation.
    They are distributed across ``tasks`` tasks. In each of the ``passes`` epochs, a task iterates
    over its rows once, or cycles through them until it has made ``min_steps`` updates.
    """

    max_rows: int = 6000
    tasks: int = 4
    passes: int = 3
    min_steps: int = 400
    learning_rate: float = 1.0
    hash_bits: int = 18
    dimension: int = 8
    seed: int = 0


class Classifier:
    """An embedding table and a softmax layer, stored as views of one flat parameter vector."""

    def __init__(
        self, hash_bits: int, dimension: int, parameters: np.ndarray | None = None
    ):
        table_size = dimension << hash_bits
        layer_size = dimension * NUM_CLASSES
        if parameters is None:
            parameters = np.zeros(table_size + layer_size + NUM_CLASSES, np.float32)
        self.hash_bits = hash_bits
        self.parameters = parameters
        self.embeddings = parameters[:table_size].reshape(-1, dimension)
        self.weights = parameters[table_size : table_size + layer_size].reshape(
            dimension, NUM_CLASSES
        )
        self.bias = parameters[table_size + layer_size :]

    def step(self, text: pa.Array, label: int, learning_rate: float) -> None:
        """Apply one SGD update for the cross-entropy loss on a single text."""
        ids_by_type = [
            feature_ids.astype(np.int32)
            for feature_ids, _ in features(text, self.hash_bits)
        ]
        feature_ids, inverse = np.unique(
            np.concatenate(ids_by_type), return_inverse=True
        )
        sizes = list(map(len, ids_by_type))
        pool_weights = np.bincount(
            inverse, 1 / (_NUM_FEATURE_TYPES * np.repeat(sizes, sizes))
        ).astype(np.float32)
        vectors = self.embeddings.take(feature_ids, axis=0)
        mean = pool_weights @ vectors
        error = _softmax(mean @ self.weights + self.bias)
        error[label] -= 1
        # Scale the update so that the mean embedding's step size is independent of text length.
        vectors -= np.outer(
            pool_weights / (pool_weights @ pool_weights),
            learning_rate * (self.weights @ error),
        )
        self.embeddings[feature_ids] = vectors
        self.weights -= learning_rate * np.outer(mean, error) / (1 + mean @ mean)
        self.bias -= learning_rate * error / (1 + mean @ mean)


def features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the embedding indices of all occurrences and the per-text offsets, by feature type."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - hash_bits)).view(
            np.int64
        )

    words, offsets = arrays.words(texts)
    hashes = arrays.hashes(words)
    yield to_feature_ids(hashes), offsets

    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[offsets] = 0
    # Map all bigrams of a repeated word to one feature, so repetition is detected for unseen words.
    bigrams = np.where(
        prev_hashes[:-1] == hashes,
        np.uint64(1),
        prev_hashes[:-1] * arrays.GOLDEN_RATIO_64 + ~hashes,
    )
    yield to_feature_ids(bigrams), offsets

    strings = arrays.objects(texts)
    offsets = arrays.offsets_from_lengths(
        [len(_NGRAM_PADDING) + len(text) for text in strings]
    )
    characters = arrays.code_points(_NGRAM_PADDING.join(["", *strings, ""]))
    ngrams = np.ones(offsets[-1], np.uint64)
    for length in range(1, LONGEST_NGRAM + 1):
        ngrams *= arrays.GOLDEN_RATIO_64
        ngrams += characters[length - 1 :][: len(ngrams)]
        if length >= SHORTEST_NGRAM:
            yield to_feature_ids(ngrams), offsets


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    id_col: str = "doc_id",
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a binary classifier that predicts label 0 or 1 from the text alone.

    ``labels`` holds ids and their label. Rows with a null id or any other label are ignored, as
    are ids with conflicting labels or no matching document. Documents are deduplicated by id,
    keeping the lexicographically smallest text, and null text is treated as empty. With no training
    examples, the classifier scores every text 0.5. The result is independent of input partitioning.
    """
    examples, totals = sizing.materialize_with_aggregates(
        _build_training_examples(docs, labels, label_col, text_col, id_col, training),
        count=F.count("*"),
    )
    model = Classifier(training.hash_bits, training.dimension)
    if not totals["count"]:
        return model
    init_std = training.dimension**-0.5
    model.weights[:] = np.random.default_rng(training.seed).normal(
        0, init_std, model.weights.shape
    )

    for epoch in range(training.passes):
        _run_epoch(examples, model.parameters, training, epoch)
    return model


def score_texts(
    docs: DataFrame, model: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1 given the full text.

    Null text is treated as empty, identical texts get the same score, and empty input produces
    empty output.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model, text_col))


def filter_by_score(
    docs: DataFrame, model: Classifier, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return rows that :func:`score_texts` scores at least ``threshold``, with the input schema."""
    return docs.filter(_score_column(docs.sparkSession, model, text_col) >= threshold)


def _score_column(spark: SparkSession, model: Classifier, text_col: str) -> Column:
    # The logits are linear in the embeddings, so project the table once instead of every mean.
    feature_logits = batches.share(spark, (model.embeddings @ model.weights).T.copy())
    bias = model.bias.copy()
    hash_bits = model.hash_bits

    def score(texts: pa.Array) -> pa.Array:
        mean_logits = np.zeros((len(texts), NUM_CLASSES))
        for feature_ids, offsets in features(texts, hash_bits):
            nonempty = np.flatnonzero(counts := np.diff(offsets))
            for label, class_logits in enumerate(feature_logits.value):
                sums = np.add.reduceat(
                    class_logits.take(feature_ids), offsets[nonempty], dtype=float
                )
                mean_logits[nonempty, label] += sums / (
                    _NUM_FEATURE_TYPES * counts[nonempty]
                )
        return pa.array(_softmax(mean_logits + bias)[:, 1])

    return batches.sliced_udf(score, "DOUBLE", _SLICE_BYTES)(
        batches.sanitize_text(text_col)
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    text_col: str,
    id_col: str,
    training: TrainingConfig,
) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .select("id", "label", F.xxhash64(F.lit(training.seed), "id").alias("draw"))
        .orderBy("draw", "id")
        .limit(training.max_rows)
    )
    # Assign each class round-robin so every task has the same class balance, even for a rare class.
    rank_in_class = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "id")
    )
    return (
        texts.join(
            F.broadcast(
                sampled_labels.withColumn("task", rank_in_class % training.tasks)
            ),
            "id",
        )
        .groupBy("id", "label", "draw", "task")
        .agg(F.min(batches.sanitize_text("text")).alias("text"))
        .drop("id")
    )


def _run_epoch(
    examples: DataFrame, parameters: np.ndarray, training: TrainingConfig, epoch: int
) -> None:
    """Run SGD from ``parameters`` in every task, then overwrite them with the averaged results.

    Averaging runs block by block on the executors, so only one model is collected to the driver.
    """
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)
    offsets = np.append(
        np.arange(0, len(parameters), _PARAMETER_BLOCK_SIZE), len(parameters)
    )

    def train_partition(partition: pa.Table) -> pa.Table:
        model = Classifier(
            training.hash_bits, training.dimension, broadcast_params.value.copy()
        )
        partition, task_id = partition.sort_by("draw"), partition["task"][0].as_py()
        texts = partition["text"].combine_chunks()
        labels = partition["label"].to_numpy()
        order = np.random.default_rng([training.seed, epoch, task_id]).permutation(
            len(partition)
        )
        order = np.resize(order, max(len(order), training.min_steps))
        for step, row in enumerate(order):
            progress = (epoch + step / len(order)) / training.passes
            model.step(
                texts[row : row + 1],
                labels[row],
                training.learning_rate * (1 - progress),
            )
        blocks = arrays.binary_array(model.parameters, offsets)
        block_ids = np.arange(len(blocks), dtype=np.int32)
        return pa.table(
            {
                "part": block_ids,
                "task": np.full_like(block_ids, task_id),
                "block": blocks,
            }
        )

    def average_blocks(group: pa.Table) -> pa.Table:
        blocks = arrays.flat_bytes(
            group.sort_by("task")["block"].combine_chunks()
        ).view(np.float32)
        mean = blocks.reshape(len(group), -1).mean(axis=0)
        return pa.table({"part": group["part"][:1], "block": [mean.tobytes()]})

    averaged_blocks = (
        examples.repartitionById(training.tasks, "task")
        .groupBy("task")
        .applyInArrow(train_partition, "part INT, task INT, block BINARY")
        .repartitionById(len(offsets) - 1, "part")
        .groupBy("part")
        .applyInArrow(average_blocks, "part INT, block BINARY")
    )
    for block_id, block in averaged_blocks.collect():
        parameters[offsets[block_id] : offsets[block_id + 1]] = np.frombuffer(
            block, np.float32
        )
    broadcast_params.destroy()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
