"""Relevance model, trained on rater labels, that predicts whether a passage answers a request."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.embedders.base import embed_text_column
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.functions.messages import last_message
from scoped_retrieval.functions.vectors import cosine, is_valid_vector
from scoped_retrieval.plans.sizing import spread
from scoped_retrieval.plans.skew import skew_join

FEATURES = ("cosine", "word_cosine")

_REGULARIZATION = 0.001
_MARGIN = 1e-6


def with_features(
    pairs: DataFrame, requests: DataFrame, passages: DataFrame, dimension: int
) -> DataFrame:
    """Add :data:`FEATURES` to each ``(request_id, passage_id)`` pair with two valid embeddings.

    The features are the cosine similarities of the stored embeddings and of the two texts' hashed
    word vectors. Pairs with a missing or invalid embedding are dropped.
    """
    is_valid = is_valid_vector("embedding", dimension)
    valid_requests = requests.filter(is_valid).select(
        "request_id",
        last_message().alias("_question"),
        F.col("embedding").alias("_asked"),
    )
    valid_passages = passages.filter(is_valid).select(
        F.col("id").alias("passage_id"), "chunk", "embedding"
    )
    joined = spread(
        skew_join(
            skew_join(pairs, valid_requests, "request_id"), valid_passages, "passage_id"
        )
    )

    embedder = hashing_embedder()
    word_vectors = [
        embed_text_column(name, embedder, packed=True)
        for name in ("_question", "chunk")
    ]
    return joined.select(
        *pairs.columns,
        cosine("_asked", "embedding").alias("cosine"),
        cosine(*word_vectors).alias("word_cosine"),
    )


def fit(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the features and ``relevant`` labels, and save the model."""
    # Add one neutral example per class so the fit is defined even if one or both classes are absent.
    neutral = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("relevant"),
        *[F.lit(0.5).alias(name) for name in FEATURES],
    )
    training = _with_feature_vector(examples.select(neutral.columns).union(neutral))
    training = training.withColumn("label", F.col("relevant").cast("double"))
    LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(training).save(
        model_path
    )


def score(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` to feature rows, clipped strictly between 0 and 1."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(pairs)
    )
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(F.greatest(probability, F.lit(_MARGIN)), F.lit(1 - _MARGIN))
    return scored.select(*pairs.columns, clipped.alias("probability"))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))
