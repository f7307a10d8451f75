"""Helpers to inject a failure at a chosen point in a job and to count embedded texts."""

import contextlib
import dataclasses
import itertools

import pytest
from pyspark.sql import SparkSession

from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.sources import files


@contextlib.contextmanager
def stopped_before_publishing(number: int):
    """Fail the ``number``-th publish of a file or directory and assert that the block raises."""
    call_counter = itertools.count(1)
    original_publish = files.publish

    def failing_publish(*args):
        if next(call_counter) == number:
            raise RuntimeError("stopped by the test")
        original_publish(*args)

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(files, "publish", failing_publish)
        yield


def make_counting_embedder(spark: SparkSession):
    """Return a wrapped default embedder and an accumulator that counts the texts it embeds."""
    base_embedder = hashing_embedder()
    text_count = spark.sparkContext.accumulator(0)

    def load():
        model = base_embedder.load()

        def count_and_embed(texts):
            text_count.add(len(texts))
            return model(texts)

        return count_and_embed

    return dataclasses.replace(base_embedder, load=load), text_count
