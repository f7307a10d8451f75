"""Computes weighted MinHash sketches of documents from corpus-wide TF-IDF shingle weights.

Document frequencies are exact, without shuffling one row per shingle. Documents are hash
partitioned into small batches. Each batch pre-aggregates its shingle counts and sends one packed
array per hash range to the task that owns that range. That task sums the counts from all batches
and returns the totals for each array in the same order. A shingle that occurs in every document
therefore costs one entry per batch, and a duplicated text is shingled and sketched once per batch.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays
from scoped_retrieval.llm.weighted_minhash import (
    WeightedMinHashSampler,
    WeightedSet,
    count_shingles,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join

_BATCH_BYTES = 2 << 20
_MIN_BATCH_BYTES = 1 << 18
_ROW_BYTES = 64
# The high bits of a hash select its range. Each range holds few enough shingles that the low six
# bytes are sufficient to distinguish them, regardless of corpus size.
_SHUFFLE_ENTRY_BYTES = 6


class SketchedCorpus(NamedTuple):
    """A corpus as two materialized DataFrames, with each text's MD5 ``digest`` as the join key.

    ``rows`` has every input row's ``doc_id``. ``texts`` has each text at least once, with its
    ``sketch``, its number of ``shingles`` and their ``weights`` (float32, ordered by shingle hash).
    """

    rows: DataFrame
    texts: DataFrame


def sketch_documents(
    docs: DataFrame, shingle_size: int, sampler: WeightedMinHashSampler
) -> SketchedCorpus:
    """Compute sketches for a DataFrame of ``doc_id`` and ``text``. Texts must not be null."""
    keyed_docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    metadata_cols = {
        "digest": F.md5("text"),
        "size": F.octet_length("text") + _ROW_BYTES,
    }
    doc_metadata, totals = sizing.materialize_with_aggregates(
        keyed_docs.withColumns(metadata_cols).drop("text"),
        documents=F.count("*"),
        size=F.sum("size"),
    )
    num_docs = totals["documents"]
    total_bytes = totals["size"] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_batches = math.ceil(
        max(
            total_bytes / _BATCH_BYTES, min(parallelism, total_bytes / _MIN_BATCH_BYTES)
        )
    )
    num_ranges = math.ceil(num_batches / 2)

    def count_batch(batch: pa.Table) -> pa.Table:
        distinct_texts, text_counts = _count_distinct_texts(batch)
        shingle_sets = count_shingles(distinct_texts, shingle_size)
        hashes, counts = np.unique(
            np.concatenate([s.shingles for s in shingle_sets]), return_counts=True
        )
        for i in np.flatnonzero(text_counts > 1):
            counts[np.searchsorted(hashes, shingle_sets[i].shingles)] += (
                text_counts[i] - 1
            )
        range_ids, range_sizes = np.unique(
            (hashes >> 32) * num_ranges >> 32, return_counts=True
        )
        low_bytes = (
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SHUFFLE_ENTRY_BYTES]
        )
        return pa.table(
            {
                "hash_range": range_ids.astype(np.int64),
                "asker": np.full(len(range_ids), batch["batch"][0].as_py()),
                "hashes": arrays.binary_array(
                    low_bytes, arrays.offsets_from_lengths(range_sizes)
                ),
                "counts": arrays.binary_array(
                    counts.astype("<f4"), arrays.offsets_from_lengths(range_sizes)
                ),
            }
        )

    def sketch_batch(batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        distinct_texts, _ = _count_distinct_texts(batch)
        shingle_sets = count_shingles(distinct_texts, shingle_size)
        inverse = np.unique(
            np.concatenate([s.shingles for s in shingle_sets]), return_inverse=True
        )[1]
        doc_freqs = _unpack_values(
            global_counts.sort_by("hash_range")["counts"], "<f4"
        )[inverse]
        weights = np.concatenate([s.weights for s in shingle_sets]) * rarity(
            doc_freqs, num_docs
        )
        weights = weights.astype("<f4")
        offsets = arrays.offsets_from_lengths([len(s.shingles) for s in shingle_sets])
        weighted_sets = map(
            WeightedSet,
            (s.shingles for s in shingle_sets),
            np.split(weights, offsets[1:-1]),
        )
        return pa.table(
            {
                "digest": [
                    hashlib.md5(text.as_buffer()).hexdigest() for text in distinct_texts
                ],
                "sketch": list(map(sampler.sketch, weighted_sets)),
                "shingles": np.diff(offsets),
                "weights": arrays.binary_array(weights, offsets),
            }
        )

    collapsed_docs = collapse_skewed_duplicates(
        keyed_docs.select("key", "text"), doc_metadata
    )
    batched_docs = collapsed_docs.select(
        F.pmod("key", F.lit(num_batches)).alias("batch"), "text", "copies"
    )
    global_counts = (
        batched_docs.groupBy("batch")
        .applyInArrow(
            count_batch, "hash_range LONG, asker LONG, hashes BINARY, counts BINARY"
        )
        .groupBy("hash_range")
        .applyInArrow(_sum_range_counts, "hash_range LONG, asker LONG, counts BINARY")
    )
    sketches = (
        batched_docs.groupBy("batch")
        .cogroup(global_counts.groupBy("asker"))
        .applyInArrow(
            sketch_batch, "digest STRING, sketch BINARY, shingles LONG, weights BINARY"
        )
    )
    return SketchedCorpus(
        doc_metadata.select("doc_id", "digest"), sizing.materialize(sketches)
    )


def collapse_skewed_duplicates(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return rows of ``key`` and ``text``, each with the number of ``copies`` it represents.

    Hash partitioning cannot spread identical rows. Duplicates that would skew a batch, based on
    each row's ``key`` and ``size`` in ``sizes``, are counted map-side and collapsed into one row.
    """
    duplicate_bytes = sizes.groupBy("key").agg(
        (F.sum("size") - F.max("size")).alias("surplus")
    )
    hot_keys = sizing.materialize_with_size(
        duplicate_bytes.filter(F.col("surplus") > _MIN_BATCH_BYTES).select("key")
    )
    texts = texts.withColumn("copies", F.lit(1).cast("long"))
    if hot_keys.count == 0:
        return texts
    skewed, non_skewed = (
        skew_join(texts, hot_keys.for_join(), "key", how)
        for how in ("left_semi", "left_anti")
    )
    return non_skewed.unionByName(
        skewed.groupBy("key", "text").agg(F.count("*").alias("copies"))
    )


def rarity(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the inverse document frequency 1 + log(N / df), using a base-N logarithm.

    The result ranges from 1 to 2 for any corpus size. With a natural logarithm, a text duplicated a
    million times would have negligible weight relative to the few words changed in each copy.
    """
    return 1 + np.log(num_docs / doc_freqs.astype(float)) / math.log(max(num_docs, 2))


def _count_distinct_texts(batch: pa.Table) -> tuple[pa.Array, np.ndarray]:
    encoded = batch["text"].combine_chunks().dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices, batch["copies"]).astype(
        np.int64
    )


def _sum_range_counts(asked: pa.Table) -> pa.Table:
    low_bytes = _unpack_values(asked["hashes"], np.uint8).reshape(
        -1, _SHUFFLE_ENTRY_BYTES
    )
    hashes = (
        np.pad(low_bytes, [(0, 0), (0, 8 - _SHUFFLE_ENTRY_BYTES)]).view("<u8").ravel()
    )
    inverse = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(inverse, _unpack_values(asked["counts"], "<f4"))[
        inverse
    ].astype("<f4")
    offsets = (
        arrays.value_offsets(asked["hashes"].combine_chunks()) // _SHUFFLE_ENTRY_BYTES
    )
    result = asked.select(["hash_range", "asker"])
    return result.append_column("counts", arrays.binary_array(totals, offsets))


def _unpack_values(packed: pa.ChunkedArray, dtype) -> np.ndarray:
    return arrays.flat_bytes(packed.combine_chunks()).view(dtype)
