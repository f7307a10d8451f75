"""Clusters near-duplicate documents with weighted MinHash and locality-sensitive hashing (LSH).

Sketches of TF-IDF weighted shingles are split into bands, and texts that match on a whole band
share a bucket. Every pair in a bucket is either compared or already known to be in the same
cluster, but candidate pairs are never materialized as rows. Each bucket is processed in tiles of
bounded size. A tile prefilters its pairs by sketch, verifies the candidates by exact weighted
Jaccard similarity, and emits only the edges that merge two clusters.

A large bucket is first processed block by block, which is enough to connect a large group of near
duplicates. Texts still outside the bucket's largest cluster are then compared with the full bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoped_retrieval.llm import batches
from scoped_retrieval.llm.sessions import frugal
from scoped_retrieval.llm.tfidf_sketches import sketch_documents
from scoped_retrieval.llm.weighted_minhash import (
    WeightedMinHashSampler,
    WeightedSet,
    count_shingles,
    weighted_jaccard,
)
from scoped_retrieval.operators.components import connected_components
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join

# Tile sides: _EVERYONE compares all pairs. Otherwise, texts outside the bucket's largest cluster
# (_STRAYS) are compared with the texts of the whole bucket (_MEMBERS).
_EVERYONE, _STRAYS, _MEMBERS = range(3)
_PREFILTER_STD_DEVS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate at the threshold is about 1 in 15,000.
    ``block_texts`` and ``block_shingles`` bound per-task memory and never change the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    seed: int = 0
    block_texts: int = 256
    block_shingles: int = 1 << 20


class _TileEntry(NamedTuple):
    """A text assigned to a tile, with its current connected component."""

    bucket: int
    tile: int
    band: int
    side: int
    digest: str
    component: str
    sketch: bytes
    shingles: bytes = b""
    weights: bytes = b""


_PREFILTER_FIELDS = _TileEntry._fields[:-2]


def duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's id with the ``class_id`` and ``class_size`` (in rows) of its cluster.

    A cluster is a connected component of the near-duplicate graph, identified by its minimum
    document id. Case and whitespace are ignored. A text shorter than a shingle matches only the
    same words, and null, empty and blank texts form one cluster. Repeated rows count as ordinary
    duplicates. Rows with a null id are included, and a cluster of only such rows has a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    members = _cluster_members(docs, similarity, text, doc_id)
    class_id = F.col("keeper.doc_id").alias("class_id")
    return members.select(F.col("doc_id").alias(doc_id), class_id, "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per :func:`duplicate_classes` cluster, one whose id is the cluster id."""
    digest_col = batches.unique_column_name(docs, "digest")
    canonical_col = batches.unique_column_name(docs, "keeper")

    def is_canonical(id_name: str, digest_name: str, canonical: Column) -> Column:
        return F.col(id_name).eqNullSafe(canonical["doc_id"]) & (
            F.col(digest_name) == canonical["digest"]
        )

    members = _cluster_members(docs, similarity, text, doc_id).where(
        F.col("class_size") > 1
    )
    repeated = F.count_if(is_canonical("doc_id", "digest", F.col("keeper"))) > 1
    canonical_lookup = sizing.materialize_with_size(
        members.groupBy(F.col("digest").alias(digest_col), "keeper")
        .agg(F.col("keeper").withField("repeated", repeated).alias(canonical_col))
        .drop("keeper")
    )
    deduped = (
        docs.withColumn(digest_col, F.md5(batches.sanitize_text(text)))
        .join(canonical_lookup.for_join(), digest_col, "left")
        .where(
            F.col(canonical_col).isNull()
            | is_canonical(doc_id, digest_col, F.col(canonical_col))
        )
    )
    # Full rows only need deduplicating when a canonical row's id and text occur more than once.
    is_repeated = F.col(canonical_col)["repeated"].eqNullSafe(True)
    if not canonical_lookup.rows.where(is_repeated).isEmpty():
        deduped = deduped.where(~is_repeated).union(
            deduped.where(is_repeated).dropDuplicates([digest_col])
        )
    return deduped.drop(digest_col, canonical_col)


def _cluster_members(
    docs: DataFrame, similarity: SimilarityConfig, text: str, doc_id: str
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_size`` and ``keeper`` for each row.

    ``keeper`` holds the id and digest of the cluster's canonical row.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), batches.sanitize_text(text).alias("text")
    )
    sampler = WeightedMinHashSampler(
        similarity.bands * similarity.band_samples, similarity.seed
    )
    with frugal(docs.sparkSession):
        sketched = sketch_documents(texts, similarity.shingle_words, sampler)
        components = _DuplicateLinker(texts, sketched.texts, similarity).components()

    members = _with_component(sketched.rows, components)
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    )
    cluster_size = F.count("*").alias("class_size")
    clusters = members.groupBy("component").agg(canonical.alias("keeper"), cluster_size)
    return skew_join(members, clusters, "component")


class _DuplicateLinker:
    """Builds the near-duplicate graph over the distinct texts of a sketched corpus."""

    def __init__(
        self, texts: DataFrame, sketched: DataFrame, similarity: SimilarityConfig
    ):
        self._texts = texts
        self._sketched = sketched
        self._similarity = similarity
        self._sketches = sketched.select("digest", "sketch", "shingles").dropDuplicates(
            ["digest"]
        )

    def components(self) -> sizing.SizedDataFrame:
        """Return the ``component`` of each ``digest`` that has a near duplicate."""
        entries = sizing.materialize(self._shared_buckets())
        within_block_cols = {
            "tile": F.col("block"),
            "side": F.lit(_EVERYONE),
            "component": F.col("digest"),
        }
        edges = self._links(entries.withColumns(within_block_cols))
        components = _compute_components(edges)

        multi_block_entries = entries.where(F.col("blocks") > 1)
        if multi_block_entries.isEmpty():
            return components
        cross_edges = self._links(
            self._seats_across_blocks(_with_component(multi_block_entries, components))
        )
        return (
            components
            if cross_edges.isEmpty()
            else _compute_components(edges.unionByName(cross_edges))
        )

    def _shared_buckets(self) -> DataFrame:
        """Return one row per text and non-singleton bucket, with its ``block`` in that bucket."""
        band_width = self._similarity.band_samples
        bucket_keys = [
            F.xxhash64(
                F.lit(band), F.substring("sketch", band * band_width + 1, band_width)
            )
            for band in range(self._similarity.bands)
        ]
        entries = self._sketches.select(
            "digest",
            "shingles",
            F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
        )
        num_blocks = self._blocks(F.count("*"), F.sum("shingles")).alias("blocks")
        bucket_sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("n"), num_blocks
        )
        shared_buckets = sizing.materialize_with_size(
            bucket_sizes.where(F.col("n") > 1).drop("n")
        )
        shared_entries = entries.drop("shingles").join(
            shared_buckets.for_join(), "bucket"
        )
        return shared_entries.join(self._sketches, "digest").withColumn(
            "block", _hash_partition_id("blocks")
        )

    def _seats_across_blocks(self, entries: DataFrame) -> DataFrame:
        """Assign entries to tiles for cross-block comparison.

        Each block of texts outside a bucket's largest cluster is paired with every block of the
        whole bucket.
        """
        cluster_sizes = entries.groupBy("bucket", "component").agg(
            F.count("*").alias("texts"), F.sum("shingles").alias("shingles")
        )
        largest = F.max(F.struct("texts", "shingles", "component"))
        num_outlier_blocks = self._blocks(
            *(F.sum(size) - largest[size] for size in ("texts", "shingles"))
        )
        bucket_plans = cluster_sizes.groupBy("bucket").agg(
            largest["component"].alias("largest"), num_outlier_blocks.alias("shares")
        )
        entries = entries.join(
            sizing.materialize_with_size(bucket_plans.where("shares > 0")).for_join(),
            "bucket",
        )
        outliers = entries.where(F.col("component") != F.col("largest"))

        def assign_tiles(
            df: DataFrame, side: int, outlier_block: Column, block: Column
        ) -> DataFrame:
            tile = F.col("share") * F.col("blocks") + F.col("block")
            with_blocks = df.withColumns({"share": outlier_block, "block": block})
            return with_blocks.withColumns({"tile": tile, "side": F.lit(side)})

        return assign_tiles(
            outliers, _STRAYS, _hash_partition_id("shares"), _explode_range("blocks")
        ).unionByName(
            assign_tiles(entries, _MEMBERS, _explode_range("shares"), F.col("block"))
        )

    def _blocks(self, texts: Column, shingles: Column) -> Column:
        blocks_by_shingles = F.least(shingles / self._similarity.block_shingles, texts)
        return F.ceil(
            F.greatest(texts / self._similarity.block_texts, blocks_by_shingles)
        )

    def _links(self, entries: DataFrame) -> DataFrame:
        """Return verified edges (``a``, ``b``). Only texts in a candidate pair are re-read."""
        similarity = self._similarity
        spark = entries.sparkSession

        def prefilter(tile: list[_TileEntry]) -> Iterator[tuple]:
            match_counts = _candidate_pairs(tile, similarity)
            candidate_indices = np.flatnonzero(
                match_counts.any(axis=0) | match_counts.any(axis=1)
            )
            return (tile[i][: len(_PREFILTER_FIELDS)] for i in candidate_indices)

        entries = entries.select(*_PREFILTER_FIELDS)
        candidates = sizing.materialize(_map_tiles(entries, prefilter, entries.schema))
        candidate_digests = sizing.materialize_with_size(
            candidates.select("digest").distinct()
        )
        edge_schema = StructType().add("a", "string").add("b", "string")
        if candidate_digests.count == 0:
            return sizing.empty(spark, edge_schema)
        with_sets = candidates.join(
            self._weighted_sets(candidate_digests.for_join()), "digest"
        )
        edges = _map_tiles(
            with_sets.select(*_TileEntry._fields),
            lambda t: _verify_candidates(t, similarity),
            edge_schema,
        )
        return sizing.materialize(edges)

    def _weighted_sets(self, digests: DataFrame) -> DataFrame:
        shingle_words = self._similarity.shingle_words

        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    counts.shingles.tobytes()
                    for counts in count_shingles(texts, shingle_words)
                ]
            )

        texts, weights = (
            df.join(digests, "digest", "left_semi").dropDuplicates(["digest"])
            for df in (
                self._texts.select(F.md5("text").alias("digest"), "text"),
                self._sketched.select("digest", "weights"),
            )
        )
        shingles = batches.sliced_udf(hash_shingles, "BINARY")("text").alias("shingles")
        return texts.join(weights, "digest").select("digest", shingles, "weights")


def _candidate_pairs(
    tile: list[_TileEntry], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a lower-triangular matrix of matching sample counts for the tile's candidate pairs.

    Pairs that this tile need not verify are 0. A pair that matches on several bands is handled
    only in the first of them.
    """
    sketches = np.frombuffer(b"".join(entry.sketch for entry in tile), np.uint8)
    by_sample = sketches.reshape(len(tile), -1).T.copy()
    matches = by_sample[:, :, None] == by_sample[:, None, :]
    by_band = matches.reshape(similarity.bands, -1, len(tile), len(tile))
    pair_mask = np.tril(~by_band[: tile[0].band].all(axis=1).any(axis=0), -1)
    if tile[0].side != _EVERYONE:
        sides, components = zip(*((entry.side, entry.component) for entry in tile))
        cluster_ids = np.unique(components, return_inverse=True)[1]
        pair_mask &= np.not_equal.outer(sides, sides) & np.not_equal.outer(
            cluster_ids, cluster_ids
        )

    expected_matches = len(matches) * similarity.threshold
    min_matches = expected_matches - _PREFILTER_STD_DEVS * math.sqrt(
        expected_matches * (1 - similarity.threshold)
    )
    match_counts = matches.sum(axis=0, dtype=np.int16)
    return match_counts * (pair_mask & (match_counts >= min_matches))


def _verify_candidates(
    tile: list[_TileEntry], similarity: SimilarityConfig
) -> Iterator[tuple[str, str]]:
    """Yield an edge from each text to every other cluster that contains a near duplicate of it.

    Candidates with the most matching samples are verified first.
    """
    weighted_sets = [
        WeightedSet(
            np.frombuffer(entry.shingles, np.uint64),
            np.frombuffer(entry.weights, "<f4"),
        )
        for entry in tile
    ]
    cluster_ids = np.unique([entry.component for entry in tile], return_inverse=True)[1]
    for i, match_counts in enumerate(_candidate_pairs(tile, similarity)):
        while (match_counts := match_counts * (cluster_ids != cluster_ids[i])).any():
            j = match_counts.argmax()
            match_counts[j] = 0
            if (
                weighted_jaccard(weighted_sets[i], weighted_sets[j])
                >= similarity.threshold
            ):
                cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                yield tile[i].digest, tile[j].digest


def _map_tiles(
    entries: DataFrame,
    func: Callable[[list[_TileEntry]], Iterable[tuple]],
    output_schema: StructType,
) -> DataFrame:
    """Stream tiles through ``func``. Most have two entries, too few to justify an Arrow batch each."""
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_entries = itertools.starmap(
            _TileEntry, batches.iter_rows(record_batches)
        )
        tiles = (
            list(tile)
            for _, tile in itertools.groupby(sorted_entries, lambda entry: entry[:2])
        )
        for output_rows in itertools.batched(
            itertools.chain.from_iterable(map(func, tiles)), 4096
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))
        batches.release_memory()

    partitioned = entries.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "digest"
    )
    return partitioned.mapInArrow(process_partition, output_schema)


def _compute_components(edges: DataFrame) -> sizing.SizedDataFrame:
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return sizing.materialize_with_size(
        connected_components(nodes, edges).withColumnRenamed("node", "digest")
    )


def _with_component(df: DataFrame, components: sizing.SizedDataFrame) -> DataFrame:
    joined = df.join(components.for_join(), "digest", "left")
    return joined.withColumn("component", F.coalesce("component", "digest"))


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "digest"), F.col(count_col))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
