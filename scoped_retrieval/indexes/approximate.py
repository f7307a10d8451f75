"""Approximate nearest neighbor search over an IVF index (after Jégou, Douze and Schmid, 2011).

Only the ranking is approximate. Access lists and filters are applied exactly, and a query returns
as many hits as it would with an exact search.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import (
    FILTER_COLUMNS,
    claimed_principals,
    normalize_names,
)
from scoped_retrieval.functions.text import row_digest
from scoped_retrieval.functions.vectors import is_valid_vector
from scoped_retrieval.indexes.cell_index import CellIndex
from scoped_retrieval.operators.access_review import explode_by_principal
from scoped_retrieval.operators.clustering import EVERY_CELL, IvfCells
from scoped_retrieval.operators.readership import count_permitted
from scoped_retrieval.operators.search import (
    SearchConfig,
    knn_join,
    merge_hits,
    get_query_principals,
    with_hit_lists,
)
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join
from scoped_retrieval.sources.versions import VersionLog

_DIRECTORY_SCHEMA = "principal STRING, held BINARY"
# Initial probe depth, and the factor it grows by whenever a query has too few hits.
_FIRST_CELLS, _WIDENING = 4, 32
# A query is replicated per probed cell. Above this limit, an exact search scans all cells instead.
_MAX_CELLS = 8


class ApproximateSearch:
    """IVF search that probes, for each principal, only the cells that could contain a better hit.

    The radius of each cell and a directory of the cells containing each principal's passages are
    persisted. A query first probes its best few cells, then prunes every cell whose score bound is
    below its k-th best score.
    """

    def __init__(self, index: CellIndex):
        self.index = index
        self.spark = index.spark
        self.versions = VersionLog(index.spark, f"{index.versions.folder}/search")

    def search(
        self,
        queries: DataFrame,
        config: SearchConfig = SearchConfig(),
        reach: float | None = None,
    ) -> DataFrame:
        """Return each query's nearest permitted passages with their exact cosine similarities.

        ``reach`` is defined by :func:`~scoped_retrieval.operators.clustering.compute_score_bounds`;
        1 gives exact results. The default is three times the typical cosine of two random vectors,
        clamped to between 3/8 and 1.
        """
        reach = reach or min(1, max(3 / 8, 3 / self.index.dimension**0.5))
        filters = ["filters"] if "filters" in queries.columns else []
        principal = F.explode(get_query_principals(queries)).alias("principal")
        exploded = queries.select(*config.keys, "embedding", *filters, principal)
        directory = self.spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            self._note()["directory"]
        )
        return self._read_cells(
            skew_join(exploded, directory, "principal"),
            _with_scoped_access_lists,
            config,
            reach,
        )

    def search_unrestricted(
        self, queries: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return the exact hits across all passages, each with its ``access_list``.

        This bypasses access control. Use it only for audits, never to answer user queries.
        """
        everyone = F.lit("everyone")
        all_cells = np.packbits(np.ones(len(self.index.centres()), bool)).tobytes()
        public_queries = queries.select(*config.keys, "embedding")
        public_queries = public_queries.withColumns(
            {"principal": everyone, "held": F.lit(all_cells)}
        )

        def with_public_access(passages: DataFrame, whole: bool) -> DataFrame:
            acl_columns = {
                "_readers": F.col("access_list"),
                "access_list": F.array(everyone),
            }
            return _with_scoped_access_lists(passages.withColumns(acl_columns), whole)

        config = dataclasses.replace(config, carry=[*config.carry, "_readers"])
        hits = self._read_cells(public_queries, with_public_access, config, reach=1)
        return hits.withColumnRenamed("_readers", "access_list")

    def _read_cells(
        self,
        queries: DataFrame,
        apply_scopes: Callable[[DataFrame, bool], DataFrame],
        config: SearchConfig,
        reach: float,
    ) -> DataFrame:
        """Search in multiple passes, each reading only the cells probed by at least one query."""
        keys = list(config.keys)
        dimension = self.index.dimension
        cells = IvfCells(self.spark, self.index.centres())
        radii = np.array(self._note()["radii"])
        no_threshold = F.lit(None).cast("double")
        queries = queries.filter(is_valid_vector("embedding", dimension)).withColumn(
            "floor", no_threshold
        )
        hits = None
        previous_depth = 0
        depth = _FIRST_CELLS
        max_cells = _MAX_CELLS if reach >= 1 else cells.count
        while True:
            probes = cells.promising(radii, reach, previous_depth, depth, max_cells)(
                "embedding", "held", "floor"
            )
            routed = sizing.materialize(
                sizing.spread(queries).withColumn("cells", probes)
            )
            # Safe to collect: the number of distinct cells is bounded by the number of centroids.
            cell_ids = [
                row[0] for row in routed.select(F.explode("cells")).distinct().collect()
            ]
            scoped_queries = routed.withColumn(
                "principals", _cell_scopes(F.array("principal"), "cells")
            )
            full_scan = EVERY_CELL in cell_ids
            passages = apply_scopes(
                self.index.read(None if full_scan else cell_ids), full_scan
            )
            new_hits = knn_join(scoped_queries, passages, dimension, config)
            if hits is not None:
                candidates = hits.unionByName(new_hits).drop("rank")
                new_hits = merge_hits(candidates, config).select(hits.columns)
            if depth >= cells.count or not cell_ids:
                return new_hits

            hits = sizing.materialize(new_hits)
            previous_depth = depth
            depth = depth * _WIDENING
            kth_hits = hits.filter(F.col("rank") == config.k).withColumnRenamed(
                "score", "floor"
            )
            is_partial_scan = F.array_size(F.array_remove("cells", EVERY_CELL)) > 0
            pending = routed.filter(F.col("floor").isNull() & is_partial_scan)
            thresholds = kth_hits.select(*keys, "floor")
            queries = pending.drop("floor", "cells").join(thresholds, keys, "left")

    def _note(self) -> dict:
        """Return the manifest with the directory and cell radii, rebuilt if the index changed."""
        manifest = self.versions.latest()
        index_version = self.index.versions.count()
        if manifest and manifest["index_version"] == index_version:
            return manifest
        passages = self.index.read()
        cells = IvfCells(self.spark, self.index.centres())
        folder = self.versions.new_folder()
        radii = [0.0] * cells.count
        directory = (
            explode_by_principal(passages, "cell")
            .groupBy("principal")
            .agg(F.collect_set("cell"))
        )
        directory.select(
            "principal", cells.bitmap(directory[1]).alias("held")
        ).write.parquet(folder)
        for cell, radius in (
            passages.groupBy("cell").agg(F.sqrt(F.max("distance"))).collect()
        ):
            radii[cell] = radius
        manifest = {"index_version": index_version, "directory": folder, "radii": radii}
        self.versions.publish(manifest)
        return manifest


def recall_curve(
    requests: DataFrame,
    index: CellIndex,
    percents: Sequence[int],
    filter_columns: Sequence[str] = FILTER_COLUMNS,
) -> DataFrame:
    """Measure each request's recall when probing only a fixed percentage of the nearest cells.

    Returns one row per percentage for each request that has exact hits. If the probed cells contain
    all exact hits, the search must return them, so only the other settings are searched again.
    """
    passages = index.read()
    keys = ["percent_read", "request_id"]
    requests = requests.select("request_id", "filters", "embedding")
    exact_config = SearchConfig(carry=["cell"], filter_columns=filter_columns)
    exact_hits = knn_join(requests, passages, index.dimension, exact_config)
    exact_results = with_hit_lists(
        requests, exact_hits, ["request_id"], exact="id", exact_cells="cell"
    )
    ground_truth = sizing.materialize(exact_results.filter(F.size("exact") > 0))

    recalled = F.filter(
        "exact", lambda _, i: F.array_contains("cells", F.col("exact_cells")[i])
    )
    needs_search = F.size("reached") < F.least(F.size("exact"), "scored")
    trials = sizing.materialize(
        _with_probed_cells(ground_truth, index, percents, filter_columns)
        .withColumn("reached", recalled)
        .withColumn("cells", F.when(needs_search, F.col("cells")))
        .select(*keys, "exact", "reached", "scored", "cells")
    )
    pending = trials.filter(needs_search).join(ground_truth.drop("exact"), "request_id")
    pending = pending.withColumn(
        "principals", _cell_scopes(claimed_principals(), "cells")
    )
    trial_config = SearchConfig(keys, filter_columns=filter_columns)
    hits = knn_join(
        pending, _with_scoped_access_lists(passages), index.dimension, trial_config
    )
    return with_hit_lists(trials, hits, keys, searched="id").select(
        *keys,
        F.size("exact").alias("exact_hits"),
        F.when(needs_search, F.col("searched"))
        .otherwise(F.col("reached"))
        .alias("hit_ids"),
        F.size("reached").alias("found"),
        "scored",
    )


def _with_probed_cells(
    requests: DataFrame,
    index: CellIndex,
    percents: Sequence[int],
    filter_columns: Sequence[str],
) -> DataFrame:
    """Explode requests by ``percent_read``, adding the probed ``cells`` and ``scored`` row count.

    Cells with no permitted passages for the request are excluded.
    """
    cells = IvfCells(index.spark, index.centres())
    # Requests with identical filters share one array of counts, with at most one entry per cell.
    requests = requests.withColumn("reader", row_digest("filters"))
    filter_sets = requests.select(F.col("reader").alias("request_id"), "filters")
    filter_sets = filter_sets.dropDuplicates(["request_id"])
    cell_counts = (
        count_permitted(filter_sets, index.read(), filter_columns, by=["cell"])
        .filter(F.col("permitted") > 0)
        .groupBy(F.col("request_id").alias("reader"))
        .agg(F.collect_list(F.struct("cell", "permitted")).alias("stock"))
    )
    scored = F.aggregate(
        "read.permitted", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return (
        skew_join(requests, cell_counts, "reader")
        .withColumn("places", cells.places("embedding", "stock.cell"))
        .withColumn("percent_read", F.explode(F.lit(list(percents))))
        .withColumn("depth", F.ceil(F.col("percent_read") * cells.count / 100))
        .withColumn(
            "read", F.filter("stock", lambda _, i: F.col("places")[i] <= F.col("depth"))
        )
        .withColumns({"cells": F.col("read.cell"), "scored": scored})
    )


def recall_summary(curve: DataFrame) -> DataFrame:
    """Aggregate recall and passages scored for each setting of a :func:`recall_curve`."""
    return curve.groupBy("percent_read").agg(
        F.count("*").alias("requests"),
        (F.sum("found") / F.sum("exact_hits")).alias("recall"),
        F.sum("scored").alias("scored"),
    )


def _cell_scopes(principals: Column, cells: Column | str) -> Column:
    """Build a ``cell:principal`` scope for every combination of principal and cell."""
    return F.flatten(
        F.transform(
            principals,
            lambda name: F.transform(cells, lambda c: F.concat_ws(":", c, name)),
        )
    )


def _with_scoped_access_lists(passages: DataFrame, whole: bool = False) -> DataFrame:
    """Scope each access list to the passage's cell and, if ``whole``, also to ``EVERY_CELL``."""
    cells = F.array("cell", F.lit(EVERY_CELL)) if whole else F.array("cell")
    return passages.withColumn(
        "access_list", _cell_scopes(normalize_names("access_list"), cells)
    )
