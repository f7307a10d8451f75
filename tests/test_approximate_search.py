"""Test cell indexing, ANN search, quantization and projection against their error bounds."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoped_retrieval.functions.vectors import normalize_rows
from scoped_retrieval.indexes import quantized
from scoped_retrieval.indexes.approximate import ApproximateSearch
from scoped_retrieval.indexes.cell_index import CellIndex
from scoped_retrieval.indexes.projection import Projection
from scoped_retrieval.jobs import indexing, search, shared_sql
from scoped_retrieval.operators import clustering
from scoped_retrieval.operators.clustering import fit_centroids, compute_score_bounds
from scoped_retrieval.operators.search import SearchConfig, knn_join
from scoped_retrieval.plans import tiles
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    index_by_key,
    read_deduplicated_rows,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.support.faults import stopped_before_publishing


def unit_vectors_by_id(rows: list[dict]) -> dict[str, np.ndarray]:
    valid_rows = [row for row in rows if brute_force.usable(row["embedding"])]
    return {row["id"]: brute_force.normalize(row["embedding"]) for row in valid_rows}


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def compute_centroids(
    vectors: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cell_ids = np.unique(cells)
    return cell_ids, np.array(
        [vectors[cells == cell].mean(axis=0) for cell in cell_ids]
    )


def exact_rankings(data_dir: str) -> dict[int, list[dict]]:
    passages = read_rows(data_dir, "passages")
    requests = read_deduplicated_rows(data_dir, "requests")
    return {
        request["request_id"]: brute_force.rank_passages(request, passages)
        for request in requests
    }


def validate_hits(hits, rankings: dict[int, list[dict]]):
    """Validate the hits and yield each with its exact cosine similarity and the exact top 2."""
    hits = sorted(
        collect_rows(hits),
        key=lambda h: (h["request_id"], -round(h["score"], 9), h["id"]),
    )
    expected_ranks = [
        (key, rank) for key in sorted(rankings) for rank in (1, 2)[: len(rankings[key])]
    ]
    assert [(hit["request_id"], hit["rank"]) for hit in hits] == expected_ranks
    assert len({(hit["request_id"], hit["id"]) for hit in hits}) == len(hits)
    for hit in hits:
        ranking = rankings[hit["request_id"]]
        yield hit, index_by_key(ranking)[hit["id"]]["score"], ranking[:2]


def generate_random_passages(spark, count: int, topics: int, noise: float):
    rng = np.random.default_rng(topics)
    vectors = rng.normal(size=(topics, 16))[np.arange(count) % topics]
    vectors += noise * rng.normal(size=(count, 16))
    table = pa.table(
        {"id": [str(n) for n in range(count)], "embedding": list(vectors.astype("f"))}
    )
    metadata_columns = {
        "access_list": F.lit(["all"]),
        "commit_version": F.lit(1).cast("long"),
    }
    return spark.createDataFrame(table).withColumns(metadata_columns)


def passages_to_queries(passages):
    return passages.selectExpr(
        "id AS request_id", "embedding", "access_list AS principals"
    )


def test_cells_are_close_to_a_local_optimum(spark, data_dir):
    unit_vectors = unit_vectors_by_id(read_rows(data_dir, "passages"))
    rows = collect_rows(indexing.index_partition(spark, data_dir))
    assert sorted(row["id"] for row in rows) == sorted(unit_vectors)
    vectors = np.array([unit_vectors[row["id"]] for row in rows])
    cells = np.array([row["cell"] for row in rows])
    cell_ids, centroids = compute_centroids(vectors, cells)
    target_cell_count = math.ceil(math.sqrt(len(rows)))
    assert (
        len(cell_ids) >= target_cell_count / 2
        and 0 <= cell_ids.min()
        and cell_ids.max() < target_cell_count
    )

    inertia = ((vectors - centroids[np.searchsorted(cell_ids, cells)]) ** 2).sum()
    assert squared_distances(vectors, centroids).min(axis=1).sum() >= 0.99 * inertia
    assert inertia - 1e-6 <= sum(row["distance"] for row in rows) <= 1.01 * inertia
    assert len(set(zip(map(bytes, vectors), cells))) == len(set(map(bytes, vectors)))


def test_centroids_depend_on_seed_but_not_on_partitioning(spark):
    passages = generate_random_passages(spark, 300, topics=10, noise=0.3)
    centroids = fit_centroids(passages.coalesce(1), 16)
    assert np.array_equal(centroids, fit_centroids(passages.repartition(7), 16))
    assert not np.array_equal(centroids, fit_centroids(passages, 16, seed=1))


def test_sync_assigns_rows_to_nearest_existing_cell(spark, data_dir):
    latest_rows = run_sql(data_dir, f"SELECT * FROM {shared_sql.LATEST_VERSIONS}")
    old_vectors = unit_vectors_by_id(read_rows(data_dir, "passages"))
    new_vectors = unit_vectors_by_id(
        [row for row in latest_rows if row["change_type"] != "delete"]
    )
    rows = collect_rows(indexing.index_partition_sync(spark, data_dir))
    assert sorted((r["id"], r["commit_version"]) for r in rows) == sorted(
        (r["id"], r["commit_version"]) for r in latest_rows
    )
    old_cells, new_cells = (
        {row["id"]: row[name] for row in rows if row[name] is not None}
        for name in ("old_cell", "cell")
    )
    assert (old_cells.keys(), new_cells.keys()) == (
        old_vectors.keys(),
        new_vectors.keys(),
    )
    assignments = {(bytes(old_vectors[i]), old_cells[i]) for i in old_vectors}
    assignments |= {(bytes(new_vectors[i]), new_cells[i]) for i in new_vectors}
    assert len(assignments) == len(dict(assignments))

    cell_ids, centroids = compute_centroids(
        np.array(list(old_vectors.values())),
        np.array([old_cells[i] for i in old_vectors]),
    )
    nearest = cell_ids[
        squared_distances(np.array(list(new_vectors.values())), centroids).argmin(
            axis=1
        )
    ]
    assert np.mean(nearest == [new_cells[i] for i in new_vectors]) >= 0.95


def test_sync_rewrites_only_affected_cells(spark, tmp_path):
    passages = generate_random_passages(spark, 100, 10, 0.05)
    index = CellIndex(spark, str(tmp_path), 16)
    index.create(passages)
    before = index_by_key(collect_rows(index.read()))
    cell_dirs = index.versions.current()["cells"]
    target = next(row for row in before.values() if row["cell"] != before["0"]["cell"])
    changes = spark.createDataFrame(
        [
            ("0", target["embedding"], ["all"], 2, "update"),
            ("5", None, None, 2, "delete"),
        ],
        f"{passages.schema.toNullable().toDDL()}, change_type STRING",
    )
    with stopped_before_publishing(1):
        index.sync(changes)
    assert index_by_key(collect_rows(index.read())) == before

    index.sync(changes)
    index.sync(passages.withColumn("change_type", F.lit("insert")))
    expected = {
        key: row["cell"] for key, row in (before | {"0": target}).items() if key != "5"
    }
    assert sorted(index.read().select("id", "cell").collect()) == sorted(
        expected.items()
    )
    replaced = cell_dirs.items() - index.versions.current()["cells"].items()
    rewritten = {int(cell) for cell, _ in replaced}
    assert rewritten == {before["0"]["cell"], before["5"]["cell"], target["cell"]}
    assert len(index.read([target["cell"]]).inputFiles()) == 1


def test_ann_hits_are_authorized_complete_and_meet_recall_target(spark, data_dir):
    hits = search.ann_join(spark, data_dir)
    in_top_k = []
    for hit, cosine, exact_hits in validate_hits(hits, exact_rankings(data_dir)):
        assert hit["score"] == pytest.approx(cosine, abs=1e-9)
        in_top_k.append(cosine >= exact_hits[-1]["score"] - 1e-6)
    assert np.mean(in_top_k) >= 0.9


def test_search_probes_more_cells_after_rebuild_on_unclustered_vectors(spark, tmp_path):
    index = CellIndex(spark, str(tmp_path), 16)
    cells_read = {}
    searcher = ApproximateSearch(index)
    for topics, noise in [(30, 0.1), (1, 100.0)]:
        rows = generate_random_passages(spark, 1000, topics, noise)
        passages = rows.filter("int(id) < 900")
        queries = passages_to_queries(rows.filter("int(id) >= 900"))
        index.create(passages)
        ann_hits = set(searcher.search(queries).select("request_id", "id").collect())
        exact_hits = set(
            knn_join(queries, passages, 16).select("request_id", "id").collect()
        )
        assert len(ann_hits & exact_hits) >= 0.9 * len(exact_hits)

        with mock.patch.object(index, "read", wraps=index.read) as read_spy:
            searcher.search(queries.filter("request_id = '900'"))
        cells_read[topics] = sum(len(call.args[0]) for call in read_spy.call_args_list)
    assert cells_read[30] <= 12 < cells_read[1]


def test_score_bound_at_full_radius_holds_for_every_cell_member():
    rng = np.random.default_rng(0)
    for noise in (0, 0.1, 1, 100):
        members = normalize_rows(rng.normal(size=3) + noise * rng.normal(size=(50, 3)))
        queries = normalize_rows(rng.normal(size=(500, 3)))
        centroid = members.mean(axis=0)
        radius = np.linalg.norm(members - centroid, axis=1).max(keepdims=True)
        assert (
            compute_score_bounds(queries, centroid[None], radius, 1)
            >= queries @ members.T
        ).all()


def test_centroids_do_not_depend_on_block_size(spark, monkeypatch):
    passages = generate_random_passages(spark, 300, topics=10, noise=0.3)
    centroids = fit_centroids(passages, 16)
    monkeypatch.setattr(clustering, "_CENTRES_PER_BLOCK", 5)
    assert len(centroids) == 18 and np.array_equal(
        centroids, fit_centroids(passages, 16)
    )


def test_approximate_search_reflects_synced_changes(spark, tmp_path):
    passages = generate_random_passages(spark, 100, 10, 0.05)
    index = CellIndex(spark, str(tmp_path), 16)
    index.create(passages)
    searcher = ApproximateSearch(index)
    assert searcher.search(passages_to_queries(passages)).count() == 200
    original = passages.filter("id = '7'")
    updated = original.withColumns(
        {"access_list": F.lit(["new"]), "commit_version": F.lit(2)}
    )
    index.sync(updated.withColumn("change_type", F.lit("update")))
    assert "7" not in {
        hit.id for hit in searcher.search(passages_to_queries(original)).collect()
    }
    assert [
        hit.id for hit in searcher.search(passages_to_queries(updated)).collect()
    ] == ["7"]


def test_recall_curve_probes_exactly_the_nearest_cells(spark, data_dir, settings):
    curve = search.ann_recall_curve(spark, data_dir, settings).collect()
    workspace = Workspace(spark, settings)
    index = workspace.cell_index()
    centroids = index.centres()
    cells = dict(index.read().select("id", "cell").collect())
    requests = index_by_key(read_rows(data_dir, "requests"), "request_id")
    expected = []
    for key, ranking in exact_rankings(data_dir).items():
        exact_ids = {hit["id"] for hit in ranking[:2]}
        for percent in (2, 10, 30, 100) if ranking else ():
            query = brute_force.normalize(requests[key]["embedding"])
            distances = squared_distances(query[None], centroids)
            order = distances[0].round(12).argsort(kind="stable")
            probed_cells = set(order[: math.ceil(percent * len(centroids) / 100)])
            ids = [hit["id"] for hit in ranking if cells[hit["id"]] in probed_cells]
            expected.append(
                (
                    percent,
                    key,
                    len(exact_ids),
                    ids[:2],
                    len(exact_ids & {*ids[:2]}),
                    len(ids),
                )
            )
    assert sorted(curve) == sorted(expected)
    report = (
        spark.read.parquet(workspace.folder("reports/recall/*"))
        .sort("percent_read")
        .collect()
    )
    assert [row.percent_read for row in report] == [2, 10, 30, 100] and report[
        -1
    ].recall == 1


def test_quantized_scores_approximate_exact_cosine_similarity(
    spark, data_dir, settings
):
    hits = search.quantized_search(spark, data_dir, settings)
    for hit, cosine, exact_hits in validate_hits(hits, exact_rankings(data_dir)):
        assert hit["score"] == pytest.approx(cosine, abs=0.005)
        assert cosine >= exact_hits[hit["rank"] - 1]["score"] - 0.01
    saved = spark.read.parquet(
        Workspace(spark, settings).folder("chunks_index_quantized/*")
    )
    assert "embedding" not in saved.columns and {
        len(row.code) for row in saved.collect()
    } == {72}


def test_quantization_error_is_bounded_for_worst_case_vectors(spark):
    vectors = [
        [255.0] + [0.49] * 63,
        [500.0] + [0.499] * 63,
        [-1.0] * 64,
        [1.0] + [0.0] * 63,
    ]
    passages = spark.createDataFrame(
        [(str(n), vector, ["all"]) for n, vector in enumerate(vectors)],
        "id STRING, embedding ARRAY<FLOAT>, access_list ARRAY<STRING>",
    )
    query = [0.0] + [1.0] * 63
    queries = passages_to_queries(passages.limit(1)).withColumn(
        "embedding", F.lit(query)
    )
    hits = quantized.quantized_join(
        queries, quantized.quantize_passages(passages, 64), 64, SearchConfig(k=4)
    )
    expected = dict(
        zip("0123", normalize_rows(np.array(vectors)) @ brute_force.normalize(query))
    )
    assert dict(hits.select("id", "score").collect()) == pytest.approx(
        expected, abs=0.008
    )


def test_projection_minimizes_reconstruction_error(spark, data_dir, settings):
    unit_vectors = unit_vectors_by_id(read_rows(data_dir, "passages"))
    rows = collect_rows(indexing.index_reduce_vectors(spark, data_dir, settings))
    assert sorted(row["id"] for row in rows) == sorted(unit_vectors)
    vectors = np.array([unit_vectors[row["id"]] for row in rows])
    centred = vectors - vectors.mean(axis=0)
    reduced, squared_errors = (
        np.array([row[name] for row in rows]) for name in ("reduced", "lost")
    )
    assert np.allclose(
        (reduced**2).sum(axis=1) + squared_errors, (centred**2).sum(axis=1)
    )
    assert squared_errors.sum() == pytest.approx(
        (np.linalg.svdvals(centred)[16:] ** 2).sum()
    )

    projection = Projection.load(
        spark, Workspace(spark, settings).folder("models/projection")
    )
    assert np.allclose(projection.directions @ projection.directions.T, np.eye(16))
    assert np.allclose((vectors - projection.mean) @ projection.directions.T, reduced)


def test_query_that_prunes_no_cells_is_not_replicated_per_cell(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(930, 64)).astype(np.float32)
    passage_vectors = vectors[:900]
    query_vectors = vectors[900:]
    rows = [
        (f"{n:03}", vector, ["ana"])
        for n, vector in enumerate(passage_vectors.tolist())
    ]
    schema = "id STRING, embedding ARRAY<FLOAT>, access_list ARRAY<STRING>"
    index = CellIndex(spark, str(tmp_path), 64)
    index.create(spark.createDataFrame(rows, schema))
    queries = spark.createDataFrame(
        list(enumerate(query_vectors.tolist())),
        "request_id INT, embedding ARRAY<FLOAT>",
    )
    with mock.patch.object(
        tiles, "compare_by_scope", wraps=tiles.compare_by_scope
    ) as compare_spy:
        hits = ApproximateSearch(index).search_unrestricted(queries).collect()
    nearest = np.argsort(
        -normalize_rows(query_vectors) @ normalize_rows(passage_vectors).T
    )[:, :2]
    expected = [
        (n, position + 1, f"{row:03}") for (n, position), row in np.ndenumerate(nearest)
    ]
    assert sorted((hit.request_id, hit.rank, hit.id) for hit in hits) == expected
    replica_count = sum(
        call.args[0].select(F.explode("scopes")).count()
        for call in compare_spy.call_args_list
    )
    assert replica_count <= 6 * len(query_vectors)
