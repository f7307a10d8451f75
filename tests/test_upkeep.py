"""Tests for deployment maintenance: append, merge, index sync, status reporting and purge."""

import dataclasses
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoped_retrieval.indexes.vector_index import SourceMismatchError
from scoped_retrieval.jobs import (
    access,
    access_sql,
    indexing,
    indexing_sql,
    serving,
    steps,
    upkeep,
    upkeep_sql,
)
from scoped_retrieval.operators.changes import apply_changes
from scoped_retrieval.sources import files
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    select_columns,
    read_deduplicated_rows,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.support.expected import FIRST, expected_chunks_for_both_batches
from tests.support.faults import make_counting_embedder, stopped_before_publishing


def test_appends_preserve_grants_and_ingest_each_row_once(
    spark, data_dir, settings, tmp_path
):
    grants_by_id = index_by_key(run_sql(data_dir, access_sql.ACL_APPLY_GRANTS))
    expected = [
        row | grants_by_id[row["id"]] for row in read_rows(data_dir, "passages")
    ]
    for chunk in expected_chunks_for_both_batches(data_dir):
        export = "articles" if chunk["access_list"] == FIRST else "articles_next"
        expected.append(chunk | {"access_list": list(upkeep.APPENDS[export])})
    chunks_df = upkeep.ingest_append_export(spark, data_dir, settings)
    assert_rows_equal(chunks_df, select_columns(expected, chunks_df.columns))
    old_files = set(chunks_df.inputFiles())

    shutil.copy(f"{data_dir}/articles_next.parquet", tmp_path)
    third_export = pq.read_table(f"{data_dir}/articles.parquet").drop_null()[:1]
    third_export = third_export.set_column(0, "id", [[-1]])
    pq.write_table(third_export, tmp_path / "third.parquet")
    appends = {"articles_next": ["nobody"], "third": ["dee"]}
    chunks_df = upkeep.ingest_append_export(spark, str(tmp_path), settings, appends)
    expected += brute_force.chunks(third_export.to_pylist(), access_list=["dee"])
    assert_rows_equal(chunks_df, select_columns(expected, chunks_df.columns))
    assert old_files < set(chunks_df.inputFiles())


@pytest.mark.parametrize("step", [5, 9])
def test_interrupted_updates_resume_and_are_idempotent(
    spark, awkward_dir, settings, step
):
    embedder, embed_count = make_counting_embedder(spark)
    with stopped_before_publishing(step):
        upkeep.updates_to_answers(spark, awkward_dir, settings, embedder)
    table = Workspace(spark, settings).chunk_table()
    states = set()
    for _ in range(2):
        count_before = embed_count.value
        answers_df = upkeep.updates_to_answers(spark, awkward_dir, settings, embedder)
        assert_rows_equal(
            answers_df, run_sql(awkward_dir, upkeep_sql.UPDATES_TO_ANSWERS)
        )
        sync_count = Workspace(spark, settings).index().describe().syncs
        states.add((table.version(), sync_count))
    assert len(states) == 1

    # The last run should embed only the questions, so its count matches a retrieval-only run.
    last_run_count = embed_count.value - count_before
    count_before = embed_count.value
    serving.retrieve(spark, awkward_dir, settings, embedder)
    assert last_run_count == embed_count.value - count_before


def test_index_build_rejects_source_table_missing_synced_deletes(
    spark, awkward_dir, settings
):
    synced_ids = collect_rows(
        indexing.index_sync(spark, awkward_dir, settings).select("id")
    )
    access.acl_apply_grants(spark, awkward_dir, settings)
    with pytest.raises(SourceMismatchError):
        steps.index_build(spark, awkward_dir, settings)
    assert_rows_equal(
        Workspace(spark, settings).index().read().select("id"), synced_ids
    )


def test_index_lag_is_computed_from_deployment_state_only(spark, data_dir, settings):
    old_chunks, new_chunks = (
        index_by_key(brute_force.chunks(read_deduplicated_rows(data_dir, export)))
        for export in ("articles", "articles_next")
    )
    matched = [
        (old_chunks[key], new_chunks[key])
        for key in old_chunks.keys() & new_chunks.keys()
    ]
    stale_text = sum(old["chunk"] != new["chunk"] for old, new in matched)
    stale_filters = sum(
        (old["lang"], old["site"]) != (new["lang"], new["site"]) for old, new in matched
    )
    lag_counts = (
        len(new_chunks) - len(matched),
        len(old_chunks) - len(matched),
        stale_text,
        stale_filters,
    )
    expected = [
        ("built", len(old_chunks), len(old_chunks), 0, 0, 0, 0, 256, 1, 1),
        ("merged", len(new_chunks), len(old_chunks), *lag_counts, 256, 2, 1),
        ("synced", len(new_chunks), len(new_chunks), 0, 0, 0, 0, 256, 2, 2),
    ]
    assert sorted(upkeep.index_status(spark, data_dir, settings).collect()) == expected
    assert upkeep.index_lag(spark, "no such folder", settings).collect() == [
        expected[-1][1:]
    ]
    with pytest.raises(FileNotFoundError):
        upkeep.index_lag(
            spark, data_dir, dataclasses.replace(settings, index_name="other")
        )


def test_interrupted_purge_resumes_and_keeps_table_restorable(
    spark, awkward_dir, settings
):
    with stopped_before_publishing(2):
        upkeep.history_purge(spark, awkward_dir, settings)
    expected = run_sql(awkward_dir, upkeep_sql.HISTORY_PURGE)
    for _ in range(2):
        assert_rows_equal(upkeep.history_purge(spark, awkward_dir, settings), expected)

    on_disk_df = spark.read.parquet(
        *map(str, Path(settings.root).rglob("part-*.parquet"))
    )
    assert on_disk_df.count() == len(expected)
    changes_to_replay_df = on_disk_df.filter(
        on_disk_df["committed_at"] <= indexing.RESTORE_POINT
    )
    assert changes_to_replay_df.filter(
        "change_type = 'delete' AND embedding IS NOT NULL"
    ).isEmpty()
    snapshot_df = on_disk_df.filter("committed_at IS NULL")
    snapshot_df = snapshot_df.drop("embedding", "change_type", "committed_at")
    expected_restored = run_sql(awkward_dir, indexing_sql.CHUNK_TABLE_RESTORE)
    assert_rows_equal(
        apply_changes(snapshot_df, changes_to_replay_df), expected_restored
    )


def test_purge_reports_folders_from_previous_run(
    spark, awkward_dir, settings, monkeypatch
):
    written_files = upkeep.history_purge(spark, awkward_dir, settings).inputFiles()
    first_run_folders = {Path(file).parent.name for file in written_files}
    monkeypatch.setattr(files, "_RUN", "another")
    upkeep.history_purge(spark, awkward_dir, settings)
    report_df = spark.read.parquet(
        Workspace(spark, settings).folder("reports/folders_to_erase/*")
    )
    assert {
        Path(row.folder).name
        for row in report_df.collect()
        if Path(row.folder).exists()
    } == first_run_folders


def test_index_syncs_from_source_table_across_compaction(spark, settings):
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    index = workspace.index()
    chunks_df = spark.range(0, 9, 1, 3).selectExpr(
        "string(id) AS id",
        "concat('text ', id) AS chunk",
        "array('user_a') AS access_list",
    )
    table.create(chunks_df.filter("int(id) < 6"))
    index.follow(table)
    report_df = upkeep.chunk_table_compact(spark, "unused", settings)
    assert report_df.collect() == [("before", 2, 6), ("after", 1, 6)]
    index.follow(table)
    assert index.followed_version(table) == table.version()
    table.append(chunks_df.filter("int(id) >= 6"))
    table.compact(part_rows=100)
    index.follow(table)
    assert sorted(row.id for row in index.read().collect()) == list("012345678")


def test_trial_compaction_merges_all_rows_into_one_partition(spark, awkward_dir):
    before, after = upkeep.chunk_table_compact(spark, awkward_dir).collect()
    assert before.partitions > after.partitions == 1 and before.rows == after.rows > 0
