"""Test streaming jobs with incremental input, restarts between increments and mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoped_retrieval.jobs import indexing, shared_sql, streams, streams_sql
from scoped_retrieval.sources.inputs import InputTables
from scoped_retrieval.streaming import loading, runner
from scoped_retrieval.streaming.responses import UnansweredRequests
from scoped_retrieval.streaming.serving import AnswerService
from scoped_retrieval.streaming.traffic import CallerSessions, RequestWindows
from scoped_retrieval.workspace import Workspace
from tests.support import awkward, brute_force
from tests.support.compare import (
    assert_rows_equal,
    select_columns,
    read_deduplicated_rows,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.support.expected import expected_answers
from tests.support.faults import stopped_before_publishing

STREAMED_TABLES = {
    "stream_ingest": ["articles"],
    "stream_index_sync": ["passage_changes"],
    "stream_retrieve": ["request_lines"],
    "stream_grant_state": ["grant_events"],
    "stream_acl_coverage": ["passage_changes"],
    "stream_leak_alerts": ["requests", "responses"],
    "stream_unanswered_requests": ["requests", "responses"],
    "stream_request_windows": ["requests"],
    "stream_caller_sessions": ["requests"],
}


class IncrementalSource:
    """File source for the edge-case dataset that writes each streamed table in three parts."""

    def __init__(self, folder: Path, streamed_tables: list[str]):
        folder.mkdir()
        tables = awkward.generate_tables()
        self.waiting = {name: tables.pop(name) for name in streamed_tables}
        self.path = awkward.write_tables(folder, tables)
        for name in streamed_tables:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, part: int, *table_names: str) -> None:
        for name in table_names or self.waiting:
            table = self.waiting[name]
            staging_path = Path(self.path, f"{name}.parquet", f"_{part}")
            pq.write_table(table.take(list(range(part, len(table), 3))), staging_path)
            staging_path.rename(staging_path.with_name(f"{part}.parquet"))


def expected_final_state(name: str, data_dir: str) -> list[dict]:
    if name == "stream_retrieve":
        return expected_answers(data_dir)
    if name == "stream_ingest":
        articles = read_deduplicated_rows(data_dir, "articles")
        return brute_force.chunks(articles, access_list=["user_a", "user_b"])
    return run_sql(data_dir, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_final_state_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_dir, settings, tmp_path, monkeypatch, name
):
    source = IncrementalSource(tmp_path / "in", STREAMED_TABLES[name])
    job = getattr(streams, name)
    original_start = runner.start

    def start_with_failure_before_checkpoint(stream, folder, on_batch, *options):
        def process_batch_then_fail(batch, batch_id):
            on_batch(batch, batch_id)
            raise RuntimeError("stopped before the checkpoint")

        return original_start(stream, folder, process_batch_then_fail, *options)

    source.deliver(0)
    job(spark, source.path, settings)
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="before the checkpoint"
    ):
        patch.setattr(runner, "start", start_with_failure_before_checkpoint)
        job(spark, source.path, settings)
    source.deliver(2)
    result = job(spark, source.path, settings)
    assert_rows_equal(
        result, select_columns(expected_final_state(name, awkward_dir), result.columns)
    )


def test_acl_coverage_recovers_from_failure_between_table_commits(
    spark, awkward_dir, settings, tmp_path
):
    source = IncrementalSource(tmp_path / "in", ["passage_changes"])
    streams.stream_acl_coverage(spark, source.path, settings)
    for part in range(3):
        source.deliver(part)
    for _ in range(2):
        with stopped_before_publishing(2):
            streams.stream_acl_coverage(spark, source.path, settings)
    counts = streams.stream_acl_coverage(spark, source.path, settings)
    assert_rows_equal(counts, expected_final_state("stream_acl_coverage", awkward_dir))


@pytest.mark.parametrize(
    "name, kind",
    [
        ("stream_request_windows", RequestWindows),
        ("stream_caller_sessions", CallerSessions),
        ("stream_unanswered_requests", UnansweredRequests),
    ],
)
def test_watermark_evicts_old_state(spark, sample_dir, tmp_path, name, kind):
    report = kind(spark, str(tmp_path))
    input_streams = map(InputTables(spark, sample_dir).stream, STREAMED_TABLES[name])
    query = report.start(*input_streams, max_lateness="1 day")
    query.awaitTermination()
    initial_state, final_state = (
        query.recentProgress[batch].stateOperators for batch in (0, -1)
    )
    assert all(
        after.numRowsTotal < before.numRowsTotal / 5
        for before, after in zip(initial_state, final_state)
    )
    assert_rows_equal(report.read(), expected_final_state(name, sample_dir))


def test_index_rebuild_replays_full_change_feed(spark, awkward_dir, settings):
    streams.stream_index_sync(spark, awkward_dir, settings)
    indexing.index_create(spark, awkward_dir, settings)
    synced_df = streams.stream_index_sync(spark, awkward_dir, settings)
    assert_rows_equal(synced_df, expected_final_state("stream_index_sync", awkward_dir))


def assert_answers_match_their_index(answers, data_dir: str) -> None:
    synced_rows = run_sql(data_dir, f"SELECT * FROM {shared_sql.CURRENT_ROWS}")
    indexes = [
        brute_force.build_text_index(rows)
        for rows in (read_rows(data_dir, "passages"), synced_rows)
    ]
    sync_counts = {
        row["request_id"]: row["index_syncs"] for row in collect_rows(answers)
    }
    expected = [
        {"request_id": request["request_id"]}
        | brute_force.answer_request(
            request, indexes[sync_counts[request["request_id"]]]
        )
        for request in read_deduplicated_rows(data_dir, "requests")
    ]
    assert_rows_equal(answers.drop("received_at", "index_syncs"), expected)


def test_answers_during_sync_use_consistent_index_snapshot(spark, data_dir):
    assert_answers_match_their_index(
        streams.stream_retrieve_during_sync(spark, data_dir), data_dir
    )


def test_running_service_uses_updated_index_after_sync(
    spark, awkward_dir, settings, tmp_path
):
    source = IncrementalSource(tmp_path / "in", ["requests", "passage_changes"])
    inputs = InputTables(spark, source.path)
    index = Workspace(spark, settings).index()
    index.create(inputs.read("passages"))
    service = AnswerService(spark, str(tmp_path / "serve"), index)
    query = service.start(inputs.stream("requests"), every="200 milliseconds")
    try:
        source.deliver(0)
        query.processAllAvailable()
        pre_sync_count = service.read().count()
        for part in (1, 2):
            source.deliver(part, "passage_changes")
        changes = inputs.stream("passage_changes")
        loading.sync_index(changes, index, str(tmp_path / "sync")).awaitTermination()
        for part in (1, 2):
            source.deliver(part, "requests")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        0
        < pre_sync_count
        == service.read().filter("index_syncs = 0").count()
        < service.read().count()
    )
    assert_answers_match_their_index(service.read(), awkward_dir)


def test_index_syncs_from_chunk_table_change_feed(spark, settings, tmp_path):
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    index = workspace.index()
    table.create(
        spark.createDataFrame([("1", "a"), ("2", "b")], "id STRING, chunk STRING")
    )
    index.create(table.read())
    changes = [("1", "a", "delete"), ("3", "c", "insert")]
    table.merge(
        spark.createDataFrame(changes, "id STRING, chunk STRING, change_type STRING")
    )
    loading.sync_index(
        table.change_stream(), index, str(tmp_path / "sync")
    ).awaitTermination()
    assert sorted(index.read().select("id", "chunk").collect()) == [
        ("2", "b"),
        ("3", "c"),
    ]


def test_starting_stream_preserves_session_conf(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_grant_state(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
