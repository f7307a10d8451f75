from types import SimpleNamespace
from unittest import mock

import pytest

from scoped_retrieval.plans import sizing
from scoped_retrieval.sources import catalog, files
from scoped_retrieval.sources.batch_folder import BatchFolder
from scoped_retrieval.sources.keyed_table import KeyedTable
from scoped_retrieval.sources.versions import VersionLog
from scoped_retrieval.workspace import Workspace
from tests.support.faults import stopped_before_publishing
from tests.support.sessions import configured, get_executed_plan


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "id STRING, chunk STRING")


@pytest.fixture
def table(spark, settings):
    return Workspace(spark, settings).chunk_table()


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.select("id", "chunk").collect()), key=str)


def test_append_matches_columns_by_name_and_keeps_old_files(table, rows):
    table.create(rows(("1", "a")))
    old_files = set(table.read().inputFiles())
    table.append(rows(("1", "b")).select("chunk", "id"))
    assert content(table.read()) == [("1", "a"), ("1", "b")]
    assert old_files < set(table.read().inputFiles())
    assert content(table.changes(after=1)) == [("1", "b")]
    assert content(table.changes(after=2)) == []


def test_append_rejects_schema_mismatch(table, rows):
    table.create(rows(("1", "a")))
    with pytest.raises(ValueError, match="chunk"):
        table.append(rows(("2", "b")).drop("chunk"))
    assert table.version() == 1


@pytest.mark.parametrize("step", [1, 2])
def test_interrupted_batch_is_appended_exactly_once(table, rows, step):
    table.append(rows(("1", "a")), {"stream": 0})
    with stopped_before_publishing(step):
        table.append(rows(("2", "b")), {"stream": 1})
    for _ in range(2):
        table.append(rows(("2", "b")), {"stream": 1})
    assert content(table.read()) == content(table.changes()) == [("1", "a"), ("2", "b")]


def test_drop_tolerates_missing_table_and_deletes_current_run_files(
    spark, table, rows, tmp_path
):
    table.drop()
    table.create(rows(("1", "a")))
    assert table.drop() == [] and not list(tmp_path.rglob("*.parquet"))
    assert not table.exists() and not spark.catalog.tableExists(table.name)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_drop_returns_undeleted_paths_from_previous_runs(
    table, rows, tmp_path, monkeypatch
):
    table.create(rows(("1", "a")))
    written_files = set(tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(files, "_RUN", "another")
    remaining_paths = tuple(table.drop())
    assert set(tmp_path.rglob("*.parquet")) == written_files
    assert written_files and all(
        str(path).startswith(remaining_paths) for path in written_files
    )


def test_merge_rewrites_only_affected_partitions(spark, table, rows):
    table.create(
        spark.range(0, 40, 1, 4).selectExpr("string(id) AS id", "'old' AS chunk")
    )
    old_files = set(table.read().inputFiles())
    table.merge(rows().selectExpr("*", "'update' AS change_type"))
    assert (table.version(), set(table.read().inputFiles())) == (1, old_files)

    table.merge(rows(("7", "new")).selectExpr("*", "'update' AS change_type"))
    assert len(old_files) == 4 and len(old_files - set(table.read().inputFiles())) == 1
    table.merge(
        table.read().filter("int(id) >= 30").selectExpr("*", "'delete' AS change_type")
    )
    expected = sorted(
        ((str(n), "new" if n == 7 else "old") for n in range(30)), key=str
    )
    assert content(spark.table(table.name)) == expected
    catalog.drop_table(spark, table.name)
    assert content(table.read()) == expected


def test_compaction_merges_small_partitions_and_preserves_rows(spark, table, rows):
    table.create(
        spark.range(0, 40, 1, 1).selectExpr("string(id) AS id", "'old' AS chunk")
    )
    large_files = set(table.read().inputFiles())
    for batch_id, chunk_id in enumerate(["a", "a", None]):
        table.append(rows((chunk_id, "new")), {"stream": batch_id})
    old_rows = sorted(table.read().collect(), key=str)
    version = table.version()

    with stopped_before_publishing(1):
        table.compact(part_rows=20)
    assert (table.version(), table.partition_sizes().count()) == (version, 4)
    for _ in range(2):
        table.compact(part_rows=20)
    table.append(rows((None, "new")), {"stream": 2})
    assert sorted(row.rows for row in table.partition_sizes().collect()) == [3, 40]
    assert sorted(table.read().collect(), key=str) == old_rows
    assert (
        large_files < set(table.read().inputFiles())
        and table.changes(after=version).isEmpty()
    )

    table.merge(rows(("a", "new")).selectExpr("*", "'delete' AS change_type"))
    catalog.drop_table(spark, table.name)
    assert sorted(table.read().collect(), key=str) == [
        row for row in old_rows if row.id != "a"
    ]


def test_append_restores_missing_catalog_entry(spark, table, rows):
    table.create(rows(("1", "a")))
    catalog.drop_table(spark, table.name)
    table.append(rows(("2", "b")))
    assert content(spark.table(table.name)) == [("1", "a"), ("2", "b")]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_upserts_replace_rows_by_key(spark, tmp_path, rows, broadcast_bytes):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    with configured(spark, {sizing.BROADCAST_BYTES: broadcast_bytes}):
        keyed_table.upsert(rows(("1", "a"), ("2", "a"), (None, "a")), kept=1, changed=1)
        first_version_df = keyed_table.read()
        keyed_table.upsert(rows(("2", "b"), (None, "b")))
        keyed_table.upsert(rows(("3", "c"), (None, "c")), changed=2)
    assert content(keyed_table.read()) == [
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
        (None, "c"),
    ]
    assert keyed_table.properties() == {"kept": 1, "changed": 2}
    assert {row.chunk for row in first_version_df.collect()} == {"a"}
    assert "Exchange hashpartitioning" not in get_executed_plan(keyed_table.read())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upsert_touches_only_affected_buckets(spark, tmp_path, rows, broadcast_bytes):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    with configured(
        spark, {sizing.BUCKET_ROWS: 20, sizing.BROADCAST_BYTES: broadcast_bytes}
    ):
        keyed_table.upsert(rows(*[(str(n), "old") for n in range(200)]))
        initial = keyed_table.snapshot()
        keyed_table.upsert(rows(("7", "new")))
        patched = keyed_table.snapshot()
        assert (
            initial.buckets == 10
            and patched.bases == initial.bases
            and len(patched.patches) == 1
        )
        lookup_df = keyed_table.with_stored(rows(("7", None)))
        assert lookup_df.first().stored.chunk == "new"
        assert sum("/bucket=" in file for file in lookup_df.inputFiles()) == 2

        bucket_updates_df = (
            initial.rows(patched.patches)
            .filter("id != '7'")
            .selectExpr("id", "'new' AS chunk")
        )
        keyed_table.upsert(bucket_updates_df)
        compacted = keyed_table.snapshot()
        assert {
            b for b in initial.bases if compacted.bases[b] != initial.bases[b]
        } == set(patched.patches)
        assert not compacted.patches and keyed_table.read().count() == 200
        updated_df = keyed_table.read().filter("chunk = 'new'")
        assert content(updated_df) == content(
            bucket_updates_df.union(rows(("7", "new")))
        )


def test_only_every_fourth_compaction_shuffles_buckets(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    df_class = type(spark.range(0))
    expected = {f"{n:02}": "old" for n in range(60)}
    shuffle_counts = []
    with configured(spark, {sizing.BUCKET_ROWS: 20, sizing.BROADCAST_BYTES: 80}):
        keyed_table.replace(rows(*expected.items()), len(expected))
        for new_text in "abcd":
            updates = {f"{n:02}": new_text for n in range(9)}
            keyed_table.upsert(rows(*updates.items()))
            with mock.patch.object(
                df_class, "hint", autospec=True, side_effect=df_class.hint
            ) as hint_spy:
                keyed_table.compact()
            shuffle_counts.append(
                sum("rebalance" in call.args[1:] for call in hint_spy.call_args_list)
            )
            assert content(keyed_table.read()) == sorted((expected | updates).items())
            assert not keyed_table.snapshot().patches
    assert shuffle_counts == [0, 0, 0, 1] and len(keyed_table.read().inputFiles()) == 3


def test_compaction_removes_superseded_rows_from_current_files(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(rows(("1", "secret")))
    keyed_table.upsert(rows(("1", None)))
    keyed_table.compact()
    assert content(spark.read.parquet(*keyed_table.read().inputFiles())) == [
        ("1", None)
    ]


def test_version_log_finds_latest_entry_at_any_length(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    assert version_log.latest() is None
    for version in range(1, 19):
        version_log.publish({"number": version})
        assert (version_log.count(), version_log.current()) == (
            version,
            {"number": version},
        )


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path, rows):
    folder = BatchFolder(spark, str(tmp_path / "out"), "id STRING, chunk STRING")
    with stopped_before_publishing(1):
        folder.add(rows(("1", "a")), 0)
    assert content(folder.read()) == []
    for _ in range(2):
        folder.add(rows(("1", "a")), 0)
    assert (
        content(folder.read())
        == content(spark.read.parquet(folder.folder))
        == [("1", "a")]
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = sizing.materialize(spark.range(3))
    with files.scratch_scope():
        scoped_files = sizing.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in scoped_files[0]
    assert not files.exists(spark, scoped_files[0])
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
