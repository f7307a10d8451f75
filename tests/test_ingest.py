import dataclasses
import shutil

import pytest

from scoped_retrieval.jobs import ingest, steps, streams
from scoped_retrieval.operators.chunking import chunk_with_splitter
from scoped_retrieval.operators.exports import (
    compute_merge_changes,
    with_access_list,
    with_article_digest,
)
from scoped_retrieval.sources.chunk_table import PARTITION_COLUMN
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    select_columns,
    read_deduplicated_rows,
    read_rows,
    collect_rows,
)
from tests.support.expected import FIRST, LATER, expected_chunks_for_both_batches
from tests.support.faults import stopped_before_publishing


def expected_merged_chunks(data_dir: str) -> list[dict]:
    old, new = (
        index_by_key(read_rows(data_dir, name))
        for name in ("articles", "articles_next")
    )
    existing_chunks = index_by_key(brute_force.chunks(list(old.values())))
    columns = ["id", "parent_id", "chunk_no", "chunk", "title", "revision_id"]
    expected = select_columns(brute_force.chunks(list(new.values())), columns)
    for chunk in expected:
        old_article = old.get(chunk["parent_id"])
        matched_outcome = (
            "kept" if old_article == new[chunk["parent_id"]] else "updated"
        )
        chunk["access_list"] = FIRST if old_article else LATER
        chunk["outcome"] = (
            matched_outcome if chunk["id"] in existing_chunks else "inserted"
        )
    return expected


def test_initial_load_is_idempotent_and_recorded_in_change_feed(
    spark, data_dir, settings
):
    expected = brute_force.chunks(read_rows(data_dir, "articles"), access_list=FIRST)
    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_initial_load(spark, data_dir, settings), expected
        )
    table = spark.table(f"spark_catalog.{settings.schema}.chunks").drop(
        PARTITION_COLUMN
    )
    assert_rows_equal(table.drop(*ingest.BOOKKEEPING), expected)
    feed = Workspace(spark, settings).chunk_table().changes().drop("committed_at")
    assert_rows_equal(
        feed, [row | {"change_type": "insert"} for row in collect_rows(table)]
    )


def test_append_adds_the_multiset_difference(spark, data_dir):
    assert_rows_equal(
        ingest.ingest_append_batch(spark, data_dir),
        expected_chunks_for_both_batches(data_dir),
    )


def test_table_format_is_configurable(spark, awkward_dir, settings):
    orc_settings = dataclasses.replace(settings, table_format="orc")
    table = ingest.ingest_append_batch(spark, awkward_dir, orc_settings)
    assert all(path.endswith(".orc") for path in table.inputFiles())
    assert_rows_equal(table, expected_chunks_for_both_batches(awkward_dir))


def test_key_check_reports_duplicate_ids(spark, data_dir):
    chunks_by_id = {}
    for chunk in expected_chunks_for_both_batches(data_dir):
        chunks_by_id.setdefault(chunk["id"], []).append(chunk)
    expected = []
    for key, chunks in chunks_by_id.items():
        text_count, acl_count = (
            len({str(c[name]) for c in chunks}) for name in ("chunk", "access_list")
        )
        counts = {"copies": len(chunks), "texts": text_count, "access_lists": acl_count}
        if len(chunks) > 1:
            row = {"id": key, "parent_id": chunks[0]["parent_id"], **counts}
            expected.append(row | {"conflict": max(text_count, acl_count) > 1})
    assert_rows_equal(ingest.index_key_check(spark, data_dir), expected)


def test_ingest_by_site_quarantines_articles_without_readers(spark, data_dir, settings):
    sites = read_rows(data_dir, "sites")
    readers = {
        row["site"]: sorted(brute_force.names(row["access_list"])) for row in sites
    }
    articles = select_columns(
        read_deduplicated_rows(data_dir, "articles"), ["id", "site", "text"]
    )
    expected = [
        chunk | {"access_list": readers[chunk["site"]]}
        for chunk in brute_force.chunks(articles)
        if readers.get(chunk["site"])
    ]
    assert_rows_equal(ingest.ingest_by_site(spark, data_dir, settings), expected)

    reasons = {None: "no_site"} | dict.fromkeys(readers, "no_readers")
    quarantined = spark.read.parquet(
        Workspace(spark, settings).folder("quarantine/articles/*")
    )
    assert sorted(quarantined.select("id", "reason").collect()) == sorted(
        (article["id"], reasons.get(article["site"], "unknown_site"))
        for article in articles
        if not readers.get(article["site"])
    )


def test_merge_is_idempotent(spark, data_dir, settings):
    expected = expected_merged_chunks(data_dir)
    assert_rows_equal(ingest.ingest_merge_export(spark, data_dir, settings), expected)
    table = Workspace(spark, settings).chunk_table()
    before = table.version(), set(table.read().inputFiles())
    assert_rows_equal(ingest.ingest_merge_export(spark, data_dir, settings), expected)
    assert (table.version(), set(table.read().inputFiles())) == before


def test_merge_resolves_text_conflicts_from_unchecked_appends(
    spark, awkward_dir, settings
):
    ingest.ingest_append_batch(spark, awkward_dir, settings)
    merged = ingest.ingest_merge_export(spark, awkward_dir, settings).drop(
        "access_list", "outcome"
    )
    assert_rows_equal(
        merged.distinct(),
        select_columns(expected_merged_chunks(awkward_dir), merged.columns),
    )
    assert (
        ingest.index_key_check(spark, awkward_dir, settings)
        .filter("texts > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("step", [3, 4])
def test_interrupted_merge_completes_on_next_run(spark, awkward_dir, settings, step):
    with stopped_before_publishing(step):
        ingest.ingest_merge_export(spark, awkward_dir, settings)
    assert Workspace(spark, settings).chunk_table().read().count() > 0
    merged = ingest.ingest_merge_export(spark, awkward_dir, settings)
    assert_rows_equal(merged, expected_merged_chunks(awkward_dir))


def test_merge_chunks_only_changed_articles_and_preserves_access_lists(spark):
    split_count = spark.sparkContext.accumulator(0)

    def counting_splitter(text):
        split_count.add(1)
        return text.split()

    old = spark.createDataFrame(
        [(1, "same"), (2, "short"), (3, "gone")], "id INT, text STRING"
    )
    new = spark.createDataFrame(
        [(1, "same"), (2, "now longer"), (4, "fresh")], old.schema
    )
    existing_chunks = with_access_list(
        chunk_with_splitter(with_article_digest(old), str.split), ["owner"]
    )
    existing_chunks = existing_chunks.selectExpr("*", "1 AS commit_version")
    changes = compute_merge_changes(
        existing_chunks,
        with_access_list(new, ["public"]),
        lambda df: chunk_with_splitter(df, counting_splitter),
    )
    assert sorted(changes.select("id", "change_type", "access_list").collect()) == [
        ("2_0", "update", ["owner"]),
        ("2_1", "insert", ["owner"]),
        ("3_0", "delete", ["owner"]),
        ("4_0", "insert", ["public"]),
    ]
    assert split_count.value == 2


def test_change_feed_syncs_index_to_new_export(spark, data_dir, settings):
    access_lists = {
        row["site"]: row["access_list"] for row in read_rows(data_dir, "sites")
    }
    content_columns = ["chunk", "title", "lang", "site"]
    old, new = (
        {
            chunk["id"]: select_columns([chunk], content_columns)[0]
            | {"access_list": access_lists.get(chunk["site"])}
            for chunk in brute_force.chunks(read_deduplicated_rows(data_dir, export))
        }
        for export in ("articles", "articles_next")
    )
    expected = []
    for key in old.keys() | new.keys():
        change_type = (
            "insert" if key not in old else "delete" if key not in new else "update"
        )
        text_changed = change_type != "update" or old[key]["chunk"] != new[key]["chunk"]
        if old.get(key) != new.get(key):
            row = new.get(key) or old[key]
            expected.append(
                {
                    "id": key,
                    "change_type": change_type,
                    **row,
                    "text_changed": text_changed,
                }
            )
    feed = ingest.change_feed(spark, data_dir, settings)
    assert_rows_equal(feed, expected)

    workspace = Workspace(spark, settings)
    schema = feed.drop("change_type", "text_changed").schema
    index = workspace.index()
    index.create(
        spark.createDataFrame([{"id": key, **row} for key, row in old.items()], schema)
    )
    index.sync(spark.read.parquet(workspace.folder("change_feed/*")))
    assert {
        row.pop("id"): row for row in collect_rows(index.read().select(schema.names))
    } == new


def test_index_applies_successive_change_feeds_and_later_commits(
    spark, awkward_dir, settings, tmp_path
):
    swapped = {
        "articles": "articles_next",
        "articles_next": "articles",
        "sites": "sites",
    }
    for source, target in swapped.items():
        shutil.copy(f"{awkward_dir}/{source}.parquet", tmp_path / f"{target}.parquet")
    workspace = Workspace(spark, settings)
    steps.index_build(spark, awkward_dir, settings)
    table = workspace.chunk_table()
    index = workspace.index()
    columns = [
        "id",
        "parent_id",
        "chunk_no",
        "chunk",
        "title",
        "lang",
        "site",
        "embedding",
    ]
    for input_dir in (awkward_dir, str(tmp_path)):
        index.sync(
            spark.read.parquet(
                *ingest.change_feed(spark, input_dir, settings).inputFiles()
            )
        )
        rebuilt = brute_force.build_text_index(
            brute_force.chunks(read_deduplicated_rows(input_dir, "articles_next"))
        )
        assert_rows_equal(
            index.read().select(columns), select_columns(rebuilt, columns)
        )

    table.merge(table.read().selectExpr("*", "'delete' AS change_type"))
    index.follow(table)
    assert index.describe().rows == 0


def test_stream_ingest_skips_batch_loaded_articles(spark, awkward_dir, settings):
    loaded = collect_rows(ingest.ingest_initial_load(spark, awkward_dir, settings))
    streamed = streams.stream_ingest(spark, awkward_dir, settings)
    assert_rows_equal(streamed, select_columns(loaded, streamed.columns))


def test_table_scan_runs_initial_load_only_if_table_is_missing(
    spark, awkward_dir, settings
):
    initial_chunks = brute_force.chunks(
        read_rows(awkward_dir, "articles"), access_list=FIRST
    )
    assert_rows_equal(steps.table_scan(spark, awkward_dir, settings), initial_chunks)
    ingest.ingest_append_batch(spark, awkward_dir, settings)
    assert_rows_equal(
        steps.table_scan(spark, awkward_dir, settings),
        expected_chunks_for_both_batches(awkward_dir),
    )


def test_table_drop_deletes_all_data_files(spark, awkward_dir, settings, tmp_path):
    rows = steps.table_drop(spark, awkward_dir, settings).collect()
    assert {row.dropped for row in rows} == {True}
    assert not list(tmp_path.rglob("*.parquet"))
