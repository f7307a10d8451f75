import dataclasses
from unittest import mock

import pytest
from pyspark.sql import functions as F

from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.indexes.vector_index import (
    EmbedderMismatchError,
    IndexInfo,
    InvalidKeyError,
    SourceMismatchError,
)
from scoped_retrieval.jobs import indexing, serving, steps
from scoped_retrieval.operators.changes import summarize_index_lag
from scoped_retrieval.operators.requests import build_user_requests
from scoped_retrieval.operators.retrieval import retrieve
from scoped_retrieval.plans import sizing
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    select_columns,
    read_deduplicated_rows,
)
from tests.support.expected import expected_chunks_for_both_batches
from tests.support.faults import make_counting_embedder, stopped_before_publishing
from tests.support.sessions import configured, get_executed_plan

CHUNK_SCHEMA = (
    "id STRING, chunk STRING, access_list ARRAY<STRING>, commit_version BIGINT"
)
INITIAL_ROWS = [
    ("1_0", "red fox", ["ana"], 1),
    ("1_1", "runs far", ["ana"], 1),
    ("2_0", "blue sea", ["ben", "cy"], 1),
    ("3_0", "old oak", ["ben"], 1),
]
CHANGE_ROWS = [
    ("1_0", "red hen", ["ana"], 2, "update"),
    ("1_1", "runs far", ["ana"], 2, "delete"),
    ("2_0", "blue sea", ["ben"], 2, "update"),
    ("4_0", "new moon", ["cy"], 2, "insert"),
]
EXPECTED_ROWS = [
    CHANGE_ROWS[0][:4],
    CHANGE_ROWS[2][:4],
    INITIAL_ROWS[3],
    CHANGE_ROWS[3][:4],
]


@pytest.fixture
def chunks(spark):
    return spark.createDataFrame(INITIAL_ROWS, CHUNK_SCHEMA)


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(CHANGE_ROWS, f"{CHUNK_SCHEMA}, change_type STRING")


def assert_index_matches(index, expected):
    actual_df = index.read().select(
        "id", "chunk", "access_list", "commit_version", "embedding"
    )
    assert sorted(actual_df.collect()) == [
        (*row, brute_force.text_vector(row[1])) for row in expected
    ]


def test_sync_embeds_only_new_text_and_ignores_replays(
    spark, settings, chunks, changes
):
    embedder, embed_count = make_counting_embedder(spark)
    index = Workspace(spark, settings).index(embedder)
    index.create(chunks)
    assert embed_count.value == 4
    for change_feed_df in (
        changes,
        changes,
        chunks.withColumn("change_type", F.lit("insert")),
    ):
        index.sync(change_feed_df)
        assert_index_matches(index, EXPECTED_ROWS)
        assert embed_count.value == 6
    assert index.describe() == IndexInfo(
        rows=4, dimension=256, embedder_id=embedder.name, syncs=3
    )


def test_interrupted_sync_leaves_index_unchanged(spark, settings, chunks, changes):
    index = Workspace(spark, settings).index()
    index.create(chunks)
    with stopped_before_publishing(1):
        index.sync(changes)
    assert_index_matches(index, INITIAL_ROWS)
    index.sync(changes)
    assert_index_matches(index, EXPECTED_ROWS)


def test_index_syncs_incrementally_from_source_table(spark, settings, chunks, changes):
    workspace, (embedder, embed_count) = Workspace(
        spark, settings
    ), make_counting_embedder(spark)
    table = workspace.chunk_table()
    index = workspace.index(embedder)
    table.create(chunks)
    index.follow(table)
    table.merge(changes)
    for _ in range(2):
        index.follow(table)
    assert_index_matches(index, EXPECTED_ROWS)
    assert (embed_count.value, index.describe().syncs) == (6, 1)

    table.create(chunks)
    with pytest.raises(SourceMismatchError):
        index.follow(table)
    index.follow(table, rebuild=True)
    assert_index_matches(index, INITIAL_ROWS)


def test_chunks_with_unique_ids_are_indexed_without_shuffle_by_id(
    spark, settings, chunks
):
    workspace = Workspace(spark, settings)
    table = workspace.chunk_table()
    index = workspace.index()
    table.create(chunks)
    with mock.patch.object(
        index.table, "replace", wraps=index.table.replace
    ) as replace_spy:
        index.follow(table)
    assert_index_matches(index, INITIAL_ROWS)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        replace_spy.call_args.args[0]
    )


def test_retrieval_prunes_files_by_user_and_reflects_acl_changes(spark, settings):
    rows = [(str(n), f"word{n % 7}", [f"user{n % 40}", "boss"], 1) for n in range(400)]
    index = Workspace(spark, settings).index()
    with configured(spark, {sizing.BUCKET_ROWS: 20}):
        index.create(spark.createDataFrame(rows, CHUNK_SCHEMA))
    question_df = spark.createDataFrame([("word0",)], "question STRING")

    def query_as(user: str) -> tuple[list[str], int]:
        requests_df = build_user_requests(question_df, [user]).withColumn(
            "request_id", F.lit(0)
        )
        opened_index = index.open()
        hit_ids = retrieve(requests_df, opened_index, index.embedder).first().hit_ids
        return hit_ids, len(opened_index.readable_by(requests_df).inputFiles())

    assert query_as("user0") == (["0", "280"], 1)
    assert query_as("boss") == (["0", "105"], len(index.read().inputFiles()))
    for version, access_list in enumerate([["newcomer"], ["user0", "boss"]], 2):
        change_df = spark.createDataFrame(
            [("0", "word0", access_list, version)], CHUNK_SCHEMA
        )
        index.sync(change_df.withColumn("change_type", F.lit("update")))
        assert query_as("newcomer")[0] == ["0"] * ("newcomer" in access_list)
        assert ("0" in query_as("user0")[0]) == ("user0" in access_list)
        assert index.open().entries().count() == 400


@pytest.mark.parametrize("key", ["1_0", None])
def test_duplicate_or_null_key_fails_before_any_write(spark, settings, tmp_path, key):
    index = Workspace(spark, settings).index()
    with pytest.raises(InvalidKeyError):
        index.create(
            spark.createDataFrame([*INITIAL_ROWS, (key, "more", [], 1)], CHUNK_SCHEMA)
        )
    assert not list(tmp_path.iterdir())


def test_key_and_text_columns_are_configurable(spark, settings, chunks, changes):
    custom_settings = dataclasses.replace(
        settings, key_column="key", text_column="body"
    )
    index = Workspace(spark, custom_settings).index()
    column_mapping = {"id": "key", "chunk": "body"}
    index.create(chunks.withColumnsRenamed(column_mapping))
    index.sync(changes.withColumnsRenamed(column_mapping))
    assert_index_matches(index, EXPECTED_ROWS)


def test_retrieve_and_sync_reject_embedder_mismatch(
    spark, awkward_dir, settings, chunks, changes
):
    workspace = Workspace(spark, settings)
    workspace.index(hashing_embedder(32)).create(chunks)
    with pytest.raises(EmbedderMismatchError):
        serving.retrieve(spark, awkward_dir, settings)
    with pytest.raises(EmbedderMismatchError):
        workspace.index().sync(changes)


def test_index_build_deduplicates_chunk_table_rows(spark, data_dir):
    expected = brute_force.build_text_index(
        brute_force.chunks(read_deduplicated_rows(data_dir, "articles"))
    )
    columns = ["id", "chunk", "embedding"]
    assert_rows_equal(
        steps.index_build(spark, data_dir).select(columns),
        select_columns(expected, columns),
    )


def test_appended_batch_syncs_to_index_via_change_feed(spark, data_dir):
    expected = brute_force.build_text_index(
        list(index_by_key(expected_chunks_for_both_batches(data_dir)).values())
    )
    synced_df = indexing.index_follow_table(spark, data_dir).drop("commit_version")
    assert_rows_equal(synced_df, select_columns(expected, synced_df.columns))


def test_index_lag_reports_smaller_dimension_on_frequency_tie(chunks, changes):
    dimension = F.when(F.col("id") < "2", 9).otherwise(3)
    index_df = chunks.withColumn("embedding", F.array_repeat(F.lit(0.5), dimension))
    assert summarize_index_lag(index_df, changes).first() == (4, 4, 1, 1, 1, 1, 3, 1, 2)
