import collections
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoped_retrieval.llm import jobs
from scoped_retrieval.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import read_rows
from tests.support.sessions import get_executed_plan


def get_shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    shards = collections.defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in group) == list(range(len(group)))
        for group in shards.values()
    )
    return {shard: sum(row.size for row in group) for shard, group in shards.items()}


@pytest.fixture
def skewed(spark):
    """Skewed documents: a third of the rows share one text, and the rest are duplicate pairs."""
    text_expr = (
        "if(id % 3 = 0, 'copied text', repeat(string(id div 3), id div 3 % 5 + 1))"
    )
    return spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


@pytest.mark.parametrize("task_bytes", [1 << 30, 20_000])
def test_shard_sizes_stay_within_tolerance_despite_skew(skewed, task_bytes):
    sharded_df = assign_shards(skewed, 12, tolerance=0.01, task_bytes=task_bytes)
    rows = sharded_df.collect()
    sizes = get_shard_sizes(rows)
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert sizes == pytest.approx(
        dict.fromkeys(range(12), sum(sizes.values()) / 12), rel=0.01
    )
    text_shard_pairs = {
        (row.text, row.shard) for row in rows if row.text != "copied text"
    }
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))
    assert get_executed_plan(sharded_df).count("Exchange") == 1


def test_heavily_duplicated_rows_are_split_across_shards(skewed):
    dupes_df = skewed.selectExpr(
        "if(doc_id % 3 = 0, NULL, doc_id) AS doc_id", "text", "7 _number"
    )
    rows = assign_shards(dupes_df, 12, tolerance=0.01).collect()
    sizes = get_shard_sizes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(12), sum(sizes.values()) / 12), rel=0.01
    )
    assert collections.Counter(row[:-3] for row in rows) == collections.Counter(
        dupes_df.collect()
    )


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    first, second = (assign_shards(docs.repartition(n), 5).collect() for n in (1, 7))
    total_bytes = 2 * sum(len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS)
    assert sum(get_shard_sizes(first).values()) == total_bytes
    assert sorted(first, key=str) == sorted(second, key=str)
    assert {row.shard for row in first} <= set(range(5))


def test_shard_files_are_written_in_slot_order(skewed, tmp_path):
    write_shards(assign_shards(skewed, 3, task_bytes=80_000), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_job_balances_sample_shards_to_within_one_document(spark, sample_dir):
    rows = jobs.shard_documents(spark, sample_dir).collect()
    docs = read_rows(sample_dir, "documents")
    doc_sizes = {doc["doc_id"]: len(doc["text"].encode()) + 8 for doc in docs}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(doc_sizes.items())
    mean_size = sum(doc_sizes.values()) / 24
    expected_sizes = pytest.approx(
        dict.fromkeys(range(24), mean_size), abs=max(doc_sizes.values())
    )
    assert get_shard_sizes(rows) == expected_sizes
