"""Operators with per-task state must return the same rows when tasks fail midway and retry."""

import collections
import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession

from scoped_retrieval.llm import near_duplicates, packing, sharding
from scoped_retrieval.plans import sizing
from scoped_retrieval.sources import files
from tests.llm.support import documents, edited, reference_token_ids, prose

TEXTS = [prose(n) for n in range(30)] + [edited(prose(n), n, 1) for n in range(30)]


def run_with_dying_workers(folder: Path) -> list[list]:
    """Run the operators in a new session, killing each write's first attempt after one batch."""
    spark = (
        SparkSession.builder.master("local[4, 3]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")

    def crash_once(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch
            if context.attemptNumber() == 0:
                (folder / f"died-{context.taskAttemptId()}").touch()
                os._exit(1)

    write = files.write_parquet
    docs = write(documents(spark, TEXTS).coalesce(2), str(folder / "documents"))
    files.write_parquet = lambda df, path: write(
        df.mapInArrow(crash_once, df.schema), path
    )
    operators = [
        near_duplicates.duplicate_classes,
        lambda df: packing.explode_pieces(
            packing.pack_documents(df, 1, 200, open_windows=4)
        ),
        lambda df: sharding.assign_shards(df, 3),
    ]
    with spark, ThreadPoolExecutor() as pool:
        return list(
            pool.map(lambda op: sizing.materialize(op(docs)).collect(), operators)
        )


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        classes, pieces, shards = pool.submit(run_with_dying_workers, tmp_path).result()
    assert len(list(tmp_path.glob("died-*"))) > 10

    assert sorted(classes) == [(n, n % 30, 2) for n in range(60)]

    ids_by_doc = collections.defaultdict(list)
    sequence_lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        n: reference_token_ids(text) + [1] for n, text in enumerate(TEXTS)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] <= 200 - piece.length
        sequence_lengths[piece.sequence_id] += piece.length

    row_counts = collections.Counter(row.shard for row in shards)
    expected_slots = [
        (shard, slot) for shard in range(3) for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in shards) == expected_slots
    assert sorted(row.doc_id for row in shards) == list(range(60))
