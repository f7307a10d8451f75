"""Contract tests for how corpus operators handle empty tables and extra input columns."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoped_retrieval.llm import (
    extraction,
    jobs,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    token_counts,
    url_filter,
)

JOBS = [
    jobs.check_quality_rules,
    jobs.count_document_tokens,
    jobs.encode_documents,
    jobs.extract_pages,
    jobs.find_near_duplicates,
    jobs.find_neighbours,
    jobs.pack_documents,
    jobs.score_quality,
    jobs.shard_documents,
    corpus_pipeline.run,
]

ONE_RULE = quality_rules.DEFAULT_RULES[:1]

# Operators that add columns, keyed by the space-separated names of those columns.
OPERATORS_BY_ADDED_COLUMNS = {
    "host path rule listed verdict": lambda df: url_filter.classify_urls(df, df),
    "size shard slot": lambda df: sharding.assign_shards(df, 2),
    "text": extraction.extract_text,
    "kept rejected_by": lambda df: quality_rules.apply_rules(df, ONE_RULE),
    "ids decoded": lambda df: sentence_pieces.decode_ids(
        sentence_pieces.encode_texts(df)
    ),
    "n_tokens": token_counts.count_tokens,
    "score": lambda df: quality_classifier.score_texts(
        df, quality_classifier.Classifier(4, 2)
    ),
}
INTERNAL_COLUMN_NAMES = (
    "_record _key _range _address _listed _block _words _host _template count a.b"
)


@pytest.fixture
def rows(spark):
    values = [(1, "some text", "http://example.org/", "<p>x")] * 2 + [(None,) * 4]
    return spark.createDataFrame(
        values, "doc_id LONG, text STRING, url STRING, html STRING"
    )


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path, rows):
    for table_name in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))
    assert url_filter.classify_urls(rows.limit(0), rows).collect() == []
    assert (
        url_filter.classify_urls(rows, rows.limit(0))
        .filter("verdict = 'allow'")
        .count()
        == 3
    )


@pytest.mark.parametrize("added", OPERATORS_BY_ADDED_COLUMNS)
def test_preserves_extra_columns_unless_they_collide_with_output_columns(rows, added):
    operator, added = OPERATORS_BY_ADDED_COLUMNS[added], added.split()
    extra_columns = [
        name
        for name in added + INTERNAL_COLUMN_NAMES.split()
        if name not in rows.columns
    ]
    wide_df = rows.select(
        "*", *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in extra_columns)
    )
    result_df = operator(wide_df)
    assert sorted(result_df.columns) == sorted(wide_df.columns)
    passthrough_values = dict.fromkeys(INTERNAL_COLUMN_NAMES.split(), {1: 2})
    expected = [row.asDict() | passthrough_values for row in operator(rows).collect()]
    actual = [row.asDict() for row in result_df.collect()]
    assert len(actual) == 3 and all(row in expected for row in actual)


def test_packing_ignores_extra_columns(rows):
    wide_df = rows.withColumns(
        dict.fromkeys(["ids", "pieces", "sequence_id", "a.b"], F.lit("x"))
    )
    assert [row.n_tokens for row in packing.pack_documents(wide_df, 1).collect()] == [7]
