from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoped_retrieval.jobs import ingest, steps
from scoped_retrieval.operators import chunking
from scoped_retrieval.operators.chunking import SlidingWindows
from scoped_retrieval.sources import vocabulary
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    select_columns,
    read_deduplicated_rows,
    collect_rows,
)
from tests.support.sessions import configured


def packed_paragraphs(text: str | None, limit: int = 2000) -> list[str]:
    paragraphs = [[]]
    for line in (text or "").replace("\r\n", "\n").split("\n"):
        if line.strip(" \t"):
            paragraphs[-1].append(line)
        else:
            paragraphs.append([])
    chunks = []
    for lines in paragraphs:
        remaining = "\n".join(lines).strip(" \t")
        while remaining:
            segment = remaining[:limit]
            remaining = remaining[limit:]
            if chunks and len(joined := f"{chunks[-1]}\n\n{segment}") <= limit:
                chunks[-1] = joined
            else:
                chunks.append(segment)
    return chunks


@pytest.mark.parametrize("chunker", [chunking.chunk_tokens, chunking.chunk_words])
def test_chunking_stops_at_first_window_that_reaches_end_of_text(spark, chunker):
    expected = {1: [1], 381: [381], 400: [400], 401: [400, 21]}
    expected |= {780: [400, 400], 781: [400, 400, 21]}
    texts = [(count, " a" * count) for count in expected] + [(0, ""), (-1, None)]
    actual = {}
    for chunk in (
        chunker(spark.createDataFrame(texts, "id INT, text STRING"))
        .sort("id")
        .collect()
    ):
        actual.setdefault(chunk.parent_id, []).append(chunk.chunk.count("a"))
    assert actual == expected


@given(st.integers(0, 60), st.integers(1, 12), st.integers(0, 11))
def test_window_starts_match_reference_implementation(length, stride, overlap):
    expected = brute_force.windows(list(range(length)), stride + overlap, overlap)
    assert list(SlidingWindows(stride + overlap, overlap).starts(length)) == [
        w[0] for w in expected
    ]


@pytest.mark.parametrize("size, overlap", [(0, 0), (5, 5), (5, -1)])
def test_rejects_invalid_window_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        SlidingWindows(size, overlap)


@given(st.text("ab \t\r\n\f", max_size=60))
def test_paragraph_packing(text):
    assert chunking.pack_paragraphs(text, 8) == packed_paragraphs(text, 8)


def test_character_split_at_chunk_boundary_is_intact_in_next_chunk(spark):
    articles = spark.createDataFrame(
        [(1, " a" * 399 + "\U0001f642")], "id INT, text STRING"
    )
    first, second = chunking.chunk_tokens(articles).sort("id").collect()
    assert first.chunk.endswith("\N{REPLACEMENT CHARACTER}")
    assert second.chunk.endswith("\U0001f642")


def test_columns_of_any_name_and_type_pass_through(spark):
    articles = spark.createDataFrame(
        [("x", "a|b", Decimal("1.50"), {"k": [2**60 + 1, None]})],
        "url STRING, body STRING, `price.net` DECIMAL(5, 2), tags MAP<STRING, ARRAY<BIGINT>>",
    )
    chunks = chunking.chunk_with_splitter(
        articles, lambda text: text.split("|"), "url", "body"
    )
    passthrough = {"price.net": Decimal("1.50"), "tags": {"k": [2**60 + 1, None]}}
    assert collect_rows(chunks) == [
        {"id": "x_0", "parent_id": "x", "chunk_no": 0, **passthrough, "chunk": "a"},
        {"id": "x_1", "parent_id": "x", "chunk_no": 1, **passthrough, "chunk": "b"},
    ]


@given(st.text() | st.text("'sdlmt a1!\n\t\x1c"))
@settings(deadline=None, max_examples=500)
def test_tokens_match_reference_implementation(spark, text):
    encoding = vocabulary.broadcast_encoding(spark).value
    assert vocabulary.encode(encoding, text) == brute_force.tokens(text)


def test_tokenizes_long_whitespace_runs_correctly(spark):
    encoding = vocabulary.broadcast_encoding(spark).value
    text = (
        "a"
        + " " * 12_000
        + "b"
        + "\n" * 10_001
        + "c \x1c"
        + " \n" * 6000
        + "'s"
        + " " * 11_000
    )
    assert vocabulary.encode(encoding, text) == brute_force.tokens(text)
    huge_text = " " * 1_200_000 + "a" + "\n" * 1_200_000
    assert encoding.decode(vocabulary.encode(encoding, huge_text)) == huge_text


def test_token_chunks_do_not_depend_on_batch_size(spark, data_dir):
    expected = brute_force.chunks(read_deduplicated_rows(data_dir, "articles"))
    assert_rows_equal(steps.chunk_project(spark, data_dir), expected)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        chunks = steps.chunk_tokens(spark, data_dir)
        assert_rows_equal(chunks, select_columns(expected, chunks.columns))


def test_custom_splitter(spark, data_dir):
    articles = select_columns(
        read_deduplicated_rows(data_dir, "articles"),
        ["id", "title", "lang", "site", "text"],
    )
    expected = brute_force.chunks(articles, packed_paragraphs)
    assert_rows_equal(ingest.chunk_custom_splitter(spark, data_dir), expected)


def test_size_sweep_counts_match_actual_chunking(spark, data_dir):
    articles = read_deduplicated_rows(data_dir, "articles")
    expected = []
    for site in {article["site"] for article in articles}:
        token_lists = [
            brute_force.tokens(a["text"]) for a in articles if a["site"] == site
        ]
        for size, overlap in [(200, 20), (400, 20), (400, 80), (800, 20)]:
            article_windows = [
                brute_force.windows(tokens, size, overlap) for tokens in token_lists
            ]
            expected.append(
                {
                    "site": site,
                    "chunk_size": size,
                    "overlap": overlap,
                    "articles": len(token_lists),
                    "tokens": sum(map(len, token_lists)),
                    "chunks": sum(map(len, article_windows)),
                    "embedded_tokens": sum(
                        len(window) for windows in article_windows for window in windows
                    ),
                    "max_chunks": max(map(len, article_windows)),
                }
            )
    assert_rows_equal(ingest.chunk_size_sweep(spark, data_dir), expected)


def test_word_chunks_reconstruct_original_words(spark):
    articles = spark.range(1).select(
        "id", F.array_join(F.sequence(F.lit(1), F.lit(50)), " \t")
    )
    chunks = chunking.chunk_words(
        articles.toDF("id", "text"), SlidingWindows(7, 3)
    ).sort("chunk_no")
    first, *rest = [row.chunk.split(" ") for row in chunks.collect()]
    assert first + [word for chunk in rest for word in chunk[3:]] == list(
        map(str, range(1, 51))
    )
