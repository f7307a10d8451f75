import functools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoped_retrieval.llm import jobs, word_bpe
from scoped_retrieval.llm.token_counts import TokenCounter, count_tokens
from scoped_retrieval.llm.transducer import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    tokenizer_path,
)
from tests.support.compare import assert_rows_equal, read_rows

FRAGMENTS = [
    *"'''srevlmdt aAé1!.\n\u0301İ漢",
    "ing",
    "the",
    "<|endoftext|>",
    "aaaaaaa",
    "😀",
]


@functools.cache
def vocabulary() -> word_bpe.Vocabulary:
    return word_bpe.Vocabulary(word_bpe.read_tokenizer())


@functools.cache
def counter() -> TokenCounter:
    return TokenCounter(vocabulary())


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_counts_match_reference_tokenizer(texts):
    assert counter().count(pa.array(texts)).to_pylist() == [
        len(reference_token_ids(t)) for t in texts
    ]


def test_state_is_preserved_when_word_spans_multiple_transducer_runs():
    text = "x" + "ha" * 1_100_000 + " end"
    assert counter().count(pa.array([text])).to_pylist() == [
        len(reference_token_ids(text))
    ]


def test_transducer_resets_after_exceeding_max_transitions():
    bounded_counter = TokenCounter(vocabulary(), max_transitions=10)
    for text in EDGE_CASE_TEXTS[3:8] * 2:
        assert bounded_counter.count(pa.array([text]))[0].as_py() == len(
            reference_token_ids(text)
        )


def test_scan_is_correct_for_non_synchronizing_state_machine():
    def add_modulo_seven(state: int, symbol: int) -> tuple[int, int]:
        return (state + symbol) % 7, (state + symbol) // 7

    chunks = np.random.default_rng(0).integers(0, 7, (101, 20))
    totals = 3 + chunks.sum(axis=1).cumsum()
    emitted, state = Transducer(add_modulo_seven).run(chunks, 3)
    assert (emitted.tolist(), state) == ((totals // 7).tolist(), totals[-1] % 7)


def test_edge_case_texts_are_counted_without_truncation(spark):
    rows = count_tokens(documents(spark, EDGE_CASE_TEXTS)).collect()
    assert [row.n_tokens for row in rows] == [
        len(reference_token_ids(text)) for text in EDGE_CASE_TEXTS
    ]


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, ["text"]), tokenizer_path("byte_bpe_50k.json"))


def test_job_counts_tokens_in_sample_data(spark, sample_dir):
    expected = [
        {"doc_id": row["doc_id"], "n_bytes": len(row["text"].encode())}
        | {
            "n_tokens": (count := len(reference_token_ids(row["text"]))),
            "over_limit": count > 2048,
        }
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows_equal(jobs.count_document_tokens(spark, sample_dir), expected)
