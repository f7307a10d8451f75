import collections
import functools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoped_retrieval.llm import jobs, word_bpe
from scoped_retrieval.llm.packing import (
    TOKEN_ID_DTYPE,
    OpenWindows,
    DocumentPiece,
    explode_pieces,
    pack_documents,
)
from scoped_retrieval.llm.token_ids import TextEncoder
from scoped_retrieval.llm.word_memo import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    tokenizer_path,
)
from tests.support.compare import read_rows

FRAGMENTS = [
    *"'sSJaéß.,!<=>1 \n\u030c\u0338\u00a0Σ",
    "re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@functools.cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(word_bpe.read_tokenizer(tokenizer_path(name)))


def get_sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_token_ids_match_reference_tokenizer(name, texts):
    expected = [reference_token_ids(text, name) for text in texts]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == expected


def test_full_cache_retains_most_frequent_words():
    cache, cache_misses = WordCache(capacity=2), []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for _ in range(2):
        actual = cache.ids(pa.array(["a", "bb", "a", "ccc", "ccc"]), encode)
        assert actual.to_pylist() == [[1], [2], [1], [3], [3]]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = OpenWindows(capacity=10, limit=2)
    pieces = [
        DocumentPiece(None, size, 0, bytes(4 * size)) for size in (5, 7, 2, 6, 4, 10, 3)
    ]
    emitted = [[piece.length for piece in window] for window in packer.fill(pieces)]
    assert emitted == [[7, 2], [6, 4], [10]]
    assert [[piece.length for piece in window] for window in packer.windows] == [[5, 3]]


def test_packs_every_token_exactly_once_for_edge_case_rows(spark):
    doc_ids = [None, *range(1, len(EDGE_CASE_TEXTS) - 2), 99, 99]
    sequences_df = pack_documents(
        documents(spark, EDGE_CASE_TEXTS, doc_ids), 7, capacity=64, open_windows=2
    )
    pieces = explode_pieces(sequences_df).collect()
    assert sorted(get_sequence_lengths(pieces)) == sorted(
        row.n_tokens for row in sequences_df.collect()
    )
    assert max(get_sequence_lengths(pieces)) == 64
    expected = [
        (
            doc_id,
            len(tokens),
            start,
            np.array(tokens[start : start + 64], TOKEN_ID_DTYPE).tobytes(),
        )
        for doc_id, tokens in zip(
            doc_ids, (reference_token_ids(text) + [7] for text in EDGE_CASE_TEXTS)
        )
        for start in range(0, len(tokens), 64)
    ]
    actual = [(p.doc_id, p.doc_tokens, p.start, bytes(p.ids)) for p in pieces]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_merges_partial_sequences_across_partitions(spark):
    docs_df = spark.range(0, 12, 1, 12).selectExpr(
        "string(id) AS doc_id", "'one two three' AS text"
    )
    assert [
        row.n_tokens for row in pack_documents(docs_df, 1, capacity=16).collect()
    ] == [16] * 3


def test_job_packs_sample_data_with_minimal_padding(spark, sample_dir):
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    tokens_by_doc = {
        d["doc_id"]: reference_token_ids(d["text"]) + [1]
        for d in read_rows(sample_dir, "documents")
    }
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(expected_ids, TOKEN_ID_DTYPE).tobytes()
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(lengths)
    )
    assert max(lengths) == 2048
