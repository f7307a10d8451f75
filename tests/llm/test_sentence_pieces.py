import functools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scoped_retrieval.llm import jobs, viterbi
from scoped_retrieval.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_ids,
    encode_texts,
    encode_and_verify,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, tokenizer_path
from tests.support.compare import index_by_key, read_rows, collect_rows

# Appending these bytes to a model file sets the model type in its trainer spec to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = [*"aeinrst.-=\n1é漢😀▁", " ", "     ", "the", "ing", "tion", "========"]

texts = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@functools.cache
def codec(
    change: bytes = b"",
) -> tuple[SentencePieceProcessor, PieceEncoder, PieceDecoder]:
    model = Path(tokenizer_path("piece_bpe_32k.model")).read_bytes() + change
    return (
        SentencePieceProcessor(model_proto=model),
        PieceEncoder(model),
        PieceDecoder(model),
    )


@given(texts)
@settings(deadline=None, max_examples=300)
def test_bpe_encoding_matches_reference_and_round_trips(texts):
    reference, encoder, decoder = codec()
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@given(
    st.lists(st.tuples(st.text("aeinst", min_size=1), st.integers(1, 300)), max_size=6)
)
@settings(deadline=None, max_examples=40)
def test_long_repetitive_words_match_reference(runs):
    reference, encoder, _ = codec()
    word = "".join(substring * repeats for substring, repeats in runs)
    assert encoder.encode(pa.array([word])).to_pylist() == reference.encode([word])


@pytest.mark.parametrize("alphabet", ["acgt", "a", "=", " ", "-="])
def test_long_word_takes_far_fewer_viterbi_steps_than_characters(alphabet, monkeypatch):
    reference, encoder, _ = codec()
    step_counts = []
    original_best_paths = viterbi.Segmenter._best_paths

    def best_paths_spy(segmenter, lattice):
        step_counts.append(len(lattice))
        return original_best_paths(segmenter, lattice)

    monkeypatch.setattr(viterbi.Segmenter, "_best_paths", best_paths_spy)
    word = "".join(random.Random(0).choices(alphabet, k=100_003))
    assert encoder.encode(pa.array([word])).to_pylist() == reference.encode([word])
    assert sum(step_counts) < len(word) / 20


def test_long_word_falls_back_to_full_search_when_windows_cannot_be_merged(monkeypatch):
    reference, encoder, _ = codec()
    monkeypatch.setattr(viterbi, "_OVERLAP", 0)
    assert encoder.encode(pa.array(["tea" * 400])).to_pylist() == reference.encode(
        ["tea" * 400]
    )


@given(st.lists(st.text("abehinorstT.é\n", max_size=40), min_size=1))
@settings(deadline=None)
def test_unigram_encoding_finds_highest_scoring_path(texts):
    reference, encoder, _ = codec(UNIGRAM_MODEL_OVERRIDE)
    for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        assert reference.decode(ids) == text
        best_score = sum(map(reference.get_score, reference.encode(text)))
        assert sum(map(reference.get_score, ids)) == pytest.approx(best_score)


def test_consecutive_oov_characters_become_one_unk_without_byte_fallback():
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        utf8 = piece.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(utf8),
            utf8,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Synthetic model file with five pieces, the first of which is the unknown token.
    scores = {"▁": -1, "a": -2, "b": -2, "ab": -3}
    model = (
        serialize_piece("<unk>", 0, piece_type=2)
        + b"".join(map(serialize_piece, scores, scores.values()))
        + UNIGRAM_MODEL_OVERRIDE
    )
    reference = SentencePieceProcessor(model_proto=model)
    samples = ["abxyz  ba?", "??", "", "aab"]
    ids = PieceEncoder(model).encode(pa.array(samples))
    assert ids.to_pylist() == reference.encode(samples)
    decoded = PieceDecoder(model).decode(ids).cast(pa.string())
    assert decoded.to_pylist() == reference.decode(ids.to_pylist())


def test_edge_case_texts_round_trip(spark):
    rows = decode_ids(encode_texts(documents(spark, EDGE_CASE_TEXTS))).collect()
    assert [row.ids for row in rows] == codec()[0].encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS
    ]
    verified = (
        encode_and_verify(documents(spark, EDGE_CASE_TEXTS))
        .select("ids", "round_trip")
        .collect()
    )
    assert verified == [(row.ids, row.decoded == (row.text or "")) for row in rows]


def test_decode_handles_null_control_and_invalid_ids(spark):
    reference = codec()[0]
    hello_id = reference.piece_to_id("▁Hello")
    bad_byte_id = reference.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, hello_id, None, -5, 10**6, hello_id, 2],
        [bad_byte_id, hello_id],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>").coalesce(
        1
    )
    expected = ["", "", "Hello Hello", "\N{REPLACEMENT CHARACTER} Hello"]
    assert [row.decoded for row in decode_ids(df).collect()] == expected


def test_job_encodes_sample_data(spark, sample_dir):
    rows_by_id = index_by_key(
        collect_rows(jobs.encode_documents(spark, sample_dir)), "doc_id"
    )
    for document in read_rows(sample_dir, "documents"):
        row = rows_by_id.pop(document["doc_id"])
        assert row["ids"] == codec()[0].encode(document["text"]) and row["round_trip"]
    assert not rows_by_id
