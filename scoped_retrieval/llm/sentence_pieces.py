"""Encodes texts with a SentencePiece model using batched Viterbi search, and decodes ids to text.

The ``sentencepiece`` library is only used to load the model and normalize texts. Each slice of
texts is split into words, and the words missing from the worker's cache are segmented in a batch.
"""

from __future__ import annotations

import functools
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scoped_retrieval.llm import arrays, batches
from scoped_retrieval.llm.viterbi import Segmenter
from scoped_retrieval.llm.word_memo import WordCache, concat_lists

DEFAULT_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2

_SLICE_BYTES = 3 << 20
_BIGRAM_HASH_BITS = 20


def encode_texts(
    docs: DataFrame, model: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full text, without BOS and EOS ids.

    ``model`` is the path of a unigram or BPE model without user-defined pieces. Out-of-vocabulary
    characters fall back to bytes if the model has byte pieces; otherwise each run of them becomes
    one unknown id. Null or empty text produces no ids, duplicate rows are encoded independently,
    and empty input produces empty output.
    """
    encoder = batches.share(docs.sparkSession, _get_encoder(_read_model(model)))
    encode_udf = batches.sliced_udf(
        lambda texts: encoder.value.encode(texts), "ARRAY<INT>", _SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(batches.sanitize_text(text_col)))


def decode_ids(
    df: DataFrame, model: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of piece ids.

    Decoding returns the normalized text, in which a literal "▁" becomes a space. A null list
    decodes to an empty string. Null ids, control ids and ids outside the vocabulary are skipped,
    and byte pieces that are not valid UTF-8 become replacement characters.
    """
    decoder = batches.share(df.sparkSession, PieceDecoder(_read_model(model)))
    decode_udf = batches.sliced_udf(
        lambda id_lists: decoder.value.decode(id_lists), "BINARY"
    )
    return df.withColumn(
        "decoded", F.make_valid_utf8(decode_udf(F.col(ids_col)).cast("string"))
    )


def encode_and_verify(
    docs: DataFrame, model: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts`, and ``round_trip``: whether they decode to the text.

    Encoding and decoding run in the same UDF, so the ids are serialized to the JVM only once.
    """
    model_proto = _read_model(model)
    codec = batches.share(
        docs.sparkSession, (_get_encoder(model_proto), PieceDecoder(model_proto))
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        is_lossless = pc.equal(decoder.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

    encode_udf = batches.sliced_udf(
        encode, "ids ARRAY<INT>, round_trip BOOLEAN", _SLICE_BYTES
    )
    return batches.with_struct_fields(docs, encode_udf(batches.sanitize_text(text_col)))


class PieceEncoder:
    """Encodes slices of texts as piece ids."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        model_type = _fields(_fields(model)[_TRAINER_SPEC]).get(_MODEL_TYPE, _UNIGRAM)
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        if model_type not in (_UNIGRAM, _BPE) or not vocab.keys() >= set(
            "".join(vocab)
        ):
            raise ValueError(
                "Only unigram and byte-pair models with all their characters work."
            )
        scores = np.array([processor.get_score(i) for i in piece_ids])
        self._segmenter = Segmenter(vocab, scores, model_type == _BPE)
        self._memo = WordCache()

        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        self._is_known = np.zeros(0x110000, bool)
        self._is_known[arrays.code_points("".join(vocab))] = True
        bigram_chars = arrays.code_points(
            "".join(a + b for piece in vocab for a, b in pairwise(piece))
        )
        self._may_join = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        self._may_join[_hash_bigrams(bigram_chars[::2], bigram_chars[1::2])] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text."""
        words, word_counts = zip(*map(self._words, batches.iter_slices(texts, 1 << 18)))
        ids = self._memo.ids(pa.concat_arrays(words), self._encode_words)
        ids = concat_lists(
            ids, arrays.offsets_from_lengths(np.concatenate(word_counts))
        )
        has_byte_fallback = self._library.is_byte(int(self._byte_ids[0]))
        return (
            ids
            if has_byte_fallback
            else _collapse_repeated_piece(ids, self._library.unk_id())
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at character bigrams found in no piece; return the words and per-text counts."""
        normalized = [self._library.normalize(text) for text in arrays.objects(texts)]
        offsets = arrays.offsets_from_lengths(list(map(len, normalized)))
        joined = "".join(normalized)
        characters = arrays.code_points(joined)
        in_vocab = self._is_known.take(characters)
        inside_word = np.zeros(len(characters) + 1, bool)
        inside_word[1:-1] = self._may_join.take(
            _hash_bigrams(characters[:-1], characters[1:])
        )
        inside_word[1:-1] &= in_vocab[:-1] & in_vocab[1:]
        inside_word[offsets] = False
        split_points = np.flatnonzero(~inside_word)

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        words = arrays.binary_array(data, byte_offsets[split_points]).view(pa.string())
        return words, np.diff(np.searchsorted(split_points, offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        first_characters = "".join(arrays.objects(pc.utf8_slice_codeunits(words, 0, 1)))
        in_vocab = self._is_known[arrays.code_points(first_characters)]
        oov_words = words.filter(~in_vocab)
        fallback_ids = arrays.list_array(
            self._byte_ids[arrays.flat_bytes(oov_words)],
            arrays.value_offsets(oov_words),
        )
        segmented = self._segmenter.segment(arrays.objects(words.filter(in_vocab)))
        indices = (
            np.where(
                in_vocab, np.cumsum(in_vocab), len(segmented) + np.cumsum(~in_vocab)
            )
            - 1
        )
        return pa.concat_arrays([segmented, fallback_ids]).take(indices)


class PieceDecoder:
    """Decodes slices of id lists to UTF-8 bytes."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)

        def get_surface_form(piece_id: int, at_start: bool) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if (
                at_start
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            ):
                return processor.decode([piece_id]).encode()
            return piece.replace(SPACE_MARKER, " ").encode()

        # Each piece has a second surface form for the start of a text, without the dummy prefix space.
        piece_ids = range(processor.get_piece_size())
        surfaces = [
            get_surface_form(piece_id, at_start)
            for at_start in (False, True)
            for piece_id in piece_ids
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_visible = np.array([*map(bool, surfaces[: len(piece_ids)]), False])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded bytes of each id list."""
        vocab_size = len(self._surfaces) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, vocab_size)
        visible = self._is_visible[ids]
        offsets = arrays.value_offsets(id_lists)
        ids = ids[visible]
        offsets = offsets - np.searchsorted(np.flatnonzero(~visible), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        pieces = self._surfaces.take(ids)
        return arrays.binary_array(
            arrays.flat_bytes(pieces), arrays.value_offsets(pieces)[offsets]
        )


def _read_model(path: str | None) -> bytes:
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
    ) as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _get_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> np.uint64(32))
    return (first * multiplier + second) * multiplier >> np.uint32(
        32 - _BIGRAM_HASH_BITS
    )


def _collapse_repeated_piece(id_lists: pa.ListArray, piece_id: int) -> pa.ListArray:
    ids = id_lists.flatten().to_numpy()
    offsets = arrays.value_offsets(id_lists)
    prev_matches = np.concatenate([[False], ids == piece_id])
    prev_matches[offsets] = False
    keep_indices = np.flatnonzero((ids != piece_id) | ~prev_matches[:-1])
    return arrays.list_array(ids[keep_indices], np.searchsorted(keep_indices, offsets))


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse protobuf fields by number. Repeated submessages are merged by concatenation."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields.setdefault(field_number, bytearray()).extend(
                message[pos : pos + size]
            )
            pos += size
    return fields
