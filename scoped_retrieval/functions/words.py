"""Tokenization for search. A word is a lowercased run of Unicode letters and numbers.

Arrow batches are split on whitespace and dictionary-encoded, so each distinct token in a batch is
lowercased and matched only once. That is several times faster than running ``regexp_extract_all``
on every text.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoped_retrieval.functions.ragged import list_lengths, iter_text_slices

_WORD = re.compile(r"[^\W_]+")


def word_counts(text: Column | str) -> Column:
    """Return each distinct ``word`` in a text with its count (``repeats``); empty for a null."""

    @F.arrow_udf("array<struct<word: string, repeats: bigint>>")
    def word_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_word_count_array, iter_text_slices(batches))

    return word_counts_udf.asNondeterministic()(text)


def split_words(texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts; return each word's row index and vocabulary index, and the vocabulary."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    encoded_tokens = tokens.flatten().dictionary_encode()
    words = pa.array(
        [
            _WORD.findall(token.lower())
            for token in encoded_tokens.dictionary.to_pylist()
        ],
        pa.list_(pa.string()),
    )
    encoded_words = words.flatten().dictionary_encode()
    codes = pa.ListArray.from_arrays(words.offsets, encoded_words.indices).take(
        encoded_tokens.indices
    )
    rows = np.repeat(
        np.repeat(np.arange(len(texts)), list_lengths(tokens)), list_lengths(codes)
    )
    return rows, codes.flatten().to_numpy(), encoded_words.dictionary


def count_words(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, word code) pairs and their counts, ignoring code -1."""
    pairs, counts = np.unique((rows << 32 | codes)[codes >= 0], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_word_count_array(texts: pa.Array) -> pa.Array:
    rows, codes, vocabulary = split_words(texts)
    rows, codes, counts = count_words(rows, codes)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [vocabulary.take(codes), counts], ["word", "repeats"]
    )
    return pa.ListArray.from_arrays(offsets, entries)
