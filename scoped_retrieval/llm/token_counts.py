"""Exact token counting using a tokenizer compiled to a transducer, without materializing tokens."""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import normalizers

from scoped_retrieval.llm import arrays, batches, word_bpe
from scoped_retrieval.llm.transducer import START_STATE, Transducer

CHUNK_CHARACTERS = 128

_CHUNKS_PER_RUN = 1 << 14
_SLICE_BYTES = 3 << 19
_MAX_TRANSITIONS = 1 << 20


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``tokenizers`` library's count for the full text.

    ``tokenizer`` is the path to a tokenizer file supported by :mod:`word_bpe`. BOS and EOS tokens
    are not added, and a special token inside a text counts as one token. Null or empty text has
    zero tokens, duplicate rows are preserved, and empty input gives empty output. No shuffle is
    required.
    """
    vocabulary = _vocabulary(word_bpe.read_tokenizer(tokenizer))
    counter = batches.share(docs.sparkSession, TokenCounter(vocabulary))
    count_udf = batches.sliced_udf(
        lambda texts: counter.value.count(texts), "LONG", _SLICE_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(batches.sanitize_text(text)))


class TokenCounter:
    """Counts tokens with a cached transducer, rebuilt when it exceeds ``max_transitions``."""

    def __init__(
        self, vocabulary: word_bpe.Vocabulary, max_transitions: int = _MAX_TRANSITIONS
    ):
        self._vocabulary = vocabulary
        self._max_transitions = max_transitions
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._transducer = None

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if (
            self._transducer is None
            or self._transducer.transitions > self._max_transitions
        ):
            self._transducer = Transducer(
                word_bpe.TokenizerStateMachine(self._vocabulary).transition
            )
        padded_texts, special_counts = zip(*map(self._prepare, arrays.objects(texts)))
        chunks = arrays.code_points("".join(padded_texts)).reshape(-1, CHUNK_CHARACTERS)

        running_totals = [np.zeros(1, np.int64)]
        state = START_STATE
        for start in range(0, len(chunks), _CHUNKS_PER_RUN):
            counts, state = self._transducer.run(
                chunks[start : start + _CHUNKS_PER_RUN], state
            )
            running_totals.append(running_totals[-1][-1] + counts)
        offsets = arrays.offsets_from_lengths(
            [len(text) // CHUNK_CHARACTERS for text in padded_texts]
        )
        return pa.array(
            np.diff(np.concatenate(running_totals)[offsets]) + special_counts
        )

    def _prepare(self, text: str) -> tuple[str, int]:
        """Replace special tokens with spaces, normalize to NFC and pad to a chunk boundary.

        Returns the padded text and the number of special tokens replaced.
        """
        text, special_count = self._special.subn(" ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return (
            text + " " * (CHUNK_CHARACTERS - len(text) % CHUNK_CHARACTERS),
            special_count,
        )


@functools.lru_cache(maxsize=2)
def _vocabulary(tokenizer_json: str) -> word_bpe.Vocabulary:
    return word_bpe.Vocabulary(tokenizer_json)
