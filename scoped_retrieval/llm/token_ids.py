"""Encodes text to token ids with the ``tokenizers`` library, caching the ids of frequent words."""

from __future__ import annotations

import itertools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoped_retrieval.llm import arrays, word_bpe
from scoped_retrieval.llm.word_memo import WordCache, concat_lists

# Combining marks can compose with a lowercase letter even when they don't with its uppercase form.
_COMBINING_MARK = r"[\x{300}-\x{36f}]"
# Runs of lowercase Latin letters, which the tokenizer neither normalizes nor splits before BPE.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class TextEncoder:
    """Encodes full texts without adding special tokens, truncating or padding.

    Tokenizers supported by :mod:`word_bpe` encode each word independently, so their results are
    cached per word. All other tokenizers are called on the full text.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        self._by_word = word_bpe.is_word_bpe(spec) and not re.search(
            r"\s", "".join(special_tokens)
        )
        self._fragile = "|".join(
            [_COMBINING_MARK, *(f"(?i:\\Q{name}\\E)" for name in special_tokens)]
        )
        self._json = tokenizer_json
        self._tokenizer = None
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._ask_library(texts)
        words, offsets = arrays.words(texts)
        dict_encoded = words.dictionary_encode()
        parts = self._parts(dict_encoded.dictionary)
        ids = concat_lists(
            self._memo.ids(parts.flatten(), self._ask_library),
            arrays.value_offsets(parts),
        )
        return concat_lists(ids.take(dict_encoded.indices), offsets)

    def _parts(self, words: pa.Array) -> pa.ListArray:
        """Lowercase ASCII and split off punctuation like the tokenizer, to improve cache hits."""
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), "([a-z])([!-/:-@])", r"\1 \2"
        )
        skip_normalization = pc.match_substring_regex(words, self._fragile)
        return pc.split_pattern(pc.if_else(skip_normalization, words, normalized), " ")

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        tokenize_word = self._tokenizer.model.tokenize

        def encode_text(text: str) -> list[int]:
            if self._by_word and _PLAIN_WORD.fullmatch(text):
                symbols = (
                    text.encode().decode("latin-1").translate(word_bpe.BYTE_SYMBOLS)
                )
                return [token.id for token in tokenize_word(symbols)]
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        ids = list(map(encode_text, arrays.objects(texts)))
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), np.int32)
        return arrays.list_array(
            flat_ids, arrays.offsets_from_lengths(list(map(len, ids)))
        )
