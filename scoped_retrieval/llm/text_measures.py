"""Text metrics used by the quality rules, each vectorized over a slice of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoped_retrieval.llm import arrays

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"


def n_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    is_space = _is_whitespace(arrays.flat_bytes(texts))
    offsets = arrays.value_offsets(texts)
    follows_space = np.concatenate([[True], is_space])
    follows_space[offsets] = True
    return _count(follows_space[:-1] & ~is_space, offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the non-whitespace code points in each text."""
    whitespace_counts = _count(
        _is_whitespace(arrays.flat_bytes(texts)), arrays.value_offsets(texts)
    )
    return pc.utf8_length(texts).to_numpy() - whitespace_counts


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count the characters that are in ``SYMBOLS``."""
    data = arrays.flat_bytes(texts)
    return _count(
        np.logical_or.reduce([data == code for code in SYMBOLS]),
        arrays.value_offsets(texts),
    )


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines. Only a line feed ends a line."""
    return np.bincount(_split_nonempty_lines(texts)[1], minlength=len(texts))


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines, row_indices = _split_nonempty_lines(texts)
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(row_indices << 32 | codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by any word trigram that occurs more than once in the same text."""
    words, offsets = arrays.words(texts)
    row_indices = arrays.row_indices_from_offsets(offsets)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.uint64)
    base = np.uint64(len(encoded.dictionary) | 1)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigrams = (codes[starts] * base + codes[starts + 1]) * base + codes[starts + 2]

    order = np.argsort(trigrams, kind="stable")
    starts, trigrams = starts[order], trigrams[order]
    is_duplicate = (trigrams[1:] == trigrams[:-1]) & (
        row_indices[starts[1:]] == row_indices[starts[:-1]]
    )
    duplicate_starts = np.concatenate(
        [starts[1:][is_duplicate], starts[:-1][is_duplicate]]
    )
    covered = np.zeros(len(words), bool)
    covered[duplicate_starts[:, None] + np.arange(3)] = True
    return _count(covered, offsets)


def n_letter_words(texts: pa.Array) -> np.ndarray:
    """Count the words that contain a Unicode letter."""
    return _count_matching_words(
        texts, lambda words: pc.match_substring_regex(words, r"\pL")
    )


def n_capital_words(texts: pa.Array) -> np.ndarray:
    """Count the words with at least one uppercase letter and no lowercase letters."""
    return _count_matching_words(texts, pc.utf8_is_upper)


def _count_matching_words(
    texts: pa.Array, predicate: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    words, offsets = arrays.words(texts)
    encoded = words.dictionary_encode()
    return _count(
        np.asarray(predicate(encoded.dictionary))[encoded.indices.to_numpy()], offsets
    )


def _split_nonempty_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    nonempty = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return (
        lines.filter(nonempty),
        arrays.row_indices_from_offsets(arrays.value_offsets(line_lists))[nonempty],
    )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
