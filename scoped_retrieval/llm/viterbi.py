"""Vectorized Viterbi segmentation of words into vocabulary pieces.

Words of equal length are batched into a matrix and processed one character per step. Substring
hashes are looked up in the sorted piece hashes to build a lattice. The best score at each position
is a maximum over that lattice, and the argmax is stored as a backpointer.

A unigram model scores a path by summing its piece scores. BPE scores are only merge ranks, so
maximizing their sum does not reproduce BPE. Instead, adjacent pieces that BPE would never produce
score negative infinity, leaving the correct encoding as the only valid path. Validity depends only
on adjacent pieces, so long words can be decoded in overlapping windows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from scoped_retrieval.llm import arrays
from scoped_retrieval.llm.merges import MergeRules

_NO_PIECE = -1
_PAIR_BITS = 21
_MATRIX_CHARACTERS = 1 << 17
# Long-word threshold, window size and window overlap, as multiples of the maximum piece length.
_LONG_WORD, _WINDOW, _OVERLAP = 32, 8, 2


class Segmenter:
    """Viterbi decoder over ``pieces`` (text to id), with ``scores`` indexed by piece id.

    If ``merging`` is true, BPE is used: pieces are merged pairwise, highest score first.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, merging: bool):
        self._longest = max(map(len, pieces))
        self._scores = np.append(scores.astype(float), -np.inf)
        self._merges, self._pair_cache = None, None
        if merging:
            self._merges = _build_merges(pieces, scores)
            self._scores[:-1][~self._merges.reachable] = -np.inf
        # Index prefixes too, so the search can stop at a substring that no piece starts with.
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        entries = sorted(
            (_hash(text), pieces.get(text, _NO_PIECE)) for text in prefixes
        )
        self._keys = np.array([key for key, _ in entries], np.uint64)
        self._ids = np.array([piece_id for _, piece_id in entries], np.int32)

    def segment(self, words: np.ndarray) -> pa.ListArray:
        """Return the piece ids of each word.

        Words must be non-empty, and every character must itself be a piece.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = arrays.offsets_from_lengths(lengths)
        characters = arrays.code_points("".join(words))
        piece_by_end = np.empty(len(characters), np.int32)
        pending = np.ones(len(words), bool)
        if self._merges is not None:
            for word_idx in np.flatnonzero(lengths > _LONG_WORD * self._longest):
                span = slice(offsets[word_idx], offsets[word_idx + 1])
                pending[word_idx] = not self._splice_windows(
                    characters[span], piece_by_end[span]
                )
        for length in np.unique(lengths[pending]).tolist():
            starts = offsets[:-1][pending & (lengths == length)]
            batch_size = max(1, _MATRIX_CHARACTERS // length)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                piece_by_end[positions] = self._best_paths(
                    self._lattice(characters[positions])
                )
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        return arrays.list_array(piece_by_end[ends], np.searchsorted(ends, offsets))

    def _splice_windows(self, word: np.ndarray, path: np.ndarray) -> bool:
        """Fill a long word's ``path`` in place by decoding and splicing batches of windows.

        Two encodings with the same piece at the same position can be spliced there, and all
        adjacent pairs remain valid. A window that shares no piece with the current path is
        misaligned (e.g. in a run of one repeated letter), so the next batch restarts from a piece
        boundary of that path. Returns False if no window in a batch can be spliced.
        """
        window_size = _WINDOW * self._longest
        overlap = _OVERLAP * self._longest
        start = decoded_end = 0
        batch_size = max_batch_size = max(1, _MATRIX_CHARACTERS // window_size)
        while decoded_end < len(word):
            length = min(window_size, len(word) - start)
            num_spliced = 0
            starts = range(start, len(word) - length + 1, window_size - overlap)[
                :batch_size
            ]
            windows = self._best_paths(
                self._lattice(word[np.arange(length)[:, None] + starts])
            )
            for window_start, window in zip(starts, windows.T):
                decoded = path[window_start:decoded_end]
                matches = np.flatnonzero(
                    (decoded == window[: len(decoded)]) & (decoded != _NO_PIECE)
                )
                if decoded_end and not matches.size:
                    break
                splice_idx = matches[0] if decoded_end else 0
                decoded_end = window_start + length
                num_spliced = num_spliced + 1
                path[window_start + splice_idx : decoded_end] = window[splice_idx:]
            if not num_spliced:
                return False
            start = decoded_end - overlap
            batch_size = min(max_batch_size, 4 * num_spliced)
            while path[start - 1] == _NO_PIECE:
                start -= 1
        return True

    def _lattice(self, matrix: np.ndarray) -> np.ndarray:
        """Return piece ids (or ``_NO_PIECE``) indexed by [end position, piece length - 1, word]."""
        length, num_words = matrix.shape
        lattice = np.full(
            (min(length, self._longest), matrix.size), _NO_PIECE, np.int32
        )
        ends = np.arange(matrix.size)
        hashes = np.ones(matrix.size, np.uint64)
        for pieces in lattice:
            hashes = hashes * arrays.GOLDEN_RATIO_64 + matrix.take(ends)
            indices = np.searchsorted(self._keys[:-1], hashes)
            found = self._keys[indices] == hashes
            pieces[ends[found]] = self._ids[indices[found]]
            found &= ends < matrix.size - num_words
            ends = ends[found] + num_words
            hashes = hashes[found]
        return lattice.reshape(-1, length, num_words).swapaxes(0, 1)

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the best paths as piece ids (or ``_NO_PIECE``) indexed by [end position, word]."""
        length, _, num_words = lattice.shape
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), _NO_PIECE, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, :end]
            starts = slice(
                end - 1, end - 1 - len(pieces) if end > len(pieces) else None, -1
            )
            scores = best_scores[starts] + self._scores[pieces]
            if self._merges is not None:
                edges = np.nonzero(
                    (pieces != _NO_PIECE) & (last_piece[starts] != _NO_PIECE)
                )
                is_valid_pair = self._stay_apart(
                    last_piece[starts][edges], pieces[edges]
                )
                scores[edges] += np.where(is_valid_pair, 0, -np.inf)
            # Break ties in favor of the longest piece.
            best_idx = len(pieces) - 1 - scores[::-1].argmax(axis=0)
            best_scores[end], last_piece[end] = (
                scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointers[end] = end - 1 - best_idx

        path = np.full((length, num_words), _NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(word_idx):
            path[ends - 1, word_idx] = last_piece[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return path

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair can be adjacent under BPE, using a direct-mapped cache."""
        if self._pair_cache is None:
            self._pair_cache = np.full(1 << _PAIR_BITS, -1)
        pairs = left.astype(np.int64) << 31 | right
        slots = (
            pairs.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - _PAIR_BITS)
        ).view(np.int64)
        entries = self._pair_cache[slots]
        if (misses := np.flatnonzero(entries >> 1 != pairs)).size:
            entries[misses] = pairs[misses] << 1 | self._merges.stay_apart(
                left[misses], right[misses]
            )
            self._pair_cache[slots[misses]] = entries[misses]
        return entries & 1 == 1


def _hash(text: str) -> int:
    value = 1
    for character in text:
        value = (value * int(arrays.GOLDEN_RATIO_64) + ord(character)) % 2**64
    return value


def _build_merges(pieces: Mapping[str, int], scores: np.ndarray) -> MergeRules:
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    symbol_ids = [[piece_id] for piece_id in range(len(scores))]
    rules = {}
    for text, piece_id in pieces.items():
        symbol_ids[piece_id] = [pieces[character] for character in text]
        for split in range(1, len(text)):
            if text[:split] in pieces and text[split:] in pieces:
                rules[pieces[text[:split]], pieces[text[split:]]] = (
                    ranks[piece_id],
                    piece_id,
                )
    return MergeRules(symbol_ids, rules)
