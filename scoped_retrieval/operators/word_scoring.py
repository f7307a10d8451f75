"""Scores a block of queries against a batch of passages by their shared words, inside a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoped_retrieval.functions import ragged
from scoped_retrieval.operators.scoring import FLOAT_ERROR

# So many of the most frequent words go into a matrix product. The others are added one by one.
_NUM_FREQUENT_WORDS = 128


class KeywordScorer:
    """The sum, over shared ``words``, of the query's ``weights`` times the passage's strengths.

    A passage's ``words`` and their ``repeats`` are joined by spaces, which keeps them small in a
    shuffle. ``strength`` turns the repeats and the passage's ``damping`` into positive numbers of
    at most ``strongest``. A pair without a shared word scores minus infinity and is never a hit.
    """

    def __init__(self, queries: pa.RecordBatch, strength: Callable, strongest: float):
        self.strength = strength
        self.vocabulary = pc.unique(queries["words"].flatten())
        owners, self.codes = ragged.encode_lists(queries["words"], self.vocabulary)
        self.weights = queries["weights"].flatten().to_numpy()
        self.counts = ragged.list_lengths(queries["words"])
        self.starts = ragged.start_offsets(self.counts)
        highest = strongest * np.bincount(owners, self.weights, len(queries))
        self.slack = (self.counts + 2) * FLOAT_ERROR * highest

    def load(self, rows):
        words, repeats = (
            pc.split_pattern(rows[name], " ") for name in ("words", "repeats")
        )
        codes = ragged.encode(words.flatten(), self.vocabulary)
        asked = np.flatnonzero(codes >= 0)
        owners = np.repeat(np.arange(len(rows)), ragged.list_lengths(words))[asked]
        postings = self._key(owners, codes[asked])
        order = np.argsort(postings)
        self.postings = postings[order]
        repeats = repeats.flatten().cast(pa.int64()).to_numpy()[asked]
        self.strengths = self.strength(repeats, rows["damping"].to_numpy()[owners])[
            order
        ]
        self.row_counts = np.bincount(owners, minlength=len(rows))
        self.row_starts = ragged.start_offsets(self.row_counts)

    def pairs(self, q, r):
        scores = np.zeros(len(q))
        for pair, term in ragged.iter_range_batches(self.starts[q], self.counts[q]):
            shared, at = ragged.lookup_sorted(
                self._key(r[pair], self.codes[term]), self.postings
            )
            np.add.at(
                scores,
                pair[shared],
                self.weights[term[shared]] * self.strengths[at[shared]],
            )
        return np.where(scores > 0, scores, -np.inf)

    def against(self, r, precision):
        columns, at = ragged.expand_ranges(self.row_starts[r], self.row_counts[r])
        codes = self.postings[at] % len(self.vocabulary)
        order = np.argsort(codes)
        columns, strengths = columns[order], self.strengths[at[order]].astype(precision)
        words, counts = np.unique(codes, return_counts=True)
        starts = ragged.start_offsets(counts)

        frequent = np.argsort(-counts)[: min(_NUM_FREQUENT_WORDS, len(r))]
        lines = np.full(len(words), -1)
        lines[frequent] = np.arange(len(frequent))
        held = np.zeros((len(frequent), len(r)), precision)
        line, at = ragged.expand_ranges(starts[frequent], counts[frequent])
        held[line, columns[at]] = strengths[at]

        def matrix(q):
            asker, term = ragged.expand_ranges(self.starts[q], self.counts[q])
            shared, word = ragged.lookup_sorted(self.codes[term], words)
            asker, word = asker[shared], word[shared]
            weights = self.weights[term[shared]].astype(precision)
            dense = lines[word] >= 0
            asked = np.zeros((len(q), len(frequent)), precision)
            asked[asker[dense], lines[word[dense]]] = weights[dense]
            scores = (asked @ held).ravel()
            for own, at in ragged.iter_range_batches(
                starts[word], counts[word] * ~dense
            ):
                np.add.at(
                    scores,
                    asker[own] * len(r) + columns[at],
                    weights[own] * strengths[at],
                )
            np.putmask(scores, scores == 0, -np.inf)
            return scores.reshape(len(q), len(r))

        return matrix

    def _key(self, r, codes):
        return r * len(self.vocabulary) + codes
