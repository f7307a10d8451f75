"""Compatibility checks for adjacent tokens in byte-pair encoding (BPE).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (van Antwerpen and Neubeck, 2024). This reduces encoding to a left-to-right search.
Two tokens are compatible unless, while each is being built from its symbols, a merge across their
boundary takes priority. The check therefore needs only the merge history of each token's left edge
(head) and right edge (tail).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from scoped_retrieval.llm import arrays

NO_MERGE_RANK = 2**31 - 1

_Edge = list[list[int]]


class MergeRules:
    """The BPE merge rules of a vocabulary and the edge merge histories of its tokens.

    ``token_symbols[token]`` lists the single-symbol tokens of the token's text. ``rules`` maps a
    token pair to its merge rank and merged token; lower ranks are applied first. ``reachable`` is
    a mask of the tokens that are the encoding of their own text; BPE never produces any others.
    """

    def __init__(
        self,
        token_symbols: Sequence[Sequence[int]],
        rules: Mapping[tuple[int, int], tuple[int, int]],
    ):
        self.size = len(token_symbols)
        histories = [_apply_merges(symbols, rules) for symbols in token_symbols]
        self.reachable = np.array(
            [parts == [t] for t, (parts, _, _) in enumerate(histories)]
        )
        self._heads = _EdgeTable([head for _, head, _ in histories])
        self._tails = _EdgeTable([tail for _, _, tail in histories])
        pair_ranks = sorted(
            (a * self.size + b, rank) for (a, b), (rank, _) in rules.items()
        )
        self._pairs, self._ranks = np.array(
            [*pair_ranks, (self.size**2, NO_MERGE_RANK)]
        ).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of reachable tokens is the encoding of its concatenated text."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        tail = self._tails.starts[left]
        head = self._heads.starts[right]
        while len(pending):
            boundary_pair = (
                self._tails.parts[tail] * self.size + self._heads.parts[head]
            )
            idx = np.searchsorted(self._pairs, boundary_pair)
            rank = np.where(
                self._pairs[idx] == boundary_pair, self._ranks[idx], NO_MERGE_RANK
            )
            tail_end_rank = self._tails.ends[tail]
            head_end_rank = self._heads.ends[head]
            # On equal ranks, the leftmost merge is applied first.
            merges_across = (rank < tail_end_rank) & (rank <= head_end_rank)
            compatible[pending[merges_across]] = False
            unresolved = ~merges_across & (
                np.minimum(tail_end_rank, head_end_rank) < NO_MERGE_RANK
            )
            advance_tail = tail_end_rank <= head_end_rank
            tail = tail + advance_tail
            head = head + ~advance_tail
            pending = pending[unresolved]
            tail = tail[unresolved]
            head = head[unresolved]
        return compatible

    def followers(self, left: int) -> np.ndarray:
        """Return a boolean mask of the tokens that can follow ``left``.

        Every rule must rank after the rules that produce its two parts, as in a trained merge list.
        """
        min_boundary_rank = np.full(self.size, NO_MERGE_RANK + 1)
        tail_slice = slice(self._tails.starts[left], self._tails.starts[left + 1])
        for part, end_rank in zip(
            self._tails.parts[tail_slice], self._tails.ends[tail_slice]
        ):
            low, high = np.searchsorted(
                self._pairs, [part * self.size, (part + 1) * self.size]
            )
            applicable = low + np.flatnonzero(self._ranks[low:high] < end_rank)
            np.minimum.at(
                min_boundary_rank,
                self._pairs[applicable] % self.size,
                self._ranks[applicable],
            )
        allowed = self.reachable.copy()
        allowed[
            self._heads.tokens[min_boundary_rank[self._heads.parts] <= self._heads.ends]
        ] = False
        return allowed


class _EdgeTable:
    """The successive subtokens at one edge of every token, with the rank at which each is merged."""

    def __init__(self, edges: list[_Edge]):
        self.starts = arrays.offsets_from_lengths([len(edge) for edge in edges])
        self.tokens = arrays.row_indices_from_offsets(self.starts)
        self.parts, self.ends = np.array(
            [step for edge in edges for step in edge]
        ).T.copy()


def _apply_merges(
    symbols: Sequence[int], rules: Mapping
) -> tuple[list[int], _Edge, _Edge]:
    """Encode a token's text, recording the highest rank applied in each edge subtoken's lifetime."""
    parts = list(symbols)
    head, tail = [[parts[0], -1]], [[parts[-1], -1]]
    while candidates := [
        (rules[p][0], i) for i, p in enumerate(pairwise(parts)) if p in rules
    ]:
        rank, i = min(candidates)
        merged = rules[parts[i], parts[i + 1]][1]
        for edge, is_edge_merge in ((head, i == 0), (tail, i + 2 == len(parts))):
            edge[-1][1] = max(edge[-1][1], rank)
            if is_edge_merge:
                edge.append([merged, -1])
        parts[i : i + 2] = [merged]
    head[-1][1] = tail[-1][1] = NO_MERGE_RANK
    return parts, head, tail
