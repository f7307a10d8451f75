"""Runs a deterministic token-counting transducer over many chunks of text in parallel.

Each chunk defines a map from its entry state to its exit state and the number of tokens emitted.
These maps compose associatively, so a parallel prefix scan yields the actual state and cumulative
count at every chunk (Ladner and Fischer, 1980; Mytkowicz et al., 2014).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from scoped_retrieval.llm import arrays

START_STATE = 0

_LOOK_BEHIND = 16
_SYMBOL_BITS = 21
_TOKEN_BITS = 8
_EMPTY_SLOT = -1


class Transducer:
    """A finite-state transducer with a lazily compiled transition table.

    ``rule(state, symbol)`` returns the next state and the number of tokens emitted. States are
    integers starting at ``START_STATE``, and symbols are code points.
    """

    def __init__(self, rule: Callable[[int, int], tuple[int, int]]):
        self._rule = rule
        self.transitions = 0
        self._allot(1 << 12)

    def run(
        self, chunks: np.ndarray, state: int = START_STATE
    ) -> tuple[np.ndarray, int]:
        """Return the cumulative token count after each row of ``chunks``, and the final state."""
        entry_states, exit_states, counts = self._chunk_maps(chunks, state)
        successors = np.empty_like(exit_states)
        successors[:-1] = (
            exit_states[:-1, :, None] == entry_states[1:, None, :]
        ).argmax(axis=2)
        successors[-1] = np.arange(successors.shape[1])

        stride = 1
        while stride < len(chunks):
            indices = successors[:-stride]
            counts[stride:] = counts[:-stride] + np.take_along_axis(
                counts[stride:], indices, axis=1
            )
            successors[stride:] = np.take_along_axis(
                successors[stride:], indices, axis=1
            )
            stride *= 2
        return counts[:, 0], int(exit_states[-1, successors[-1, 0]])

    def _chunk_maps(self, chunks: np.ndarray, state: int) -> list[np.ndarray]:
        """Return entry states, exit states and token counts, with one row per chunk.

        A chunk's map only needs to cover the possible exit states of the previous chunk. It is
        seeded with a state predicted from that chunk's last few symbols, then extended until all
        of those exit states are covered.
        """
        predicted, _ = self._feed(
            np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOK_BEHIND:]
        )
        pending = np.concatenate([[state], predicted])
        columns = []
        while (rows := np.flatnonzero(pending != _EMPTY_SLOT)).size:
            exit_states = np.full(len(chunks), _EMPTY_SLOT)
            counts = np.zeros(len(chunks), np.int64)
            exit_states[rows], counts[rows] = self._feed(pending[rows], chunks[rows])
            columns.append((pending, exit_states, counts))
            pending = np.concatenate([[_EMPTY_SLOT], exit_states[:-1]])
            for covered, _, _ in columns:
                pending[pending == covered] = _EMPTY_SLOT
        return [np.column_stack(part) for part in zip(*columns)]

    def _feed(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            arcs = self._look_up(states.astype(np.int64) << _SYMBOL_BITS | symbols)
            states = arcs >> _TOKEN_BITS
            counts += arcs & ((1 << _TOKEN_BITS) - 1)
        return states, counts

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        missing = self._keys.take(slots) == _EMPTY_SLOT
        if missing.any():
            self._compile(np.unique(keys[missing]))
            slots = self._slots(keys)
        return self._arcs.take(slots)

    def _compile(self, keys: np.ndarray) -> None:
        transitions = np.array(
            [self._rule(*divmod(key, 1 << _SYMBOL_BITS)) for key in keys.tolist()]
        )
        if transitions[:, 1].max() >> _TOKEN_BITS:
            raise OverflowError(
                "One transition emits more tokens than its table entry can hold."
            )
        arcs = transitions[:, 0] << _TOKEN_BITS | transitions[:, 1]
        self.transitions += len(keys)
        if 2 * self.transitions > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys, arcs = np.append(self._keys[occupied], keys), np.append(
                self._arcs[occupied], arcs
            )
            self._allot(2 << self.transitions.bit_length())
        while len(keys):
            slots, first_idx = np.unique(self._slots(keys), return_index=True)
            self._keys[slots], self._arcs[slots] = keys[first_idx], arcs[first_idx]
            keys, arcs = np.delete(keys, first_idx), np.delete(arcs, first_idx)

    def _allot(self, num_slots: int) -> None:
        self._keys, self._arcs = np.full(num_slots, _EMPTY_SLOT), np.zeros(
            num_slots, np.uint32
        )
        self._shift = np.uint64(65 - num_slots.bit_length())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = (keys.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> self._shift).view(
            np.int64
        )
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            stored_keys = self._keys.take(slots[unresolved])
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[unresolved] = (slots[unresolved] + 1) & (len(self._keys) - 1)
        return slots
