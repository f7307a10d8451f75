"""Models BPE tokenizers with an end-of-word suffix as a token-counting finite-state machine.

These tokenizers apply NFC normalization and lowercasing, split the text into words, drop
whitespace, and run byte-level BPE on each word. A state holds the character class of the current
word and all candidates for its incomplete token. A transition emits the number of tokens that
have been completed in every candidate.
"""

from __future__ import annotations

import bisect
import json
import os

import numpy as np
from tokenizers import Tokenizer

from scoped_retrieval.llm.merges import MergeRules

DEFAULT_FILE = "word_bpe_49k.json"

# The pipeline steps that define this tokenizer family, as they appear in the tokenizer JSON.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_WORD_END = "\0"

_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_OTHER = "other"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def is_word_bpe(spec: dict) -> bool:
    """Return whether a parsed tokenizer file is supported by this module."""
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("normalized", "single_word")
    return (
        (spec.get("normalizer") or {}).get("normalizers") == NORMALIZERS
        and (spec.get("pre_tokenizer") or {}).get("pretokenizers") == PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )


class Vocabulary:
    """A tokenizer's vocabulary, sorted so that tokens sharing a prefix form a contiguous range."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not is_word_bpe(spec):
            raise ValueError(
                "Only lower-casing byte-pair tokenizers with word ends are supported."
            )
        model = spec["model"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.specials = [token["content"] for token in spec["added_tokens"]]
        self.splitter_json = json.dumps(
            spec | {"model": {**model, "vocab": {}, "merges": []}}
        )

        def normalize_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + _WORD_END
                if token.endswith(suffix)
                else token
            )

        self.tokens = sorted(
            normalize_suffix(token)
            for token in model["vocab"]
            if token not in self.specials
        )
        token_to_id = {token: i for i, token in enumerate(self.tokens)}
        rules, merge_ranks = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(
                normalize_suffix, merge.split(" ") if isinstance(merge, str) else merge
            )
            rules[token_to_id[left], token_to_id[right]] = (
                rank,
                token_to_id[left + right],
            )
            merge_ranks[token_to_id[left + right]] = rank
        if any(
            merge_ranks.get(part, -1) > rank
            for pair, (rank, _) in rules.items()
            for part in pair
        ):
            raise ValueError(
                "A merge is listed before the merge that makes one of its parts."
            )

        def to_symbol_ids(token: str) -> list[int]:
            last_idx = len(token.removesuffix(_WORD_END)) - 1
            return [
                token_to_id[symbol] for symbol in (*token[:last_idx], token[last_idx:])
            ]

        self.merges = MergeRules([to_symbol_ids(token) for token in self.tokens], rules)


class TokenizerStateMachine:
    """Lazily assigns ids to tokenizer states and computes their transitions.

    As in NFA simulation, a *thread* is one candidate for the incomplete token. It stores the number
    of symbols consumed and the tokens that can still match, as a bitset at an offset into the
    vocabulary. A state pairs each active thread with its count of completed but unemitted tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._merges = vocabulary.merges
        self._splitter = Tokenizer.from_str(vocabulary.splitter_json)
        self._characters = {}
        self._advanced = {}
        self._threads_after = {}
        self._threads = _IdRegistry()
        self._states = _IdRegistry()
        self._new_word = (self._open_thread(self._merges.reachable), 0)
        self._states.number((_SPACE, "", *self._new_word))

    def transition(self, state: int, code_point: int) -> tuple[int, int]:
        """Consume one character of NFC text and return the next state and emitted token count."""
        current, emitted = self._states.values[state], 0
        for character in self._lower_case(chr(code_point)):
            current, count = self._read(current, character)
            emitted += count
        return self._states.number(current), emitted

    def _read(self, state: tuple, character: str) -> tuple[tuple, int]:
        word_kind = state[0]
        buffer = state[1]
        threads = state[2:]
        kind, emitted = self._kind(character), 0
        if buffer:
            return self._read_contraction(buffer + character)
        if word_kind not in (_SPACE, kind):
            word_kind, threads, emitted = (
                _SPACE,
                self._new_word,
                self._end_word(threads),
            )
        if kind == _SPACE or (word_kind == _SPACE and character == "'"):
            return (_SPACE, "" if kind == _SPACE else character, *threads), emitted
        threads, committed = self._extend(threads, character)
        if kind == _DIGIT:
            return (_SPACE, "", *self._new_word), emitted + committed + self._end_word(
                threads
            )
        return (kind, "", *threads), emitted + committed

    def _read_contraction(self, buffer: str) -> tuple[tuple, int]:
        """Resolve a word starting with an apostrophe, or keep buffering while it is ambiguous."""
        if buffer in CONTRACTIONS:
            threads, emitted = self._extend(self._new_word, buffer)
            return (_SPACE, "", *self._new_word), emitted + self._end_word(threads)
        if any(contraction.startswith(buffer) for contraction in CONTRACTIONS):
            return (_SPACE, buffer, *self._new_word), 0
        threads, emitted = self._extend(self._new_word, buffer[0])
        state = (_OTHER, "", *threads)
        for character in buffer[1:]:
            state, count = self._read(state, character)
            emitted += count
        return state, emitted

    def _extend(self, threads: tuple, text: str) -> tuple[tuple, int]:
        for byte in text.encode():
            continued, spawned = [], ()
            for thread, count in zip(threads[::2], threads[1::2]):
                next_thread, completed_token = self._advance(thread, BYTE_SYMBOLS[byte])
                if next_thread is not None:
                    continued += next_thread, count
                if completed_token is not None:
                    spawned = self._thread_after(completed_token), count + 1
            threads = [*continued, *spawned]
        committed = min(threads[1::2])
        threads[1::2] = [count - committed for count in threads[1::2]]
        return tuple(threads), committed

    def _end_word(self, threads: tuple) -> int:
        for thread, count in zip(threads[::2], threads[1::2]):
            if self._advance(thread, _WORD_END)[1] is not None:
                return count + 1
        raise ValueError("The vocabulary lacks a token for a single byte.")

    def _advance(self, thread: int, symbol: str) -> tuple[int | None, int | None]:
        """Consume one symbol and return the next thread and completed token; either may be None."""
        key = thread << 9 | ord(symbol)
        if key not in self._advanced:
            prefix_len, offset, candidates = self._threads.values[thread]
            prefix = self._tokens[offset][:prefix_len] + symbol
            stop = offset + candidates.bit_length()
            low = bisect.bisect_left(self._tokens, prefix, offset, stop)
            high = bisect.bisect_left(self._tokens, prefix + "\uffff", low, stop)
            candidates = candidates >> (low - offset) & ((1 << (high - low)) - 1)
            completed_token = (
                low if candidates & 1 and self._tokens[low] == prefix else None
            )
            candidates -= completed_token is not None
            next_thread = (
                self._thread(prefix_len + 1, low, candidates) if candidates else None
            )
            self._advanced[key] = next_thread, completed_token
        return self._advanced[key]

    def _thread_after(self, token: int) -> int:
        if token not in self._threads_after:
            self._threads_after[token] = self._open_thread(
                self._merges.followers(token)
            )
        return self._threads_after[token]

    def _open_thread(self, allowed: np.ndarray) -> int:
        return self._thread(
            0, 0, int.from_bytes(np.packbits(allowed, bitorder="little"), "little")
        )

    def _thread(self, prefix_len: int, offset: int, candidates: int) -> int:
        trailing_zeros = (candidates & -candidates).bit_length() - 1
        return self._threads.number(
            (prefix_len, offset + trailing_zeros, candidates >> trailing_zeros)
        )

    def _lower_case(self, character: str) -> str:
        return self._splitter.normalizer.normalize_str(character)

    def _kind(self, character: str) -> str:
        """Classify a character with the pre-tokenizer, whose Unicode tables may differ from Python's."""
        if character not in self._characters:
            split = self._splitter.pre_tokenizer.pre_tokenize_str
            if not split(character):
                kind = _SPACE
            elif len(split("a" + character)) == 1:
                kind = _LETTER
            else:
                kind = _OTHER if len(split("!" + character)) == 1 else _DIGIT
            self._characters[character] = kind
        return self._characters[character]


class _IdRegistry:
    def __init__(self):
        self.values, self._numbers = [], {}

    def number(self, value: tuple) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id
