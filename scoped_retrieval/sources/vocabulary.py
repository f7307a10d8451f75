"""Loads the byte-pair encoding (BPE) vocabulary used for token counting and chunking."""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for this family of vocabularies, applied before BPE merges. The atomic
# group and the trailing-whitespace branch only reduce backtracking; they don't change the splits.
SPLIT_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s++$|\s+(?!\S)|\s+"

# Exclude four control characters that Python treats as whitespace but tiktoken's regex does not.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"{_WHITESPACE}(?<!{_WHITESPACE}{{2}}){_WHITESPACE}{{9999,}}"
)


def broadcast_encoding(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a BPE rank file as a ``tiktoken.Encoding``, so executors don't need the file.

    ``path`` defaults to the standard vocabulary file in ``$TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return _load_and_broadcast(spark.sparkContext, path)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokenize the full text, treating special tokens as ordinary text.

    A very long whitespace run in the middle of the text overflows the regex engine's stack. The
    pattern would split before the run's last character anyway, so splitting the text there first
    avoids the overflow and yields the same tokens.
    """
    split_offsets = [
        run.end() - 1
        for run in _LONG_WHITESPACE_RUN.finditer(text)
        if run.end() < len(text)
    ]
    tokens = []
    for start, end in zip([0, *split_offsets], [*split_offsets, len(text)]):
        tokens += encoding.encode_ordinary(text[start:end])
    return tokens


@functools.lru_cache(maxsize=4)
def _load_and_broadcast(context: SparkContext, path: str) -> Broadcast:
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    name = os.path.basename(path)
    return context.broadcast(
        tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )
