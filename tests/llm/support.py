"""Helpers and small corpora for the corpus preparation tests. All texts are synthetic."""

import functools
import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Deliberate edge cases: null, blank, whitespace-free, very long, unusual Unicode and duplicates.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "it's I'LL 're ''s 'r 'lx 'v' x'd1'm don’t",
    "İstanbul ΟΔΟΣ J\u030c e\u0301 ﬁ ½² \x00\x1c\x85\u00a0\u2028 ▁",
    "<|endoftext|>a<|ENDOFTEXT|> <|startoftext|><|endoftext| <s> </s> <unk> <0x41>",
    "😀👩‍👩‍👧 漢字かな混じり文 한국어 مرحبا",
    "a" * 3001,
    "!?" * 700 + " " * 300 + "ab" * 400,
    " ".join(f"Word{n * n % 9973}," for n in range(30_000)),
    "the same line\nthe same line\n\n \nthe same line",
    "the same line\nthe same line\n\n \nthe same line",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds share no word 5-grams."""
    choice = random.Random(seed).choice
    syllables = "ba ko mi ta ren sol vi du ne par".split()
    tokens = [
        "".join(choice(syllables) for _ in range(choice([1, 2, 3])))
        for _ in range(words)
    ]
    return " ".join(word + "." * (n % 11 == 10) for n, word in enumerate(tokens))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
