"""Split articles into chunks.

Every chunker returns ``id``, ``parent_id`` and ``chunk_no``, then the article's other columns,
then ``chunk``. Only the text is sent to Python workers, so the other columns may be of any type
and filters on them are still pushed down to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions.ragged import iter_text_slices
from scoped_retrieval.functions.text import split_on_whitespace
from scoped_retrieval.plans.sizing import spread
from scoped_retrieval.sources.vocabulary import broadcast_encoding, encode

Splitter = Callable[[str], Sequence[str]]
Chunker = Callable[[DataFrame], DataFrame]

_BLANK_LINE = re.compile(r"\n[ \t]*\n")
_SENTENCE = re.compile(r"[^ \t\r\n.!?][^\r\n.!?]*[.!?]*")


@dataclass(frozen=True)
class SlidingWindows:
    """Overlapping windows over a sequence, stopping as soon as a window includes the last item."""

    size: int = 400
    overlap: int = 20

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError("The overlap must be at least 0 and less than the size.")

    @property
    def stride(self) -> int:
        """The distance between the start offsets of consecutive windows."""
        return self.size - self.overlap

    def starts(self, length: int) -> range:
        """Return the window start offsets for a sequence of ``length`` items."""
        return range(0, max(length - self.overlap, min(length, 1)), self.stride)

    def count(self, length: Column) -> Column:
        """Return the number of windows for ``length`` items, or 0 if the length is null."""
        num_windows = F.greatest(
            F.ceil((length - self.overlap) / self.stride), F.lit(1)
        )
        return F.when(length > 0, num_windows).otherwise(0)


def build_chunk_id(parent_id: Column | str, chunk_no: Column | str) -> Column:
    """Build a chunk id in the format ``<parent id>_<chunk number>``."""
    return F.concat(parent_id, F.lit("_"), chunk_no)


def explode_chunks(
    articles: DataFrame,
    chunks: Column,
    id_column: str = "id",
    text_column: str = "text",
) -> DataFrame:
    """Explode ``chunks`` into one row per element, numbered by position, without a shuffle."""
    other_columns = [
        f"`{name}`" for name in articles.columns if name not in (id_column, text_column)
    ]
    return articles.select(
        F.col(id_column).alias("parent_id"),
        *other_columns,
        F.posexplode(chunks).alias("chunk_no", "chunk"),
    ).select(
        build_chunk_id("parent_id", "chunk_no").alias("id"),
        "parent_id",
        "chunk_no",
        *other_columns,
        "chunk",
    )


def chunk_with_splitter(
    articles: DataFrame,
    splitter: Splitter,
    id_column: str = "id",
    text_column: str = "text",
) -> DataFrame:
    """Chunk articles with any function that splits a string into a list of strings.

    Texts are processed one batch slice at a time. The splitter is called once per distinct
    non-null text in each slice.
    """

    @F.arrow_udf("array<string>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            encoded = texts.dictionary_encode()
            chunks = [list(splitter(text)) for text in encoded.dictionary.to_pylist()]
            yield pa.array(chunks, pa.list_(pa.string())).take(encoded.indices)

    return explode_chunks(spread(articles), split(text_column), id_column, text_column)


def chunk_tokens(
    articles: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    vocabulary: str | None = None,
    id_column: str = "id",
    text_column: str = "text",
) -> DataFrame:
    """Chunk articles into sliding windows of byte-pair encoding (BPE) tokens.

    Each window is decoded independently, so a character split at a window boundary becomes
    U+FFFD. The overlap keeps it intact in the adjacent chunk.
    """
    encoding_bc = broadcast_encoding(articles.sparkSession, vocabulary)

    def split(text: str) -> list[str]:
        tokens = encode(encoding_bc.value, text)
        return [
            encoding_bc.value.decode(
                tokens[start : start + windows.size], errors="replace"
            )
            for start in windows.starts(len(tokens))
        ]

    return chunk_with_splitter(articles, split, id_column, text_column)


def chunk_words(
    articles: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    id_column: str = "id",
    text_column: str = "text",
) -> DataFrame:
    """Chunk articles into windows of space-separated words, adding the word count as ``n_words``.

    This needs no vocabulary and runs entirely in the JVM.
    """
    words = F.col(text_column)
    num_windows = windows.count(F.array_size(words)).cast("int")
    window_indices = F.when(num_windows > 0, F.sequence(F.lit(0), num_windows - 1))
    chunks = F.transform(
        window_indices, lambda i: F.slice(words, i * windows.stride + 1, windows.size)
    )
    tokenized = articles.withColumn(text_column, split_on_whitespace(text_column))
    return explode_chunks(tokenized, chunks, id_column, text_column).withColumns(
        {"chunk": F.array_join("chunk", " "), "n_words": F.array_size("chunk")}
    )


def pack_paragraphs(text: str, limit: int = 2000) -> list[str]:
    """Greedily pack whole paragraphs into chunks of up to ``limit`` characters.

    A paragraph is split only if it exceeds the limit.
    """
    chunks: list[str] = []
    for block in _BLANK_LINE.split(text.replace("\r\n", "\n")):
        paragraph = block.strip(" \t\n")
        for start in range(0, len(paragraph), limit):
            segment = paragraph[start : start + limit]
            if chunks and len(chunks[-1]) + 2 + len(segment) <= limit:
                chunks[-1] += "\n\n" + segment
            else:
                chunks.append(segment)
    return chunks


def split_sentences(text: str) -> list[str]:
    """Split text into sentences at line breaks and after ``.``, ``!`` and ``?``."""
    return _SENTENCE.findall(text)


def sweep_chunk_sizes(
    articles: DataFrame,
    settings: Sequence[SlidingWindows],
    group_by: str,
    vocabulary: str | None = None,
) -> DataFrame:
    """Compute chunk and token counts for each group of articles under each window setting.

    Each text is tokenized once. The counts are derived from its length without building any chunks.
    """
    encoding_bc = broadcast_encoding(articles.sparkSession, vocabulary)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            len(encode(encoding_bc.value, text or "")) for text in texts.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    num_tokens = F.col("tokens")
    num_chunks = F.col("chunks")
    counts_per_setting = [
        F.struct(
            F.lit(windows.size).alias("chunk_size"),
            F.lit(windows.overlap).alias("overlap"),
            windows.count(num_tokens).alias("chunks"),
        )
        for windows in settings
    ]
    overlap_tokens = F.greatest(num_chunks - 1, F.lit(0)) * F.col("overlap")
    return (
        spread(articles)
        .select(group_by, count_tokens("text").alias("tokens"))
        .select(group_by, num_tokens, F.inline(F.array(*counts_per_setting)))
        .groupBy(group_by, "chunk_size", "overlap")
        .agg(
            F.count("*").alias("articles"),
            F.sum(num_tokens).alias("tokens"),
            F.sum(num_chunks).alias("chunks"),
            F.sum(num_tokens + overlap_tokens).alias("embedded_tokens"),
            F.max(num_chunks).alias("max_chunks"),
        )
    )
