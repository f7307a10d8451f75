"""Packs tokenized documents into training sequences by bounded-space online best fit.

Each task keeps a fixed number of windows open. A document goes into the window that it fills best;
if it fits none, the fullest window is emitted to make room for a new one (Csirik and Johnson,
2001). The windows that are still open at the end are gathered from many tasks and packed again.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from scoped_retrieval.llm import arrays, batches, word_bpe
from scoped_retrieval.llm.sessions import frugal
from scoped_retrieval.llm.token_ids import TextEncoder
from scoped_retrieval.plans import sizing

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 9 << 18
_TOKENS_PER_BATCH = 1 << 18
_TOKENS_PER_MERGE = 1 << 22


class DocumentPiece(NamedTuple):
    """The raw ids of a document from its token number ``start`` on."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize


class OpenWindows:
    """At most ``limit`` partly filled windows of ``capacity`` tokens, ordered by their room."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._rooms: list[int] = []
        self.windows: list[list[DocumentPiece]] = []

    def fill(self, pieces: Iterable[DocumentPiece]) -> Iterator[list[DocumentPiece]]:
        """Place the pieces in their order, and yield the windows that are closed meanwhile."""
        for piece in pieces:
            room, window = self._capacity, []
            best = bisect.bisect_left(self._rooms, piece.length)
            if best < len(self._rooms):
                room = self._rooms.pop(best)
                window = self.windows.pop(best)
            room -= piece.length
            window.append(piece)
            if room == 0:
                yield window
                continue
            if len(self._rooms) == self._limit:
                del self._rooms[0]
                yield self.windows.pop(0)
            place = bisect.bisect_right(self._rooms, room)
            self._rooms.insert(place, room)
            self.windows.insert(place, window)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    tokenizer: str | None = None,
    open_windows: int = 256,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """One row per sequence of at most ``capacity`` tokens.

    A row has a unique ``sequence_id``, its ``n_tokens``, its ``ids`` as little-endian unsigned
    32-bit numbers without padding, and its ``pieces``. A piece gives its ``doc_id``, that
    document's ``doc_tokens``, its ``start`` there, its ``length`` and its ``offset`` here.

    A document is its text's ids under the ``tokenizer`` file, followed by ``end_id``. It is cut
    only if it is longer than a sequence, into full sequences and a rest. A null or empty text is
    just the end id. Every row is packed, also a repeated one or one with a null id, and other
    columns are ignored. An empty table gives no sequence. Which documents share a sequence depends
    on how the table is partitioned, so the result is stored before it is returned.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "A sequence holds at least one token, and at least one window is open."
        )
    encoder = batches.share(
        docs.sparkSession, TextEncoder(word_bpe.read_tokenizer(tokenizer))
    )
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), batches.sanitize_text(text).alias("text")
    )
    schema = _sequence_schema(to_arrow_type(texts.schema["doc_id"].dataType))
    end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    tasks_per_merge = max(2, _TOKENS_PER_MERGE // (capacity * open_windows))

    def cut(rows: Iterable[pa.RecordBatch]) -> Iterator[DocumentPiece]:
        for batch in rows:
            names = iter(batch["doc_id"].to_pylist())
            for ids in map(
                encoder.value.encode, batches.iter_slices(batch["text"], _SLICE_BYTES)
            ):
                flat = ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE)
                for (first, stop), name in zip(
                    itertools.pairwise(arrays.value_offsets(ids)), names
                ):
                    yield from _split_document(
                        name, flat[first:stop].tobytes() + end, capacity
                    )
            batches.release_memory()

    def pack_partition(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer = OpenWindows(capacity, open_windows)
        numbers = itertools.count(task << 32)
        yield from _build_sequence_batches(
            packer.fill(cut(rows)), numbers, None, capacity, schema
        )
        yield from _build_sequence_batches(
            packer.windows, numbers, task // tasks_per_merge, capacity, schema
        )

    def merge(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by("sequence_id")
        longest_first = sorted(
            _unpack_pieces(leftovers), key=lambda piece: -piece.length
        )
        packer = OpenWindows(capacity, len(leftovers))
        windows = [*packer.fill(longest_first), *packer.windows]
        if len(windows) >= len(leftovers):
            return leftovers
        numbers = iter(leftovers["sequence_id"].to_pylist())
        return pa.Table.from_batches(
            _build_sequence_batches(windows, numbers, None, capacity, schema), schema
        )

    columns = from_arrow_schema(schema)
    with frugal(docs.sparkSession):
        packed, totals = sizing.materialize_with_aggregates(
            sizing.spread(texts).mapInArrow(pack_partition, columns),
            last=F.max("merge_group"),
        )
    is_closed = F.col("merge_group").isNull()
    merges = (totals["last"] or 0) + 1
    left_open = packed.where(~is_closed).repartitionById(merges, "merge_group")
    merged = left_open.groupBy("merge_group").applyInArrow(merge, columns)
    return packed.where(is_closed).unionByName(merged).drop("merge_group")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of :func:`pack_documents`, with its ``sequence_id`` and its own ``ids``."""

    def with_ids(piece):
        first = piece["offset"] * TOKEN_ID_DTYPE.itemsize + 1
        size = piece["length"] * TOKEN_ID_DTYPE.itemsize
        return piece.withField(
            "ids", F.col("ids").substr(first.cast("int"), size.cast("int"))
        )

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def _split_document(
    doc_id: object, ids: bytes, capacity: int
) -> Iterator[DocumentPiece]:
    width = TOKEN_ID_DTYPE.itemsize
    for start in range(0, len(ids) // width, capacity):
        own = ids[start * width : (start + capacity) * width]
        yield DocumentPiece(doc_id, len(ids) // width, start, own)


def _sequence_schema(id_type: pa.DataType) -> pa.Schema:
    counts = [
        (name, pa.int64()) for name in ("doc_tokens", "start", "length", "offset")
    ]
    return pa.schema(
        {
            "sequence_id": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
            "pieces": pa.list_(pa.struct([("doc_id", id_type), *counts])),
            "merge_group": pa.int32(),
        }
    )


def _build_sequence_batches(
    windows: Iterable[list[DocumentPiece]],
    numbers: Iterator[int],
    merge_group: int | None,
    capacity: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def row(window: list[DocumentPiece]) -> tuple:
        offsets = list(
            itertools.accumulate((piece.length for piece in window), initial=0)
        )
        pieces = [
            (*piece[:3], piece.length, offset) for piece, offset in zip(window, offsets)
        ]
        ids = b"".join(piece.ids for piece in window)
        return next(numbers), offsets[-1], ids, pieces, merge_group

    for some in itertools.batched(windows, max(1, _TOKENS_PER_BATCH // capacity)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(map(row, some), pa.struct(schema))
        )


def _unpack_pieces(sequences: pa.Table) -> Iterator[DocumentPiece]:
    for ids, pieces in zip(sequences["ids"], sequences["pieces"].to_pylist()):
        ids = np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE)
        for piece in pieces:
            own = ids[piece["offset"] :][: piece["length"]].tobytes()
            yield DocumentPiece(
                piece["doc_id"], piece["doc_tokens"], piece["start"], own
            )
