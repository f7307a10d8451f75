"""Helpers for running Arrow UDFs in bounded memory and adding columns without name collisions."""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays

SLICE_SIZE = 1 << 20

_ROWS_PER_CONVERSION = 512


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of up to ``max_size`` bytes or list elements; a larger value gets its own."""
    offsets, start = arrays.value_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one slice of its input columns at a time.

    The first column must hold strings or lists and determines the slice boundaries. Peak memory
    therefore depends on ``max_size`` or the largest value, rather than on Spark's batch size.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_col, *other_cols = batch if isinstance(batch, tuple) else (batch,)
            offset = 0
            for part in iter_slices(first_col, max_size):
                yield func(part, *(col.slice(offset, len(part)) for col in other_cols))
                offset += len(part)
            release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def release_memory() -> None:
    """Return freed memory to the operating system.

    Spark reuses worker processes, and each would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CONVERSION):
            yield from zip(
                *map(arrays.objects, batch.slice(start, _ROWS_PER_CONVERSION).columns)
            )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model, using cloudpickle to serialize its code as well.

    Each worker process reuses its copy across tasks, including anything the model has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
