"""Common interface for applying a text embedding model to a column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoped_retrieval.functions.ragged import iter_text_slices
from scoped_retrieval.functions.vectors import from_matrix, pack_matrix

Model = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class Embedder:
    """A text embedding model.

    Attributes:
        name: Identifies the vector space. An index can only be queried with an embedder that has
            the same name as the one that built it.
        dimension: Embedding dimension.
        load: Called once per task. Returns a function that maps texts to a matrix with one row
            per text.
        batch_size: Maximum number of texts per model call.
    """

    name: str
    dimension: int
    load: Callable[[], Model]
    batch_size: int = 64

    def __post_init__(self):
        if not self.name or self.dimension < 1 or self.batch_size < 1:
            raise ValueError("An embedder needs a name, a dimension and a batch size.")


def embed(text: Column | str, embedder: Embedder, packed: bool = False) -> Column:
    """Embed each text. Nulls skip the model and stay null; each slice is deduplicated first."""
    to_arrow = pack_matrix if packed else from_matrix

    @F.arrow_udf("binary" if packed else "array<float>")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = embedder.load()
        for texts in iter_text_slices(batches):
            encoded = texts.dictionary_encode()
            matrix = _run_model(model, embedder, encoded.dictionary.to_pylist())
            yield to_arrow(matrix).take(encoded.indices)

    # Mark as nondeterministic so the optimizer does not rerun the model for each downstream filter.
    return embed_udf.asNondeterministic()(text)


def embed_text_column(
    text: Column | str, embedder: Embedder, packed: bool = False
) -> Column:
    """Embed each text, treating null as the empty string."""
    return embed(F.coalesce(text, F.lit("")), embedder, packed)


def _run_model(model: Model, embedder: Embedder, texts: list[str]) -> np.ndarray:
    matrix = np.empty((len(texts), embedder.dimension), np.float32)
    for start in range(0, len(texts), embedder.batch_size):
        batch = texts[start : start + embedder.batch_size]
        result = np.asarray(model(batch))
        if result.shape != (len(batch), embedder.dimension):
            raise ValueError(
                f"{embedder.name} returned shape {result.shape} for {len(batch)} texts, "
                f"but declares {embedder.dimension} dimensions."
            )
        matrix[start : start + len(batch)] = result
    return matrix
