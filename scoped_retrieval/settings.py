"""Deployment configuration."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass

from scoped_retrieval.functions.access import FILTER_COLUMNS


@dataclass(frozen=True)
class Settings:
    """Storage location, table and index names, and other options for a deployment.

    Attributes:
        root: Root folder for all output, on storage shared by all executors.
        catalog: Catalog of the chunk table and the index.
        schema: Schema of the chunk table and the index.
        source_table: Name of the chunk table.
        index_name: Name of the index.
        key_column: Primary key column of the chunk table.
        text_column: Column of the chunk table to embed.
        table_format: File format of the chunk table.
        vocabulary: Path to a ``.tiktoken`` rank file. Defaults to the one in ``$TOKENIZER_DIR``.
        filter_columns: Columns that a request can filter on, in addition to the access list.
        dimension: Dimension of the vectors supplied with passages, requests and probes.
        texts_per_core: Maximum texts per core to embed with an expensive model between checkpoints.
    """

    root: str
    catalog: str = "spark_catalog"
    schema: str = "retrieval"
    source_table: str = "chunks"
    index_name: str = "chunks_index"
    key_column: str = "id"
    text_column: str = "chunk"
    table_format: str = "parquet"
    vocabulary: str | None = None
    filter_columns: Sequence[str] = FILTER_COLUMNS
    dimension: int = 64
    texts_per_core: int = 10_000

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read settings from a TOML file whose keys are the attribute names."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


def get_dimension(settings: Settings | None) -> int:
    """Return the configured vector dimension, or the default if ``settings`` is None."""
    return (settings or Settings).dimension


def get_filter_columns(settings: Settings | None) -> tuple[str, ...]:
    """Return the configured filter columns, or the defaults if ``settings`` is None."""
    return tuple((settings or Settings).filter_columns)
