"""Column expressions for tokenizing, normalizing and hashing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def split_on_whitespace(text: Column | str) -> Column:
    """Split on space, tab, line feed, carriage return and form feed, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[ \t\n\r\f]+"), "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace and trim, so that retyped questions compare equal."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of the text, used as a key to avoid shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def row_digest(*columns: str) -> Column:
    """Hash several columns regardless of their order. Null and empty values hash differently."""
    return digest(F.to_json(F.struct(*sorted(columns)), _LOSSLESS_JSON_OPTIONS))
