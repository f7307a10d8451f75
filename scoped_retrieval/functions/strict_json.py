"""Strict JSON parsing that rejects the whole document if any part of it is invalid.

``from_json`` coerces numbers to strings, ignores trailing text and returns partial results for
malformed documents. A request whose filters were dropped that way must never reach the search.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

# JSON escapes can represent lone surrogates, which cannot be encoded as UTF-8.
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_UP_TO_LONE_SURROGATE = (
    r"(?i)\G((?:[^\\]++|\\[^u]|\\ud[89ab]..\\ud[c-f]..|\\u(?!d[89a-f])....)*+)\\u...."
)

# Grammar of a JSON string array. Possessive quantifiers avoid backtracking, so any length is safe.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = rf"""{_WHITESPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_WHITESPACE}"""
_STRING_LIST = (
    rf"\A{_WHITESPACE}\[(?:{_STRING}(?:,{_STRING})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)


def parse_json_string_list(text: Column) -> Column:
    """Parse a JSON array of strings without leaving the JVM; return null for any other input."""
    sanitized = F.regexp_replace(
        text, _UP_TO_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    return F.when(text.rlike(_STRING_LIST), F.from_json(sanitized, "ARRAY<STRING>"))


def parse_strict_json(text: Column | str, schema: DataType) -> Column:
    """Parse one JSON document per row; return null unless it fully conforms to ``schema``.

    ``schema`` may contain strings, arrays, maps and structs. Nested values may be null or missing.
    Fields not in the schema are ignored, and duplicate keys keep their last value.
    """
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def decode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(text, schema) for text in texts.to_pylist()], arrow_type
        )

    # Mark as nondeterministic so the optimizer does not reparse for each downstream filter.
    return decode.asNondeterministic()(text)


def _decode(text: str | None, schema: DataType):
    if text is None:
        return None
    try:
        return _conform_to_schema(
            json.loads(text, parse_int=float, parse_constant=_reject_constant), schema
        )
    except (ValueError, RecursionError):
        return None


def _conform_to_schema(value, schema: DataType):
    match value, schema:
        case None, _:
            return None
        case str(), StringType():
            return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
        case list(), ArrayType():
            return [_conform_to_schema(item, schema.elementType) for item in value]
        case dict(), MapType():
            return {
                _conform_to_schema(key, schema.keyType): _conform_to_schema(
                    item, schema.valueType
                )
                for key, item in value.items()
            }
        case dict(), StructType():
            return {
                field.name: _conform_to_schema(value.get(field.name), field.dataType)
                for field in schema
            }
    raise ValueError(f"Expected {schema.simpleString()}.")


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON.")
