"""Column expressions for access control lists and request filters.

Names are matched exactly, and every predicate fails closed: a null, a null list or a missing entry
matches nothing. Predicates return false rather than null, so they are safe to negate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ACCESS_KEY = "access_list"
FILTER_COLUMNS = ("lang", "site")


def no_names() -> Column:
    """Return an empty array of names."""
    return F.array().cast("array<string>")


def normalize_names(names: Column | str) -> Column:
    """Return the distinct non-null names sorted by code point, or an empty array for null."""
    null_singleton = F.array(F.lit(None).cast("string"))
    return F.sort_array(F.array_except(F.coalesce(names, no_names()), null_singleton))


def has_read_access(access_list: Column | str, principals: Column | str) -> Column:
    """Check whether the access list contains at least one of the principals."""
    return F.coalesce(F.arrays_overlap(access_list, principals), F.lit(False))


def claimed_principals(filters: Column | str = "filters") -> Column:
    """Return the distinct principals claimed in a request's filters."""
    return normalize_names(F.try_element_at(filters, F.lit(ACCESS_KEY)))


def has_unknown_filter(
    filters: Column | str = "filters", columns: Sequence[str] = FILTER_COLUMNS
) -> Column:
    """Check whether the filters have a key other than the access list or one of ``columns``."""
    unknown_keys = F.array_except(F.map_keys(filters), F.lit([ACCESS_KEY, *columns]))
    return F.coalesce(F.array_size(unknown_keys) > 0, F.lit(False))


def accepted_values(column: str, filters: Column | str = "filters") -> Column:
    """Return the distinct values the filters accept for ``column``, or null if unrestricted."""
    return F.when(
        F.map_contains_key(filters, column),
        normalize_names(F.try_element_at(filters, F.lit(column))),
    )


def require_columns(passages: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the filter columns is missing from ``passages``."""
    if missing := sorted(set(columns) - set(passages.columns)):
        raise ValueError(f"The passages lack the filter columns {missing}.")


def filter_column_values(passages: DataFrame, column: str) -> Column:
    """Return a scalar or array filter column as an ``array<string>``."""
    is_array = isinstance(passages.schema[column].dataType, ArrayType)
    return (F.col(column) if is_array else F.array(column)).cast("array<string>")


def matches_any_value(accepted: Column, values: Column) -> Column:
    """Check whether ``accepted`` (see :func:`accepted_values`) is null or overlaps ``values``."""
    return F.coalesce(F.arrays_overlap(accepted, values), accepted.isNull())


def matches_filters(
    filters: Column | str = "filters", columns: Sequence[str] = FILTER_COLUMNS
) -> Column:
    """Check whether the passage in the current row passes the filters; ``columns`` must be scalar.

    Keys are combined with AND, and the values of each key with OR. An unknown key matches nothing.
    """
    allowed = has_read_access(
        ACCESS_KEY, claimed_principals(filters)
    ) & ~has_unknown_filter(filters, columns)
    for column in columns:
        allowed &= matches_any_value(
            accepted_values(column, filters), F.array(column).cast("array<string>")
        )
    return allowed
