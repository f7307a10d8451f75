"""The messages and filters that make up a request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoped_retrieval.functions.access import ACCESS_KEY

_FILTERS_TYPE = "map<string, array<string>>"


def last_message(
    messages: Column | str = "messages", role: str | None = None
) -> Column:
    """The content of the last message, or of the last one with ``role``; null without one."""
    if role is not None:
        messages = F.filter(messages, lambda message: message["role"] == role)
    return F.get(messages, F.array_size(messages) - 1)["content"]


def single_message_conversation(question: Column) -> Column:
    """A conversation that consists of one question from the user."""
    return F.array(F.struct(F.lit("user").alias("role"), question.alias("content")))


def filters_for_user(user: Column) -> Column:
    """Filters that claim one name and restrict nothing else."""
    return F.create_map(F.lit(ACCESS_KEY), F.array(user))


def literal_filters(filters: Mapping[str, Sequence[str]]) -> Column:
    """A dictionary from column name to accepted values, as a filters column."""
    if any(isinstance(values, str) for values in filters.values()):
        raise TypeError("Each filter needs a list of values, not one string.")
    lists = [F.lit(list(values)).cast("array<string>") for values in filters.values()]
    return F.map_from_arrays(F.lit(list(filters)), F.array(*lists)).cast(_FILTERS_TYPE)


def filter_entries(filters: Column | str = "filters") -> Column:
    """Filters as a sorted list of ``name`` and ``accepted``, which unlike a map can be compared."""
    entries = F.sort_array(F.map_entries(filters))
    return entries.cast("array<struct<name: string, accepted: array<string>>>")
