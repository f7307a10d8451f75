"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
