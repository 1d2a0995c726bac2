"""Wire decoding of dates and times (change events carry epoch numbers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def days_to_date(col: str | Column) -> Column:
    """Days since 1970-01-01 to a date."""
    return F.date_from_unix_date(F.col(col) if isinstance(col, str) else col)


def micros_to_ts(col: str | Column) -> Column:
    """Microseconds since the epoch to a timestamp, exactly."""
    return F.timestamp_micros(F.col(col) if isinstance(col, str) else col)


def millis_to_ts(col: str | Column) -> Column:
    """Milliseconds since the epoch to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def month_key(col: str | Column) -> Column:
    """The ``yyyy-MM`` month key of a date or timestamp."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def as_timestamp(col: str | Column) -> Column:
    """A zone-less wire timestamp read as a UTC timestamp."""
    return (F.col(col) if isinstance(col, str) else col).cast(T.TimestampType())


def epoch_millis(col: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(as_timestamp(col))


def load_time(now=None) -> Column:
    """The load timestamp: ``now`` when pinned (a datetime or text), else the current time."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now if isinstance(now, str) else now.isoformat(sep=" ")).cast("timestamp")
