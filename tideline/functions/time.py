"""Event-time and processing-time columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def epoch_to_timestamp(col: str | Column, unit: str = "ms") -> Column:
    """UTC instant ``col`` units after the epoch; the unit is s, ms or us."""
    c = F.col(col) if isinstance(col, str) else col
    return _UNITS[unit](c)


def with_event_time(df: DataFrame, col: str = "ts", unit: str = "ms",
                    name: str = "event_time") -> DataFrame:
    """Add an event-time timestamp computed from an epoch field (ms kept exactly)."""
    return df.withColumn(name, epoch_to_timestamp(col, unit))


def utc_day(time_ms: Column) -> Column:
    """The UTC date of a time in epoch milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(time_ms / 86_400_000).cast("int"))


def with_second_event_time(df: DataFrame, col: str = "ts", name: str = "t") -> DataFrame:
    """Event time cut to whole seconds from epoch milliseconds (``ts div 1000``)."""
    return df.withColumn(name, F.timestamp_seconds(F.expr(f"`{col}` div 1000")))


def with_processing_time(df: DataFrame, name: str = "processing_time") -> DataFrame:
    """Add the wall-clock time at which the row is handled.

    In a batch query every row of the query sees one instant; in a stream each
    micro-batch gets its own. Jobs that must be reproducible use a stored
    arrival column instead.
    """
    return df.withColumn(name, F.current_timestamp())
