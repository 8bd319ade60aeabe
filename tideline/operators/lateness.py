"""Watermarks, lateness classes and late-row routing for event-time windows.

The watermark is shared by all keys: before each row in arrival order it is
``(largest event time among earlier rows) - delay - 1`` (minus infinity for
the first row). With ``end`` the end of the row's window, a row is

* ``on_time`` when ``wm < end - 1`` (even if the row itself is behind it),
* ``late_accepted`` when ``end - 1 <= wm < end - 1 + lateness``,
* ``too_late`` otherwise.

In batch the exact definition is computed with a chunked prefix maximum over
arrival order: per chunk of arrival ids a maximum, folded over the chunks,
then combined with the running maximum inside each chunk. No step puts the
whole table in one task. Streams use Spark's own watermark, which moves
between micro-batches rather than between rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans import ordered
from ..plans.ordered import Running

ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def max_time_before(df: DataFrame, arrival: str, time_col: str,
                    chunking: ordered.Chunking, name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``time_col`` among rows arriving strictly earlier (all keys)."""
    return ordered.running(df, [], [arrival], chunking,
                           [Running(name, "max", F.col(time_col))], inclusive=False)


def window_end_ms(time_ms: Column, size_ms: int) -> Column:
    """End of the epoch-aligned tumbling window ``[k*size, k*size + size)`` holding the time."""
    return F.floor(time_ms / F.lit(size_ms)).cast("long") * size_ms + size_ms


def lateness_class(max_before: Column, end_ms: Column, delay_ms: int, lateness_ms: int) -> Column:
    """Classify a row by the watermark it met and its window's end (all in epoch ms)."""
    wm = max_before - delay_ms - 1
    return (F.when(max_before.isNull() | (wm < end_ms - 1), F.lit(ON_TIME))
            .when(wm < end_ms - 1 + lateness_ms, F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify(df: DataFrame, arrival: str, time_ms: str, size_ms: int, delay_ms: int,
             lateness_ms: int, chunking: ordered.Chunking) -> DataFrame:
    """Add ``max_before``, ``window_end_ms`` and ``lateness`` to each row."""
    audited = max_time_before(df, arrival, time_ms, chunking)
    end = window_end_ms(F.col(time_ms), size_ms)
    return (audited.withColumn("window_end_ms", end)
            .withColumn("lateness", lateness_class(F.col("max_before"), end, delay_ms, lateness_ms)))
