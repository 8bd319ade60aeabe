"""Shared inputs of the jobs: the monitoring tables, read once and cleaned the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import with_event_time
from ..plans import ordered
from ..plans.dedup import once_per_id
from ..sources import tables


#: The reading fields most jobs need; selecting them first prunes the scan.
READING_FIELDS = ("reading_id", "sensor_id", "ts", "vc")


def readings(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Gauge readings with re-delivered copies removed (one row per reading_id).

    ``columns`` (which must include ``reading_id``) are selected before the
    copies are removed, so the scan reads only those columns.
    """
    raw = tables.water_readings(spark, base_dir)
    return once_per_id(raw.select(*columns) if columns else raw)


def clustered_readings(spark: SparkSession, base_dir: str, keys: list[str], order_col: str,
                       chunk_rows: int, columns: tuple[str, ...] | None = None, where=None,
                       table: str = "water_readings"):
    """Readings clustered by ``(keys, chunk of order_col)`` with copies removed in the same shuffle.

    Returns ``(frame, chunking)`` for the ordered scans of ``plans.ordered``.
    """
    raw = tables.read_table(spark, base_dir, table)
    if where is not None:
        raw = raw.where(where)
    if columns:
        raw = raw.select(*columns)
    chunking = ordered.plan_chunks(raw, order_col, chunk_rows)
    return ordered.clustered(raw, keys, chunking, distinct=True), chunking


def timed_readings(spark: SparkSession, base_dir: str,
                   columns: tuple[str, ...] = READING_FIELDS) -> DataFrame:
    """Distinct readings with ``event_time``: the UTC instant of ``ts`` milliseconds."""
    return with_event_time(readings(spark, base_dir, columns))
