"""Alerts and follow-up timers on the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts
from ..plans import ordered
from .common import clustered_readings, readings


def rising_alert(spark: SparkSession, base_dir: str, span_ms: int = 5000,
                 chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 s of event time (armed and alert times)."""
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "ts", chunk_rows,
                                      columns=("reading_id", "sensor_id", "ts", "vc"))
    return alerts.rising_alerts(df, ["sensor_id"], ["ts", "reading_id"], "ts", "vc",
                                span_ms, chunking)


def event_timer(spark: SparkSession, base_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Per sensor, one follow-up 3 s of event time after its readings; one per sensor and time."""
    return alerts.follow_ups(readings(spark, base_dir, ("reading_id", "sensor_id", "ts")), ["sensor_id"],
                             F.col("ts") + delay_ms, "fire_ts")


EVENT_TIMER_SQL = """
SELECT sensor_id, ts + 3000 AS fire_ts, count(*) AS readings
FROM (SELECT DISTINCT * FROM water_readings) GROUP BY sensor_id, ts + 3000
"""


def processing_timer(spark: SparkSession, base_dir: str, delay_s: int = 5) -> DataFrame:
    """Per sensor, one follow-up 5 s after each arrival (stored arrival time); one per time."""
    arrivals = readings(spark, base_dir, ("reading_id", "sensor_id", "ingested_at"))
    return alerts.follow_ups(arrivals, ["sensor_id"],
                             F.col("ingested_at") + F.make_dt_interval(secs=F.lit(delay_s)),
                             "fire_at")


PROCESSING_TIMER_SQL = """
SELECT sensor_id, ingested_at + INTERVAL 5 SECOND AS fire_at, count(*) AS readings
FROM (SELECT DISTINCT * FROM water_readings) GROUP BY sensor_id, ingested_at + INTERVAL 5 SECOND
"""
