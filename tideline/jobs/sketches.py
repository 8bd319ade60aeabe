"""Approximate summaries in bounded memory: level quantiles and active sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import with_event_time
from .common import READING_FIELDS, readings

#: Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_level_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of levels per sensor and UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    partially in each task, so memory stays bounded however many readings a
    sensor has in a day.
    """
    df = readings(spark, base_dir, READING_FIELDS).where(F.col("vc").isNotNull())
    q = F.percentile_approx("vc", [0.5, 0.95], QUANTILE_ACCURACY)
    # The UTC day from epoch milliseconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86_400_000)).cast("int"))
    return (df.groupBy("sensor_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sensor_id", "day", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95")))


def approx_active_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time hour: exact distinct readings and an estimate of distinct sensors.

    Copies repeat every column, so after removing them a plain count is the
    exact number of distinct readings; the sensors are counted with a
    HyperLogLog++ sketch, merged partially per task.
    """
    df = with_event_time(readings(spark, base_dir, ("reading_id", "sensor_id", "ts")))
    return (df.groupBy(F.window("event_time", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("sensor_id", DISTINCT_RSD).alias("active_sensors")))
