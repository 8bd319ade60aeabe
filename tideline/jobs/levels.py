"""Reports on the water level itself: ranges, gap-free series, smoothing, episodes of high water.

A missing level and the fault code -999 are not levels. Reports on levels
leave such readings out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.folds import running_fold
from ..operators.runs import runs
from ..plans import ordered
from ..plans.ordered import Running
from ..sources import tables
from .common import READING_FIELDS, clustered_readings, readings

FAULT = -999
#: Level from which on water counts as high.
HIGH_WATER = 300
HOUR_MS, DAY_MS = 3_600_000, 86_400_000

#: Shared DuckDB prelude: distinct readings that carry a level.
_LEVELS = "WITH v AS (SELECT DISTINCT * FROM water_readings WHERE vc IS NOT NULL AND vc <> -999)"


def has_level():
    """Whether a reading carries a level."""
    return F.col("vc").isNotNull() & (F.col("vc") != FAULT)


def sensor_daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: first and last reading time, readings, and lowest and highest level."""
    level = F.when(has_level(), F.col("vc"))
    return (readings(spark, base_dir, READING_FIELDS).groupBy("sensor_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.timestamp_millis(F.min("ts")).alias("first_time"), F.timestamp_millis(F.max("ts")).alias("last_time"),
                 F.count(F.lit(1)).alias("readings"), F.min(level).alias("min_vc"), F.max(level).alias("max_vc")))


SENSOR_DAILY_RANGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT sensor_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, make_timestamp(min(ts) * 1000) AS first_time,
       make_timestamp(max(ts) * 1000) AS last_time, count(*) AS readings,
       min(vc) FILTER (vc <> -999) AS min_vc, max(vc) FILTER (vc <> -999) AS max_vc
FROM r GROUP BY 1, 2
"""


def hourly_level_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level for every sensor and hour, from the sensor's first level to the end of the table.

    An hour has the last level known before its end; ``carried`` marks levels
    that are older than the hour. The table's first and last hour are those of
    its arrivals. Readings are reduced to one per sensor and hour before
    anything is carried, so a busy sensor is as small as a quiet one.
    """
    raw = tables.water_readings(spark, base_dir)
    hour = lambda ms: F.floor(ms / HOUR_MS) * HOUR_MS
    ends = raw.agg(*[hour(F.unix_millis(f("ingested_at"))) for f in (F.min, F.max)]).first()
    first, last = (0, -HOUR_MS) if ends[0] is None else ends
    latest = F.max(F.struct("ts", "reading_id", "vc"))
    levels = (raw.select(*READING_FIELDS).where(has_level() & (F.col("ts") < last + HOUR_MS))
              .groupBy("sensor_id", hour(F.col("ts")).alias("hour")).agg(latest.alias("level")))
    until = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    held = levels.select("sensor_id", "level", F.greatest("hour", F.lit(first)).alias("start"),
                         F.coalesce(until, F.lit(last + HOUR_MS)).alias("until")).where("start < until")
    series = held.select("sensor_id", "level", F.explode(F.sequence("start", F.col("until") - HOUR_MS, F.lit(HOUR_MS))).alias("hour"))
    return series.select("sensor_id", F.timestamp_millis("hour").alias("hour_start"), "level.vc",
                         F.col("level.ts").alias("level_ts"), (F.col("level.ts") < F.col("hour")).alias("carried"))


HOURLY_LEVEL_SERIES_SQL = _LEVELS + """,
e AS (SELECT epoch_ms(min(ingested_at)) // 3600000 AS a, epoch_ms(max(ingested_at)) // 3600000 AS b FROM water_readings),
h AS (SELECT unnest(range(a, b + 1)) * 3600000 AS hour FROM e),
l AS (SELECT sensor_id, CAST(floor(ts / 3600000.0) AS BIGINT) AS n, max({'ts': ts, 'id': reading_id, 'vc': vc}) AS last
      FROM v GROUP BY 1, 2),
k AS (SELECT l.sensor_id, h.hour, max(l.last) AS last FROM h JOIN l ON l.n * 3600000 <= h.hour GROUP BY 1, 2)
SELECT sensor_id, make_timestamp(hour * 1000) AS hour_start, last.vc AS vc, last.ts AS level_ts, last.ts < hour AS carried
FROM k
"""


def exponential_smoothing(weight: float) -> Callable:
    """A fold that moves the result by ``weight`` of the way to each new level; the first level passes through."""
    def fold(smooth, reading):
        return float(reading.vc) if smooth is None else smooth + weight * (reading.vc - smooth)
    return fold


def smoothed_levels(spark: SparkSession, base_dir: str, fold: Callable = exponential_smoothing(0.2)) -> DataFrame:
    """Each sensor's levels smoothed in arrival order; any other ``fold`` of readings can be passed.

    Repeated deliveries are left out by the fold's own scan, so the table is
    shuffled once.
    """
    levels = tables.water_readings(spark, base_dir).where(has_level())
    return running_fold(levels, ["sensor_id"], "reading_id", ["reading_id", "sensor_id", "vc"], fold, "smooth_vc", "double")


SMOOTHED_LEVELS_SQL = _LEVELS.replace("WITH", "WITH RECURSIVE") + """,
n AS (SELECT reading_id, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS n FROM v),
s AS (SELECT *, CAST(vc AS DOUBLE) AS smooth_vc FROM n WHERE n = 1
      UNION ALL
      SELECT n.*, s.smooth_vc + CAST(0.2 AS DOUBLE) * (n.vc - s.smooth_vc) FROM s JOIN n ON n.sensor_id = s.sensor_id AND n.n = s.n + 1)
SELECT reading_id, sensor_id, vc, smooth_vc FROM s
"""


def high_water_episodes(spark: SparkSession, base_dir: str, limit: int = HIGH_WATER,
                        chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each stretch of successive levels at or above ``limit``, with its length and peak.

    Silence doesn't end an episode. ``ongoing`` marks one that no later level
    of its sensor follows.
    """
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "ts", chunk_rows, READING_FIELDS, has_level())
    place, high = F.struct("ts", "reading_id"), F.col("vc") >= limit
    found = runs(df, ["sensor_id"], ["ts", "reading_id"], chunking, F.struct(high.alias("high")),
                 lambda before, this: before["high"] == this["high"],
                 [Running("start", "min", place), Running("end_ts", "max", F.col("ts")), Running("readings", "count", F.lit(1)),
                  Running("peak", "max", F.struct("vc", (-F.col("ts")).alias("back")))], latest="ongoing")
    return found.where(F.col("peak.vc") >= limit).select(
        "sensor_id", F.col("start.reading_id").alias("start_id"), F.col("start.ts").alias("start_ts"), "end_ts", "readings",
        F.col("peak.vc").alias("peak_vc"), (-F.col("peak.back")).alias("peak_ts"), "ongoing")


HIGH_WATER_EPISODES_SQL = _LEVELS + """,
o AS (SELECT *, row_number() OVER w AS n, row_number() OVER (PARTITION BY sensor_id, vc >= 300 ORDER BY ts, reading_id) AS m,
             lead(ts) OVER w IS NULL AS latest FROM v WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT sensor_id, arg_min(reading_id, n) AS start_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       max(vc) AS peak_vc, max({'vc': vc, 'back': -ts}).back * -1 AS peak_ts, bool_or(latest) AS ongoing
FROM o WHERE vc >= 300 GROUP BY sensor_id, n - m
"""


def flood_exposure(spark: SparkSession, base_dir: str, limit: int = HIGH_WATER,
                   chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor and UTC day, how long levels are known and high, and the mean level weighted by time.

    A level holds until the sensor's next one, so gauges that report seldom
    and often compare fairly. Time across midnight is split between the days.
    """
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "ts", chunk_rows, READING_FIELDS, has_level())
    held = ordered.neighbors(df, ["sensor_id"], ["ts", "reading_id"], chunking, F.struct("ts"), after=1)
    held = held.withColumn("until", ordered.next_of(F.col("next_rows"))["ts"]).where("until > ts")
    day = lambda ms: F.floor(ms / DAY_MS)
    split = held.select("sensor_id", "vc", "ts", "until", F.explode(F.sequence(day(F.col("ts")), day(F.col("until") - 1))).alias("n"))
    span = F.least("until", (F.col("n") + 1) * DAY_MS) - F.greatest("ts", F.col("n") * DAY_MS)
    spans = split.select("sensor_id", utc_day(F.col("n") * DAY_MS).alias("day"), "vc", span.alias("ms"))
    return (spans.groupBy("sensor_id", "day")
            .agg(F.sum("ms").alias("known_ms"), F.sum(F.when(F.col("vc") >= limit, F.col("ms")).otherwise(0)).alias("high_ms"),
                 (F.sum(F.col("vc") * F.col("ms")) / F.sum("ms")).cast("double").alias("mean_vc")))


FLOOD_EXPOSURE_SQL = _LEVELS + """,
h AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS until FROM v),
d AS (SELECT sensor_id, vc, ts, until, unnest(range(ts // 86400000, (until - 1) // 86400000 + 1)) AS n FROM h WHERE until > ts),
s AS (SELECT *, least(until, (n + 1) * 86400000) - greatest(ts, n * 86400000) AS ms FROM d)
SELECT sensor_id, DATE '1970-01-01' + CAST(n AS INT) AS day, CAST(sum(ms) AS BIGINT) AS known_ms,
       CAST(sum(CASE WHEN vc >= 300 THEN ms ELSE 0 END) AS BIGINT) AS high_ms, CAST(sum(vc * ms) AS DOUBLE) / sum(ms) AS mean_vc
FROM s GROUP BY sensor_id, n
"""
