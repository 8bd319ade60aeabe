"""Windowed reports over gauge readings: hourly summaries, tumbling, sliding,
session and count windows, and windows handed to a user function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import windows
from ..plans import ordered
from .common import READING_FIELDS, clustered_readings, readings, timed_readings


def _sum_vc():
    return F.sum(F.col("vc").cast("long")).alias("sum_vc")


def _count():
    return F.count(F.lit(1)).alias("cnt")


def hourly_sensor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time hour: reading count, level count, min, max and mean level."""
    return windows.tumbling(
        timed_readings(spark, base_dir), ["sensor_id"], "event_time", "1 hour",
        [F.count(F.lit(1)).alias("readings"), F.count("vc").alias("levels"),
         F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
         F.avg("vc").alias("avg_vc")],
    ).withColumnRenamed("window_start", "hour_start").drop("window_end")


HOURLY_SENSOR_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT sensor_id,
       make_timestamp(CAST(floor(ts / 3600000.0) AS BIGINT) * 3600000 * 1000) AS hour_start,
       count(*) AS readings, count(vc) AS levels, min(vc) AS min_vc, max(vc) AS max_vc,
       CAST(avg(vc) AS DOUBLE) AS avg_vc
FROM r GROUP BY ALL
"""


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count and level sum per sensor per 10-second event-time window."""
    return windows.tumbling(timed_readings(spark, base_dir), ["sensor_id"], "event_time",
                            "10 seconds", [_count(), _sum_vc()])


def _window_sql(size_ms: int, aggs: str, time: str = "ts", slide_ms: int | None = None) -> str:
    if slide_ms is None:
        start = f"CAST(floor({time} / {size_ms}.0) AS BIGINT) * {size_ms}"
        src = "r"
    else:
        start = "w"
        src = (f"(SELECT r.*, (CAST(floor({time} / {slide_ms}.0) AS BIGINT) - k) * {slide_ms} AS w "
               f"FROM r, range(0, {size_ms // slide_ms}) AS t(k))")
    return f"""
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT sensor_id, make_timestamp(({start}) * 1000) AS window_start,
       make_timestamp(({start} + {size_ms}) * 1000) AS window_end, {aggs}
FROM {src} GROUP BY sensor_id, {start}
"""


TUMBLING_WINDOW_SQL = _window_sql(10000, "count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc")


def ingest_time_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading counts per sensor per 10-second window of stored arrival time."""
    return windows.tumbling(readings(spark, base_dir, ("reading_id", "sensor_id", "ingested_at")),
                            ["sensor_id"], "ingested_at",
                            "10 seconds", [_count()])


INGEST_TIME_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT *, epoch_us(ingested_at) AS us FROM water_readings)
SELECT sensor_id, make_timestamp(CAST(floor(us / 10000000.0) AS BIGINT) * 10000000) AS window_start,
       make_timestamp(CAST(floor(us / 10000000.0) AS BIGINT) * 10000000 + 10000000) AS window_end,
       count(*) AS cnt
FROM r GROUP BY ALL
"""


def sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count and level sum per sensor over 10 s windows starting every 5 s."""
    return windows.sliding(timed_readings(spark, base_dir), ["sensor_id"], "event_time",
                           "10 seconds", "5 seconds", [_count(), _sum_vc()])


SLIDING_WINDOW_SQL = _window_sql(10000, "count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc",
                                 slide_ms=5000)


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor per 10 s window from a mergeable (sum, count) accumulator.

    The accumulator is two partial aggregates that Spark merges across tasks;
    the finishing step divides them, so the result type (double) differs from
    the input (int) and does not depend on how partials were merged.
    """
    acc = windows.tumbling(timed_readings(spark, base_dir), ["sensor_id"], "event_time",
                           "10 seconds", [F.sum(F.col("vc").cast("long")).alias("_sum"),
                                          F.count("vc").alias("_n")])
    return acc.select("sensor_id", "window_start", "window_end",
                      (F.col("_sum") / F.col("_n")).cast("double").alias("avg_vc"))


WINDOW_AGGREGATE_SQL = _window_sql(10000, "CAST(avg(vc) AS DOUBLE) AS avg_vc")


def window_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s window, a function of the key, the bounds and all the window's rows.

    The rows of a window are gathered into one array (a window is bounded by
    its duration) and the function is a column expression over that array, so
    it runs inside generated code.
    """
    def summarize(key, start, end, rows):
        ids = F.array_sort(F.transform(rows, lambda r: r["reading_id"]))
        return [F.size(rows).cast("long").alias("cnt"), ids.alias("reading_ids")]

    return windows.process_windows(timed_readings(spark, base_dir), ["sensor_id"], "event_time",
                                   "10 seconds", ["reading_id"], summarize)


WINDOW_PROCESS_SQL = _window_sql(10000, "count(*) AS cnt, list(reading_id ORDER BY reading_id) AS reading_ids")


def _sessions(spark, base_dir, gap_ms, aggs, chunk_rows):
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "ts", chunk_rows, columns=READING_FIELDS)
    return windows.hot_key_sessions(df, ["sensor_id"], "ts", ["ts", "reading_id"], gap_ms,
                                    [ordered.Running("cnt", "count", F.lit(1)), *aggs], chunking)


def session_window(spark: SparkSession, base_dir: str,
                   chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, sessions split by more than 6 s of event-time silence, with count and sum."""
    return _sessions(spark, base_dir, F.lit(6000), [ordered.Running("sum_vc", "sum", F.col("vc").cast("long"))], chunk_rows)


def _session_sql(gap_ms: str, aggs: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM water_readings),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id)
                          <= {gap_ms} THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp((max(ts) + {gap_ms}) * 1000) AS session_end, {aggs}
FROM s GROUP BY sensor_id, sid
"""


SESSION_WINDOW_SQL = _session_sql("6000", "count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc")


def dynamic_session(spark: SparkSession, base_dir: str,
                    chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, sessions whose gap is the sensor id's length in seconds."""
    return _sessions(spark, base_dir, F.length("sensor_id") * 1000, [], chunk_rows)


DYNAMIC_SESSION_SQL = _session_sql("length(sensor_id) * 1000", "count(*) AS cnt")


def count_window(spark: SparkSession, base_dir: str,
                 chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, every third arriving reading closes a window of three: count and sum."""
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "reading_id", chunk_rows,
                                      columns=("reading_id", "sensor_id", "vc"))
    return windows.count_windows(df, ["sensor_id"], "reading_id", 3,
                                 [F.max("reading_id").alias("last_reading_id"), _sum_vc()],
                                 chunking).select(
        "sensor_id", "window_no", "last_reading_id", "cnt", "sum_vc")


COUNT_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS n FROM r)
SELECT sensor_id, CAST((n - 1) // 3 AS BIGINT) AS window_no, max(reading_id) AS last_reading_id,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM n GROUP BY sensor_id, (n - 1) // 3 HAVING count(*) = 3
"""


def sliding_count_window(spark: SparkSession, base_dir: str,
                         chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, on every second arriving reading, count and sum of the last three at most."""
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "reading_id", chunk_rows,
                                      columns=("reading_id", "sensor_id", "vc"))
    return windows.sliding_count_windows(df, ["sensor_id"], "reading_id", 3, 2, "vc", chunking)


SLIDING_COUNT_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
n AS (SELECT *, row_number() OVER w AS n, count(*) OVER (w ROWS 2 PRECEDING) AS cnt,
             CAST(sum(vc) OVER (w ROWS 2 PRECEDING) AS BIGINT) AS sum_vc
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id))
SELECT sensor_id, reading_id, cnt, sum_vc FROM n WHERE n % 2 = 0
"""
