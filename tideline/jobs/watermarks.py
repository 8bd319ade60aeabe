"""Event-time windows under a watermark: lateness audits, allowed lateness, late
side outputs and a SQL report whose table declares its watermark.

Arrival order is ``reading_id``; the watermark is shared by all sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lateness
from ..plans import ordered
from ..session import scratch_path
from ..sources import tables
from ..streaming import revisions
from .common import clustered_readings

WINDOW_MS = 5000
DELAY_MS = 3000
LATENESS_MS = 3000


def _classified(spark, base_dir, chunk_rows, delay_ms=DELAY_MS, lateness_ms=LATENESS_MS,
                size_ms=WINDOW_MS, columns=("reading_id", "sensor_id", "ts")):
    df, chunking = clustered_readings(spark, base_dir, [], "reading_id", chunk_rows, columns=columns)
    return lateness.classify(df, "reading_id", "ts", size_ms, delay_ms, lateness_ms, chunking)


def lateness_audit(spark: SparkSession, base_dir: str,
                   chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each arriving reading, the largest event time seen before it and how far behind it is.

    Used to choose a watermark delay: the distribution of ``behind_ms``
    shows how much disorder a delay must absorb.
    """
    df, chunking = clustered_readings(spark, base_dir, [], "reading_id", chunk_rows,
                                      columns=("reading_id", "sensor_id", "ts"))
    out = lateness.max_time_before(df, "reading_id", "ts", chunking)
    return out.select("reading_id", "sensor_id", "ts", "max_before",
                      (F.col("max_before") - F.col("ts")).alias("behind_ms"))


_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
a AS (SELECT *, max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS max_before,
             CAST(floor(ts / {size}.0) AS BIGINT) * {size} + {size} AS wend FROM r),
c AS (SELECT *, CASE WHEN max_before IS NULL OR max_before - {delay} - 1 < wend - 1 THEN 'on_time'
                     WHEN max_before - {delay} - 1 < wend - 1 + {late} THEN 'late_accepted'
                     ELSE 'too_late' END AS cls FROM a)
"""

LATENESS_AUDIT_SQL = _AUDIT_SQL.format(size=5000, delay=3000, late=3000) + """
SELECT reading_id, sensor_id, ts, max_before, max_before - ts AS behind_ms FROM c
"""


def late_rows(spark: SparkSession, base_dir: str,
              chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Readings too late for their 5 s window even after 3 s of allowed lateness, unchanged."""
    out = _classified(spark, base_dir, chunk_rows, columns=None)
    return (out.where(F.col("lateness") == lateness.TOO_LATE)
            .select("reading_id", "sensor_id", "ts", "vc", "ingested_at"))


LATE_ROWS_SQL = _AUDIT_SQL.format(size=5000, delay=3000, late=3000) + """
SELECT reading_id, sensor_id, ts, vc, ingested_at FROM c WHERE cls = 'too_late'
"""


def late_window_side_output(spark: SparkSession, base_dir: str,
                            chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """5 s window counts per sensor with a 3 s delay and 3 s allowed lateness.

    ``cnt`` counts accepted readings (on time or late but accepted) and
    ``late_cnt`` the late accepted ones, each of which re-emitted the window's
    result when it arrived. Too-late readings go to the side output
    (``late_rows``) and are counted nowhere.
    """
    out = _classified(spark, base_dir, chunk_rows)
    accepted = out.where(F.col("lateness") != lateness.TOO_LATE)
    return (accepted.groupBy("sensor_id", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("lateness") == lateness.LATE_ACCEPTED, 1)).alias("late_cnt"))
        .select("sensor_id",
                F.timestamp_millis(F.col("window_end_ms") - WINDOW_MS).alias("window_start"),
                F.timestamp_millis("window_end_ms").alias("window_end"), "cnt", "late_cnt"))


LATE_WINDOW_SIDE_OUTPUT_SQL = _AUDIT_SQL.format(size=5000, delay=3000, late=3000) + """
SELECT sensor_id, make_timestamp((wend - 5000) * 1000) AS window_start,
       make_timestamp(wend * 1000) AS window_end, count(*) AS cnt,
       count(CASE WHEN cls = 'late_accepted' THEN 1 END) AS late_cnt
FROM c WHERE cls <> 'too_late' GROUP BY sensor_id, wend
"""


def late_window_revisions(spark: SparkSession, base_dir: str, chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every result sent for a sensor's 5 s window: its first count, then the new count for each late reading.

    Runs as a stream over the readings of gauges in storm mode, where a window
    often holds several readings, and ends with the input.
    """
    run = scratch_path(spark, "late-window-revisions")
    stream = tables.stream_table(spark, base_dir, "storm_readings")
    revisions.window_revisions(stream, f"{run}/out", f"{run}/checkpoint", WINDOW_MS, DELAY_MS, LATENESS_MS, chunk_rows)
    return revisions.emitted(spark, f"{run}/out", WINDOW_MS)


LATE_WINDOW_REVISIONS_SQL = _AUDIT_SQL.format(size=5000, delay=3000, late=3000).replace("water_readings", "storm_readings") + """,
k AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, wend ORDER BY reading_id) AS n,
             count(*) FILTER (cls = 'on_time') OVER (PARTITION BY sensor_id, wend) AS on_time
      FROM c WHERE cls <> 'too_late')
SELECT sensor_id, make_timestamp((wend - 5000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(CASE WHEN cls = 'on_time' THEN 1 ELSE n - on_time + CAST(on_time > 0 AS INT) END AS INT) AS revision,
       CASE WHEN cls <> 'on_time' THEN reading_id END AS late_id, n AS cnt
FROM k WHERE cls <> 'on_time' OR n = on_time
"""

#: Delays that an operator may choose between: none to a day.
DELAYS_MS = (0, 3_000, 5_000, 60_000, 600_000, 3_600_000, 86_400_000)


def watermark_delay_report(spark: SparkSession, base_dir: str, delays_ms: tuple[int, ...] = DELAYS_MS,
                           chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What each watermark delay would cost: readings lost and 5 s windows that lose some.

    A reading is lost under every delay up to the time by which the largest
    earlier event time had passed its window's end, so one scan answers for
    all delays.
    """
    df, chunking = clustered_readings(spark, base_dir, [], "reading_id", chunk_rows, columns=("reading_id", "sensor_id", "ts"))
    end = lateness.window_end_ms(F.col("ts"), WINDOW_MS)
    audited = lateness.max_time_before(df, "reading_id", "ts", chunking)
    passed = audited.select("sensor_id", end.alias("window_end_ms"), (F.col("max_before") - end).alias("passed_by"))
    lost = lambda delay: F.count_if(F.col("passed_by") >= delay)
    by_window = passed.groupBy("sensor_id", "window_end_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.array(*[lost(d) for d in delays_ms]).alias("lost"))
    total = by_window.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.array(*[F.struct(
        F.lit(d).cast("long").alias("delay_ms"), F.coalesce(F.sum(F.col("lost")[i]), F.lit(0)).alias("lost"),
        F.count_if(F.col("lost")[i] > 0).alias("windows_cut")) for i, d in enumerate(delays_ms)]).alias("by_delay"))
    return total.select("readings", F.inline("by_delay")).select("delay_ms", "readings", "lost", "windows_cut")


WATERMARK_DELAY_REPORT_SQL = _AUDIT_SQL.format(size=5000, delay=0, late=0) + """,
d AS (SELECT unnest([0, 3000, 5000, 60000, 600000, 3600000, 86400000]) AS delay_ms),
l AS (SELECT d.delay_ms, count(*) AS lost, count(DISTINCT (sensor_id, wend)) AS windows_cut
      FROM d JOIN c ON c.max_before - d.delay_ms - 1 >= c.wend - 1 GROUP BY 1)
SELECT CAST(d.delay_ms AS BIGINT) AS delay_ms, (SELECT count(*) FROM c) AS readings, coalesce(lost, 0) AS lost,
       coalesce(windows_cut, 0) AS windows_cut
FROM d LEFT JOIN l ON l.delay_ms = d.delay_ms
"""


def _kept_window_counts(spark, base_dir, chunk_rows, delay_ms):
    out = _classified(spark, base_dir, chunk_rows, delay_ms=delay_ms, lateness_ms=0)
    return (out.where(F.col("lateness") == lateness.ON_TIME)
            .groupBy("sensor_id", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))
            .select("sensor_id",
                    F.timestamp_millis(F.col("window_end_ms") - WINDOW_MS).alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"), "cnt"))


def bounded_watermark_windows(spark: SparkSession, base_dir: str,
                              chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """5 s window counts per sensor, windows closed by a watermark 3 s behind the largest time.

    A reading whose window had already fired when it arrived is dropped; at the
    end of input every open window fires.
    """
    return _kept_window_counts(spark, base_dir, chunk_rows, DELAY_MS)


BOUNDED_WATERMARK_WINDOWS_SQL = _AUDIT_SQL.format(size=5000, delay=3000, late=0) + """
SELECT sensor_id, make_timestamp((wend - 5000) * 1000) AS window_start,
       make_timestamp(wend * 1000) AS window_end, count(*) AS cnt
FROM c WHERE cls = 'on_time' GROUP BY sensor_id, wend
"""


def monotonic_watermark_windows(spark: SparkSession, base_dir: str,
                                chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """5 s window counts per sensor with a watermark that follows the largest time, no delay."""
    return _kept_window_counts(spark, base_dir, chunk_rows, 0)


MONOTONIC_WATERMARK_WINDOWS_SQL = _AUDIT_SQL.format(size=5000, delay=0, late=0) + """
SELECT sensor_id, make_timestamp((wend - 5000) * 1000) AS window_start,
       make_timestamp(wend * 1000) AS window_end, count(*) AS cnt
FROM c WHERE cls = 'on_time' GROUP BY sensor_id, wend
"""

#: The readings as a SQL table: id, ts, vc and a computed second-precision
#: event time ``t``, with its watermark (5 s) stated in the definition. The
#: watermark clause drives state cleanup when the same view is read as a stream.
TUMBLE_TABLE_DDL = """
CREATE OR REPLACE TEMP VIEW sensor_readings AS
SELECT * FROM (
  SELECT reading_id, sensor_id AS id, ts, vc, timestamp_seconds(ts div 1000) AS t, max_before
  FROM tumble_report_input)
WATERMARK t DELAY OF INTERVAL 5 SECONDS
"""

#: Sum of levels per sensor per one-minute window of ``t``; a reading is
#: dropped when the watermark it met (largest earlier ``t`` minus 5 s) had
#: reached its window's end.
TUMBLE_REPORT_QUERY = """
SELECT id, w.start AS w_start, w.end AS w_end, sum(CAST(vc AS BIGINT)) AS sum_vc
FROM (SELECT *, window(t, '1 minute') AS w FROM sensor_readings)
WHERE max_before IS NULL
   OR timestamp_seconds(max_before div 1000) - INTERVAL 5 SECONDS < w.end
GROUP BY id, w
"""


def sql_tumble_report(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """SQL report: sum of levels per sensor per minute on a second-precision time, 5 s watermark."""
    df, chunking = clustered_readings(spark, base_dir, [], "reading_id", chunk_rows,
                                      columns=("reading_id", "sensor_id", "ts", "vc"))
    lateness.max_time_before(df, "reading_id", "ts", chunking).createOrReplaceTempView(
        "tumble_report_input")
    spark.sql(TUMBLE_TABLE_DDL)
    return spark.sql(TUMBLE_REPORT_QUERY)


SQL_TUMBLE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
a AS (SELECT *, (ts // 1000) AS tsec,
             max(ts // 1000) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prev_sec FROM r)
SELECT sensor_id AS id, make_timestamp((tsec // 60) * 60 * 1000000) AS w_start,
       make_timestamp(((tsec // 60) * 60 + 60) * 1000000) AS w_end, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM a WHERE prev_sec IS NULL OR prev_sec - 5 < (tsec // 60) * 60 + 60
GROUP BY sensor_id, tsec // 60
"""
