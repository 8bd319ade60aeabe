"""Operational reports on the monitoring data: gauge outages, probe-gauge drift
and ingest errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_dropping_trailing
from ..plans import ordered
from ..plans.ordered import Running
from ..sources import tables
from ..sources.lines import integer_field
from .common import clustered_readings
from .joins import paired_window_join

#: A gap between consecutive readings longer than this is an outage.
SILENCE_MS = 10 * 60 * 1000


def sensor_silence_report(spark: SparkSession, base_dir: str, silence_ms: int = SILENCE_MS,
                          chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, every gap between consecutive readings (event order) longer than 10 minutes.

    The previous reading's time comes from a chunked scan, so a hot sensor
    is handled by many tasks.
    """
    df, chunking = clustered_readings(spark, base_dir, ["sensor_id"], "ts", chunk_rows,
                                      columns=("reading_id", "sensor_id", "ts"))
    prev = ordered.running(df, ["sensor_id"], ["ts", "reading_id"], chunking,
                           [Running("_prev", "last", F.col("ts"))], inclusive=False)
    gap = F.col("ts") - F.col("_prev")
    return (prev.where(gap > silence_ms)
            .select("sensor_id", F.timestamp_millis("_prev").alias("gap_start"),
                    F.timestamp_millis("ts").alias("gap_end"), gap.alias("gap_ms")))


SENSOR_SILENCE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
p AS (SELECT sensor_id, ts, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS prev FROM r)
SELECT sensor_id, make_timestamp(prev * 1000) AS gap_start, make_timestamp(ts * 1000) AS gap_end,
       ts - prev AS gap_ms
FROM p WHERE ts - prev > 600000
"""


def probe_gauge_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour, how far probe levels sit from gauge levels read in the same 5 s window.

    ``pairs`` counts the gauge-probe pairs with both levels measured (neither
    missing nor the fault code -999) and ``mean_diff`` is the mean of probe
    minus gauge level over them.
    """
    pairs = paired_window_join(spark, base_dir).where((F.col("reading_vc") != -999) & (F.col("probe_vc") != -999))
    hour = F.window("window_start", "1 hour").start
    return (pairs.groupBy("sensor_id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.col("probe_vc") - F.col("reading_vc")).alias("mean_diff")))


PROBE_GAUGE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(floor(epoch_us(ingested_at) / 5000000.0) AS BIGINT) AS w
           FROM water_readings),
p AS (SELECT *, CAST(floor(epoch_us(ingested_at) / 5000000.0) AS BIGINT) AS w FROM probe_readings)
SELECT r.sensor_id, make_timestamp(CAST(floor(r.w * 5000000 / 3600000000.0) AS BIGINT) * 3600000000)
         AS hour_start,
       count(*) AS pairs, CAST(avg(p.vc - r.vc) AS DOUBLE) AS mean_diff
FROM r JOIN p ON r.sensor_id = p.sensor_id AND r.w = p.w
WHERE r.vc <> -999 AND p.vc <> -999
GROUP BY 1, 2
"""


def ingest_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and hour of receipt, rejected lines counted by the first rule they break.

    Reasons, in the order checked: ``field_count`` (not three fields after
    dropping trailing empty ones), ``empty_id``, ``bad_ts``, ``bad_vc``.
    """
    lines = tables.reading_lines(spark, base_dir).withColumn("_f", split_dropping_trailing("line", ","))
    f = [F.try_element_at("_f", F.lit(i)) for i in (1, 2, 3)]
    reason = (F.when(F.size("_f") != 3, "field_count").when(f[0] == "", "empty_id")
              .when(integer_field(f[1], "bigint").isNull(), "bad_ts")
              .when(integer_field(f[2], "int").isNull(), "bad_vc"))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("channel", F.window("received_at", "1 hour").start.alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


INGEST_ERROR_SUMMARY_SQL = """
WITH l AS (SELECT *, CASE WHEN line = '' THEN ['']
                          WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ','), ',') END AS f FROM reading_lines),
c AS (SELECT channel, received_at,
             CASE WHEN len(f) <> 3 THEN 'field_count'
                  WHEN f[1] = '' THEN 'empty_id'
                  WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
                    THEN 'bad_ts'
                  WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL
                    THEN 'bad_vc' END AS reason FROM l)
SELECT channel, make_timestamp(CAST(floor(epoch_us(received_at) / 3600000000.0) AS BIGINT) * 3600000000)
         AS hour_start, reason, count(*) AS lines
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
