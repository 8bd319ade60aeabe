"""OVER-window aggregates per sensor in event-time order (``ts``, then ``reading_id``).

Event order differs from arrival order: readings arrive late. The jobs chunk
each sensor's time axis (``plans.ordered``) so a hot sensor's window runs in
many tasks; frames that reach back across a chunk edge get the rows they
need as context copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import ordered
from ..plans.ordered import CHUNK, Running
from .common import clustered_readings

KEYS = ["sensor_id"]
EVENT_ORDER = ["ts", "reading_id"]
COLUMNS = ("reading_id", "sensor_id", "ts", "vc")
def _vc_long():
    return F.col("vc").cast("long")


def over_unbounded_rows(spark: SparkSession, base_dir: str,
                        chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cumulative level sum per sensor in event-time order; equal times split by id."""
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, columns=COLUMNS)
    out = ordered.running(df, KEYS, EVENT_ORDER, chunking, [Running("sum_vc", "sum", _vc_long())])
    return out.select("reading_id", "sensor_id", "ts", "vc", "sum_vc")


OVER_UNBOUNDED_ROWS_SQL = """
SELECT reading_id, sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id
                          ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sum_vc
FROM (SELECT DISTINCT * FROM water_readings)
"""


def over_unbounded_range(spark: SparkSession, base_dir: str,
                         chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cumulative level sum per sensor by event time; readings with equal time share it.

    Inside a chunk a RANGE frame gives peers one result; earlier chunks hold
    only strictly earlier times, so their totals add on unchanged.
    """
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, columns=COLUMNS)
    local = ordered.with_chunk(df, KEYS, chunking)
    w = (Window.partitionBy(*KEYS, CHUNK).orderBy("ts")
         .rangeBetween(Window.unboundedPreceding, 0))
    local = local.withColumn("sum_vc", F.sum(_vc_long()).over(w))
    if not chunking.single:
        totals = ordered.with_chunk(df, KEYS, chunking).groupBy(*KEYS, CHUNK).agg(
            F.sum(_vc_long()).alias("_t"))
        earlier = totals.select(*KEYS, CHUNK, F.sum("_t").over(
            Window.partitionBy(*KEYS).orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_e"))
        local = ordered.join_back(local, earlier, KEYS, chunking).withColumn(
            "sum_vc", F.when(F.col("_e").isNull(), F.col("sum_vc"))
            .when(F.col("sum_vc").isNull(), F.col("_e")).otherwise(F.col("_e") + F.col("sum_vc")))
    return local.select("reading_id", "sensor_id", "ts", "vc", "sum_vc")


OVER_UNBOUNDED_RANGE_SQL = """
SELECT reading_id, sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM (SELECT DISTINCT * FROM water_readings)
"""


def over_time_range(spark: SparkSession, base_dir: str, reach_ms: int = 3000,
                    chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, the level sum over the event-time span ``[ts - 3 s, ts]``, ends included."""
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, columns=COLUMNS)
    ctx = ordered.with_time_context(df, KEYS, "ts", chunking, reach_ms)
    w = Window.partitionBy(*KEYS, CHUNK).orderBy("ts").rangeBetween(-reach_ms, 0)
    return (ctx.withColumn("sum_3s", F.sum(_vc_long()).over(w)).where(~F.col("_ctx"))
            .select("reading_id", "sensor_id", "ts", "sum_3s"))


OVER_TIME_RANGE_SQL = """
SELECT reading_id, sensor_id, ts,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts
                          RANGE BETWEEN 3000 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_3s
FROM (SELECT DISTINCT * FROM water_readings)
"""


def over_last_rows(spark: SparkSession, base_dir: str,
                   chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sensor, the level sum of each reading and the two before it in event order."""
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, columns=COLUMNS)
    ctx = ordered.with_context(df, KEYS, EVENT_ORDER, chunking, before=2)
    w = Window.partitionBy(*KEYS, CHUNK).orderBy(*EVENT_ORDER).rowsBetween(-2, 0)
    return (ctx.withColumn("sum_3", F.sum(_vc_long()).over(w)).where(~F.col("_ctx"))
            .select("reading_id", "sensor_id", "ts", "sum_3"))


OVER_LAST_ROWS_SQL = """
SELECT reading_id, sensor_id, ts,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_3
FROM (SELECT DISTINCT * FROM water_readings)
"""

#: The named-window query in Spark SQL. Rows are partitioned by sensor and
#: event-time chunk; each chunk carries a copy of the reading just before it
#: (``_ctx``) so the one-row-back frame is exact at chunk edges.
NAMED_WINDOW_QUERY = """
SELECT reading_id, sensor_id, ts, cnt_vc, sum_vc FROM (
  SELECT _ctx, reading_id, sensor_id, ts, count(vc) OVER w AS cnt_vc,
         sum(CAST(vc AS BIGINT)) OVER w AS sum_vc
  FROM {readings}
  WINDOW w AS (PARTITION BY sensor_id, _chunk ORDER BY ts, reading_id
               ROWS BETWEEN 1 PRECEDING AND CURRENT ROW))
WHERE NOT _ctx
"""


def over_named_window(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Count and sum of levels over one named window: each reading and the one before it.

    The window is declared once in a SQL ``WINDOW`` clause and shared by both
    aggregates, so Spark evaluates them in one window operator.
    """
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, columns=COLUMNS)
    ctx = ordered.with_context(df, KEYS, EVENT_ORDER, chunking, before=1)
    return spark.sql(NAMED_WINDOW_QUERY, readings=ctx.select(
        "reading_id", "sensor_id", "ts", "vc", CHUNK, "_ctx"))


OVER_NAMED_WINDOW_SQL = """
SELECT reading_id, sensor_id, ts, count(vc) OVER w AS cnt_vc,
       CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
FROM (SELECT DISTINCT * FROM water_readings)
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""
