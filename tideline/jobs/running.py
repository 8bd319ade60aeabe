"""Running aggregates per sensor in arrival order, changelogs, alerts on jumps,
first-seen deduplication and keyed group aggregates.

Arrival order is ``reading_id``. Every running job is a chunked scan
(``plans.ordered``): the hot sensor is cut into chunks of bounded size that
run in parallel and are stitched together through a small per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking
from ..plans import ordered
from ..plans.ordered import Running
from .common import READING_FIELDS, clustered_readings, readings

KEYS = ["sensor_id"]
ORDER = ["reading_id"]
READING_COLUMNS = ("reading_id", "sensor_id", "ts", "vc")
def _vc_long():
    return F.col("vc").cast("long")


def _scan(spark, base_dir, chunk_rows, aggs, inclusive=True, where=None):
    df, chunking = clustered_readings(spark, base_dir, KEYS, "reading_id", chunk_rows,
                                      columns=READING_COLUMNS, where=where)
    return ordered.running(df, KEYS, ORDER, chunking, aggs, inclusive=inclusive)


def running_sum(spark: SparkSession, base_dir: str,
                chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running level sum per sensor, carrying the sensor's first-arriving timestamp."""
    out = _scan(spark, base_dir, chunk_rows, [
        Running("first_ts", "first", F.col("ts")),
        Running("sum_vc", "sum", _vc_long())])
    return out.select("reading_id", "sensor_id", "first_ts", "sum_vc")


_RUN_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT {cols} FROM r
WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING)
"""

RUNNING_SUM_SQL = _RUN_SQL.format(cols="reading_id, sensor_id, first(ts) OVER w AS first_ts, "
                                       "CAST(sum(vc) OVER w AS BIGINT) AS sum_vc")


def running_min_max(spark: SparkSession, base_dir: str,
                    chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lowest and highest level so far per sensor, carrying the first timestamp."""
    out = _scan(spark, base_dir, chunk_rows, [
        Running("first_ts", "first", F.col("ts")),
        Running("min_vc", "min", F.col("vc")),
        Running("max_vc", "max", F.col("vc"))])
    return out.select("reading_id", "sensor_id", "first_ts", "min_vc", "max_vc")


RUNNING_MIN_MAX_SQL = _RUN_SQL.format(
    cols="reading_id, sensor_id, first(ts) OVER w AS first_ts, min(vc) OVER w AS min_vc, "
         "max(vc) OVER w AS max_vc")


def running_extreme_row(spark: SparkSession, base_dir: str,
                        chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The whole reading with the highest level so far per sensor; ties go to the latest.

    Rows compare as structs ``(vc, reading_id, ts)``: the level first, then
    arrival, so an equal level arriving later wins. Null levels never compete.
    """
    best = F.when(F.col("vc").isNotNull(), F.struct(
        F.col("vc").alias("v"), F.col("reading_id").alias("id"), F.col("ts").alias("t")))
    out = _scan(spark, base_dir, chunk_rows, [Running("_best", "max", best)])
    return out.select("reading_id", "sensor_id", F.col("_best.id").alias("max_reading_id"),
                      F.col("_best.t").alias("max_ts"), F.col("_best.v").alias("max_vc"))


RUNNING_EXTREME_ROW_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
b AS (SELECT reading_id, sensor_id,
             max(CASE WHEN vc IS NOT NULL THEN {'v': vc, 'id': reading_id, 't': ts} END)
               OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS best
      FROM r)
SELECT reading_id, sensor_id, best.id AS max_reading_id, best.t AS max_ts, best.v AS max_vc FROM b
"""


def running_total_latest(spark: SparkSession, base_dir: str,
                         chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running level sum per sensor carried on each reading's own timestamp."""
    out = _scan(spark, base_dir, chunk_rows, [Running("sum_vc", "sum", _vc_long())])
    return out.select("reading_id", "sensor_id", "ts", "sum_vc")


RUNNING_TOTAL_LATEST_SQL = _RUN_SQL.format(
    cols="reading_id, sensor_id, ts, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc")


def running_average(spark: SparkSession, base_dir: str,
                    chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Mean level so far per sensor, from a running (sum, count) pair."""
    out = _scan(spark, base_dir, chunk_rows, [Running("_s", "sum", _vc_long()),
                                              Running("_n", "count", F.col("vc"))])
    return out.select("reading_id", "sensor_id",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_vc"))


RUNNING_AVERAGE_SQL = _RUN_SQL.format(
    cols="reading_id, sensor_id, CAST(avg(vc) OVER w AS DOUBLE) AS avg_vc")


def running_top_n(spark: SparkSession, base_dir: str, n: int = 3,
                  chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The three highest levels so far per sensor, descending, repeats kept."""
    df, chunking = clustered_readings(spark, base_dir, KEYS, "reading_id", chunk_rows,
                                      columns=("reading_id", "sensor_id", "vc"))
    out = ranking.running_top_n(df, KEYS, "reading_id", "vc", n, chunking, out=f"top{n}")
    return out.select("reading_id", "sensor_id", f"top{n}")


RUNNING_TOP_N_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT reading_id, sensor_id,
       coalesce(list_slice(list_reverse(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL)
         OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING))), 1, 3),
         []::INT[]) AS top3
FROM r
"""


def top_n_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest levels per sensor with ranks 1 and 2 (repeats fill both ranks)."""
    return ranking.top_n_ranked(readings(spark, base_dir, READING_FIELDS), KEYS, "vc", 2)


TOP_N_RANKED_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
k AS (SELECT sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC) AS rnk
      FROM r WHERE vc IS NOT NULL)
SELECT sensor_id, CAST(rnk AS INT) AS rank, vc FROM k WHERE rnk <= 2
"""


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor over readings with level at least 20."""
    return (readings(spark, base_dir, READING_FIELDS).where(F.col("vc") >= 20)
            .groupBy(F.col("sensor_id").alias("id")).agg(F.sum(_vc_long()).alias("sum_vc")))


GROUP_SUM_SQL = """
SELECT sensor_id AS id, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT DISTINCT * FROM water_readings) WHERE vc >= 20 GROUP BY sensor_id
"""


def retract_changelog(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Changelog of ``group_sum`` in arrival order: retract the old sum, add the new one.

    A running sum gives each counted reading its new sum; the old one is the
    new minus the reading's own level, and exists unless this is the
    sensor's first counted reading.
    """
    out = _scan(spark, base_dir, chunk_rows, [Running("_sum", "sum", _vc_long()),
                                              Running("_n", "count", F.lit(1))],
                where=F.col("vc") >= 20)
    changes = F.array(
        F.when(F.col("_n") > 1, F.struct(F.lit(False).alias("is_add"),
                                          (F.col("_sum") - _vc_long()).alias("sum_vc"))),
        F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("sum_vc")))
    return (out.select("reading_id", F.col("sensor_id").alias("id"),
                       F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
            .select("reading_id", "c.is_add", "id", "c.sum_vc"))


RETRACT_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc >= 20),
s AS (SELECT reading_id, sensor_id, vc,
             sum(vc) OVER w AS s, row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING))
SELECT reading_id, true AS is_add, sensor_id AS id, CAST(s AS BIGINT) AS sum_vc FROM s
UNION ALL
SELECT reading_id, false AS is_add, sensor_id AS id, CAST(s - vc AS BIGINT) AS sum_vc FROM s WHERE n > 1
"""


def jump_alert(spark: SparkSession, base_dir: str,
               chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Alert when a sensor's level moves by at least 10 from its previous level (first vs 0)."""
    out = _scan(spark, base_dir, chunk_rows, [Running("_prev", "last", F.col("vc"))],
                inclusive=False, where=F.col("vc").isNotNull())
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    return (out.where(F.abs(F.col("vc").cast("long") - prev) >= 10)
            .select("reading_id", "sensor_id", "vc", prev.cast("int").alias("prev_vc")))


JUMP_ALERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc IS NOT NULL),
p AS (SELECT reading_id, sensor_id, vc,
             coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY reading_id), 0) AS prev_vc
      FROM r)
SELECT reading_id, sensor_id, vc, CAST(prev_vc AS INT) AS prev_vc FROM p
WHERE abs(CAST(vc AS BIGINT) - prev_vc) >= 10
"""


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-arriving reading of each (sensor, level) pair; null levels form one pair.

    ``min_by`` is a partial aggregate, so copies and repeats collapse inside
    each task before the shuffle and a hot pair costs one row per task.
    """
    first = F.min_by(F.struct("reading_id", "ts"), F.col("reading_id"))
    return (readings(spark, base_dir, READING_FIELDS).groupBy("sensor_id", "vc").agg(first.alias("f"))
            .select("sensor_id", "vc", "f.reading_id", "f.ts"))


DEDUP_FIRST_SQL = """
SELECT sensor_id, vc, min(reading_id) AS reading_id, arg_min(ts, reading_id) AS ts
FROM water_readings GROUP BY sensor_id, vc
"""


def parity_key_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group by a computed key, even or odd level, and count and sum per key."""
    parity = F.when(F.pmod(F.col("vc"), F.lit(2)) == 0, "even").otherwise("odd")
    return (readings(spark, base_dir, READING_FIELDS).where(F.col("vc").isNotNull())
            .groupBy(parity.alias("parity"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum(_vc_long()).alias("total")))


PARITY_KEY_SUM_SQL = """
SELECT CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM water_readings) WHERE vc IS NOT NULL GROUP BY 1
"""
