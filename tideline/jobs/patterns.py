"""Sequence patterns over each sensor's readings in event order (``ts``, ``reading_id``).

Stages used by the jobs: a *surge* is a level of at least 500, a *fault* a
missing level or the fault code -999, a *high* reading a level of at least
400. Each job reports every overlapping match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import patterns
from ..plans import ordered
from .common import READING_FIELDS, clustered_readings, readings

KEYS = ["sensor_id"]
ORDER = ["ts", "reading_id"]


def surge():
    """A surge: a level of at least 500 (a missing level is none)."""
    return F.col("vc") >= 500


def fault():
    """A fault: a missing level or the fault code -999."""
    return F.col("vc").isNull() | (F.col("vc") == -999)


def high():
    """A high reading: a level of at least 400."""
    return F.col("vc") >= 400


def row():
    """The reading fields a match reports."""
    return F.struct(F.col("reading_id").alias("id"), F.col("ts").alias("ts"), F.col("vc").alias("vc"))


#: Shared DuckDB prelude: distinct readings numbered in event order per sensor.
_R = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
o AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS pos,
             vc >= 500 AS surge, (vc IS NULL OR vc = -999) AS fault FROM r),
s AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS spos
      FROM o WHERE surge)
"""


def _prepared(spark, base_dir, chunk_rows):
    return clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows,
                              columns=("reading_id", "sensor_id", "ts", "vc"))


def match_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every surge reading is one match."""
    return (readings(spark, base_dir, READING_FIELDS).where(surge())
            .select("sensor_id", "reading_id", "ts", "vc"))


MATCH_SINGLE_SQL = _R + "SELECT sensor_id, reading_id, ts, vc FROM o WHERE surge"


def match_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-stage pattern with a combined condition: (surge and sensor_1) or the fault code."""
    cond = (surge() & (F.col("sensor_id") == "sensor_1")) | (F.col("vc") == -999)
    return (readings(spark, base_dir, READING_FIELDS).where(F.coalesce(cond, F.lit(False)))
            .select("sensor_id", "reading_id", "ts", "vc"))


MATCH_COMBINED_SQL = _R + """SELECT sensor_id, reading_id, ts, vc FROM o
WHERE (vc >= 500 AND sensor_id = 'sensor_1') OR vc = -999"""


def match_iterative(spark: SparkSession, base_dir: str,
                    chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Two surges where the second, the first later surge above the first, reads the first's level."""
    surges = (readings(spark, base_dir, READING_FIELDS).where(surge())
              .select("sensor_id", "reading_id", "ts", "vc"))
    chunking = ordered.plan_chunks(surges, "ts", chunk_rows)
    out = patterns.first_later_exceeding(surges, KEYS, ORDER, "vc", "reading_id", chunking)
    return out.select("sensor_id", F.col("reading_id").alias("first_id"), "second_id",
                      F.col("vc").alias("first_vc"), F.col("second_value").alias("second_vc"))


MATCH_ITERATIVE_SQL = _R + """
SELECT a.sensor_id, a.reading_id AS first_id, arg_min(b.reading_id, b.spos) AS second_id,
       a.vc AS first_vc, arg_min(b.vc, b.spos) AS second_vc
FROM s a JOIN s b ON a.sensor_id = b.sensor_id AND b.spos > a.spos AND b.vc > a.vc
GROUP BY a.sensor_id, a.reading_id, a.vc
"""


def match_times(spark: SparkSession, base_dir: str,
                chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Exactly two surges, other readings allowed in between: each surge and the next surge."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.with_next(df.where(surge()), KEYS, ORDER, chunking, row(), k=1)
    return (out.where(F.size("nxt") == 1)
            .select("sensor_id", F.col("reading_id").alias("first_id"),
                    F.try_element_at("nxt", F.lit(1))["id"].alias("second_id")))


MATCH_TIMES_SQL = _R + """
SELECT a.sensor_id, a.reading_id AS first_id, b.reading_id AS second_id
FROM s a JOIN s b ON a.sensor_id = b.sensor_id AND b.spos = a.spos + 1
"""


def match_times_range(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Two to four successive surges, every length from every start."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.with_next(df.where(surge()), KEYS, ORDER, chunking, row(), k=3)
    runs = patterns.expand_runs(F.col("reading_id"), F.transform("nxt", lambda r: r["id"]), 2, 4)
    return (out.select("sensor_id", F.col("reading_id").alias("first_id"),
                       F.explode(runs).alias("m"))
            .select("sensor_id", "first_id", "m.n", "m.ids"))


_RUNS_SQL = """
SELECT a.sensor_id, a.reading_id AS first_id, CAST(count(*) AS INT) AS n,
       list(x.reading_id ORDER BY x.spos) AS ids
FROM s a JOIN s b ON a.sensor_id = b.sensor_id AND b.spos > a.spos {pair}
JOIN s x ON x.sensor_id = a.sensor_id AND x.spos BETWEEN a.spos AND b.spos {member}
GROUP BY a.sensor_id, a.reading_id, b.reading_id
"""

MATCH_TIMES_RANGE_SQL = _R + _RUNS_SQL.format(pair="AND b.spos <= a.spos + 3", member="")


def match_times_or_more(spark: SparkSession, base_dir: str, within_ms: int = 60000,
                        chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Two or more successive surges spanning less than a minute, every length from every start.

    The loop is open-ended, so the time bound is required: without it the
    operator refuses to run rather than truncate.
    """
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.following_within(df.where(surge()), KEYS, "ts", "reading_id", chunking, within_ms)
    runs = patterns.expand_runs(F.col("reading_id"), F.col("later"), 2, None)
    return (out.select("sensor_id", F.col("reading_id").alias("first_id"),
                       F.explode(runs).alias("m"))
            .select("sensor_id", "first_id", "m.n", "m.ids"))


MATCH_TIMES_OR_MORE_SQL = _R + _RUNS_SQL.format(pair="AND b.ts - a.ts < 60000", member="")


def match_until(spark: SparkSession, base_dir: str,
                chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Two or more successive surges, where a fault ends the loop and belongs to no match.

    A running count of faults per sensor numbers the segments between
    faults; the loop's runs are then expanded inside each segment.
    """
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    seg = ordered.running(df, KEYS, ORDER, chunking,
                          [ordered.Running("segment", "count", F.when(fault(), F.lit(1)))])
    w = (Window.partitionBy(*KEYS, "segment").orderBy(*ORDER)
         .rowsBetween(1, Window.unboundedFollowing))
    later = seg.where(surge()).withColumn("later", F.collect_list("reading_id").over(w))
    runs = patterns.expand_runs(F.col("reading_id"), F.col("later"), 2, None)
    return (later.select("sensor_id", F.col("reading_id").alias("first_id"),
                         F.explode(runs).alias("m"))
            .select("sensor_id", "first_id", "m.n", "m.ids"))


MATCH_UNTIL_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
g AS (SELECT *, count(CASE WHEN vc IS NULL OR vc = -999 THEN 1 END)
          OVER (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS seg
      FROM r),
s AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS spos
      FROM g WHERE vc >= 500)
""" + _RUNS_SQL.format(pair="AND b.seg = a.seg", member="")


def match_next(spark: SparkSession, base_dir: str,
               chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A surge directly followed by a fault (strict contiguity)."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.strict_next(df, KEYS, ORDER, chunking, surge(), fault(), row())
    return out.select("sensor_id", F.col("reading_id").alias("surge_id"),
                      F.col("nxt.id").alias("fault_id"))


_NEXT_SQL = _R + """
SELECT a.sensor_id, a.reading_id AS surge_id, b.reading_id AS {second}{extra}
FROM o a JOIN o b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1
WHERE a.surge AND {cond}
"""

MATCH_NEXT_SQL = _NEXT_SQL.format(second="fault_id", extra="", cond="b.fault")


def match_within(spark: SparkSession, base_dir: str, within_ms: int = 2000,
                 chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A surge directly followed by a fault, kept when the match spans less than 2 s."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.strict_next(df, KEYS, ORDER, chunking, surge(), fault(), row())
    span = F.col("nxt.ts") - F.col("ts")
    return (out.where(span < within_ms)
            .select("sensor_id", F.col("reading_id").alias("surge_id"),
                    F.col("nxt.id").alias("fault_id"), span.alias("span_ms")))


MATCH_WITHIN_SQL = _NEXT_SQL.format(second="fault_id", extra=", b.ts - a.ts AS span_ms",
                                    cond="b.fault AND b.ts - a.ts < 2000")


def match_not(spark: SparkSession, base_dir: str,
              chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A surge whose next reading exists and is not a fault."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.not_next(df, KEYS, ORDER, chunking, surge(), fault(), row())
    return out.select("sensor_id", F.col("reading_id").alias("surge_id"),
                      F.col("nxt.id").alias("next_id"))


MATCH_NOT_SQL = _NEXT_SQL.format(second="next_id", extra="", cond="NOT b.fault")


def match_not_followed_by(spark: SparkSession, base_dir: str,
                          chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A surge and the first normal level after it, if no fault comes before that.

    Runs over the readings of gauges in storm mode, which report every second or two.
    """
    df, chunking = clustered_readings(spark, base_dir, KEYS, "ts", chunk_rows, READING_FIELDS, table="storm_readings")
    calm = ~surge() & ~fault()
    out = patterns.not_followed_by(df, KEYS, ORDER, chunking, surge(), fault(), calm, row())
    return out.select("sensor_id", F.col("reading_id").alias("surge_id"), F.col("nxt.id").alias("normal_id"))


MATCH_NOT_FOLLOWED_BY_SQL = _R.replace("water_readings", "storm_readings") + """,
p AS (SELECT sensor_id, reading_id, surge,
             min(CASE WHEN fault THEN pos END) OVER w AS fault_pos,
             min(CASE WHEN NOT fault AND NOT surge THEN pos END) OVER w AS calm_pos
      FROM o WINDOW w AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT p.sensor_id, p.reading_id AS surge_id, o.reading_id AS normal_id
FROM p JOIN o ON o.sensor_id = p.sensor_id AND o.pos = p.calm_pos
WHERE p.surge AND (fault_pos IS NULL OR calm_pos < fault_pos)
"""


def match_consecutive(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Two surges with nothing in between: adjacent surge readings."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.strict_next(df, KEYS, ORDER, chunking, surge(), surge(), row())
    return out.select("sensor_id", F.col("reading_id").alias("first_id"),
                      F.col("nxt.id").alias("second_id"))


MATCH_CONSECUTIVE_SQL = _NEXT_SQL.format(second="second_id", extra="", cond="b.surge").replace(
    "a.reading_id AS surge_id", "a.reading_id AS first_id")


def match_followed_by(spark: SparkSession, base_dir: str,
                      chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each surge with the first later fault (relaxed contiguity)."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.followed_by(df, KEYS, ORDER, chunking, surge(), fault(), row())
    return out.select("sensor_id", F.col("reading_id").alias("surge_id"),
                      F.col("nxt.id").alias("fault_id"))


_FOLLOWED_SQL = _R + """,
f AS (SELECT a.sensor_id, a.reading_id AS surge_id, a.ts AS surge_ts, a.vc AS surge_vc,
             min(b.pos) AS fpos
      FROM o a JOIN o b ON a.sensor_id = b.sensor_id AND b.pos > a.pos AND b.fault
      WHERE a.surge GROUP BY ALL)
SELECT {cols} FROM f JOIN o b ON b.sensor_id = f.sensor_id AND b.pos = f.fpos
"""

MATCH_FOLLOWED_BY_SQL = _FOLLOWED_SQL.format(cols="f.sensor_id, surge_id, b.reading_id AS fault_id")


def match_select(spark: SparkSession, base_dir: str,
                 chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each surge-then-first-later-fault match as one summary row with times, level and delay."""
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    out = patterns.followed_by(df, KEYS, ORDER, chunking, surge(), fault(), row())
    return out.select("sensor_id", F.col("reading_id").alias("surge_id"),
                      F.col("ts").alias("surge_ts"), F.col("vc").alias("surge_vc"),
                      F.col("nxt.id").alias("fault_id"), F.col("nxt.ts").alias("fault_ts"),
                      (F.col("nxt.ts") - F.col("ts")).alias("delay_ms"))


MATCH_SELECT_SQL = _FOLLOWED_SQL.format(
    cols="f.sensor_id, surge_id, surge_ts, surge_vc, b.reading_id AS fault_id, "
         "b.ts AS fault_ts, b.ts - surge_ts AS delay_ms")


def match_followed_by_any(spark: SparkSession, base_dir: str,
                          within_ms: int = 600000) -> DataFrame:
    """Each surge with every later fault less than ten minutes after it."""
    df = readings(spark, base_dir, READING_FIELDS).select("reading_id", "sensor_id", "ts", "vc")
    pairs = patterns.band_pairs(df.where(surge()), df.where(fault()), KEYS, "ts", "reading_id",
                                within_ms)
    return pairs.select("sensor_id", F.col("a.reading_id").alias("surge_id"),
                        F.col("b.reading_id").alias("fault_id"))


MATCH_FOLLOWED_BY_ANY_SQL = _R + """
SELECT a.sensor_id, a.reading_id AS surge_id, b.reading_id AS fault_id
FROM o a JOIN o b ON a.sensor_id = b.sensor_id AND b.pos > a.pos AND b.ts - a.ts < 600000
WHERE a.surge AND b.fault
"""


def match_combinations(spark: SparkSession, base_dir: str, within_ms: int = 60000) -> DataFrame:
    """Every time-ordered pair of surges less than a minute apart."""
    surges = readings(spark, base_dir, READING_FIELDS).where(surge()).select("reading_id", "sensor_id", "ts")
    pairs = patterns.band_pairs(surges, surges, KEYS, "ts", "reading_id", within_ms)
    return pairs.select("sensor_id", F.col("a.reading_id").alias("first_id"),
                        F.col("b.reading_id").alias("second_id"))


MATCH_COMBINATIONS_SQL = _R + """
SELECT a.sensor_id, a.reading_id AS first_id, b.reading_id AS second_id
FROM s a JOIN s b ON a.sensor_id = b.sensor_id AND b.spos > a.spos AND b.ts - a.ts < 60000
"""


def match_greedy(spark: SparkSession, base_dir: str,
                 chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A greedy loop of two or three surges directly followed by a high reading.

    A reading that fits both the loop and the end goes to the loop, so a
    two-surge match is dropped when the reading after it is itself a surge.
    """
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    after = patterns.with_next(df, KEYS, ORDER, chunking, row(), k=1, name="_after")
    surges = (after.where(surge())
              .withColumn("_end", F.try_element_at("_after", F.lit(1))).drop("_after"))
    pay = F.struct(F.col("reading_id").alias("id"), F.col("_end").alias("end"))
    loops = patterns.with_next(surges, KEYS, ORDER, chunking, pay, k=2)
    n1, n2 = F.try_element_at("nxt", F.lit(1)), F.try_element_at("nxt", F.lit(2))
    two = F.when((F.size("nxt") >= 1) & (n1["end"]["vc"] >= 400) & ~(n1["end"]["vc"] >= 500),
                 F.struct(F.array("reading_id", n1["id"]).alias("loop_ids"),
                          n1["end"]["id"].alias("end_id")))
    three = F.when((F.size("nxt") >= 2) & (n2["end"]["vc"] >= 400),
                   F.struct(F.array("reading_id", n1["id"], n2["id"]).alias("loop_ids"),
                            n2["end"]["id"].alias("end_id")))
    return (loops.select("sensor_id", F.explode(F.filter(F.array(two, three),
                                                          lambda m: m.isNotNull())).alias("m"))
            .select("sensor_id", "m.loop_ids", "m.end_id"))


MATCH_GREEDY_SQL = _R + """,
e AS (SELECT a.*, b.reading_id AS end_id, b.vc AS end_vc
      FROM s a LEFT JOIN o b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1)
SELECT a.sensor_id, [a.reading_id, b.reading_id] AS loop_ids, b.end_id
FROM e a JOIN e b ON a.sensor_id = b.sensor_id AND b.spos = a.spos + 1
WHERE b.end_vc >= 400 AND NOT b.end_vc >= 500
UNION ALL
SELECT a.sensor_id, [a.reading_id, b.reading_id, c.reading_id] AS loop_ids, c.end_id
FROM e a JOIN e b ON a.sensor_id = b.sensor_id AND b.spos = a.spos + 1
JOIN e c ON a.sensor_id = c.sensor_id AND c.spos = a.spos + 2
WHERE c.end_vc >= 400
"""


def match_optional(spark: SparkSession, base_dir: str,
                   chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """An optional loop of two surges directly followed by a fault.

    The union of the pattern without the optional stage (every fault alone)
    and with it (a surge, the next surge, and a fault right after that).
    """
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    alone = df.where(fault()).select("sensor_id", F.array().cast("array<bigint>").alias("loop_ids"),
                                   F.col("reading_id").alias("end_id"))
    after = patterns.with_next(df, KEYS, ORDER, chunking, row(), k=1, name="_after")
    surges = after.where(surge()).withColumn("_end", F.try_element_at("_after", F.lit(1))).drop("_after")
    pay = F.struct(F.col("reading_id").alias("id"), F.col("_end").alias("end"))
    loops = patterns.with_next(surges, KEYS, ORDER, chunking, pay, k=1)
    n1 = F.try_element_at("nxt", F.lit(1))
    end_vc = n1["end"]["vc"]
    is_fault = n1["end"].isNotNull() & (end_vc.isNull() | (end_vc == -999))
    with_loop = (loops.where((F.size("nxt") == 1) & is_fault)
                 .select("sensor_id", F.array("reading_id", n1["id"]).alias("loop_ids"),
                         n1["end"]["id"].alias("end_id")))
    return alone.unionByName(with_loop)


MATCH_OPTIONAL_SQL = _R + """
SELECT sensor_id, []::BIGINT[] AS loop_ids, reading_id AS end_id FROM o WHERE fault
UNION ALL
SELECT a.sensor_id, [a.reading_id, b.reading_id] AS loop_ids, c.reading_id AS end_id
FROM s a JOIN s b ON a.sensor_id = b.sensor_id AND b.spos = a.spos + 1
JOIN o c ON c.sensor_id = b.sensor_id AND c.pos = b.pos + 1
WHERE c.fault
"""


def match_group(spark: SparkSession, base_dir: str,
                chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A sub-pattern (surge directly followed by a fault) repeated twice.

    Each surge-fault pair is matched with the first pair starting after its
    fault, which is the next pair in event order since a pair's fault
    directly follows its surge.
    """
    df, chunking = _prepared(spark, base_dir, chunk_rows)
    pairs = patterns.strict_next(df, KEYS, ORDER, chunking, surge(), fault(), row())
    pay = F.struct(F.col("reading_id").alias("s"), F.col("nxt.id").alias("f"))
    chained = patterns.with_next(pairs, KEYS, ORDER, chunking, pay, k=1, name="_q")
    q = F.try_element_at("_q", F.lit(1))
    return (chained.where(F.size("_q") == 1)
            .select("sensor_id", F.array("reading_id", q["s"]).alias("surge_ids"),
                    F.array(F.col("nxt.id"), q["f"]).alias("fault_ids")))


MATCH_GROUP_SQL = _R + """,
p AS (SELECT a.sensor_id, a.reading_id AS s, b.reading_id AS f,
             row_number() OVER (PARTITION BY a.sensor_id ORDER BY a.pos) AS ppos
      FROM o a JOIN o b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1
      WHERE a.surge AND b.fault)
SELECT p.sensor_id, [p.s, q.s] AS surge_ids, [p.f, q.f] AS fault_ids
FROM p JOIN p q ON p.sensor_id = q.sensor_id AND q.ppos = p.ppos + 1
"""
