"""Row-level jobs on the readings: maps, filters, keyed handlers, side outputs,
unions and connected streams, time columns, literal rule joins, SQL on frames
and views, and user functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import udfs
from ..functions.text import split_dropping_trailing
from ..functions.time import with_event_time, with_processing_time
from ..operators import transforms
from ..plans.broadcast import small_side
from ..sources import tables
from .common import READING_FIELDS, readings


def _vc_long():
    return F.col("vc").cast("long")


def map_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row in, one row out: the square of each reading's level, as a 64-bit integer."""
    return readings(spark, base_dir, ("reading_id", "sensor_id", "vc")).select(
        "reading_id", "sensor_id", (_vc_long() * _vc_long()).alias("vc_sq"))


MAP_ROWS_SQL = """
SELECT reading_id, sensor_id, CAST(vc AS BIGINT) * vc AS vc_sq FROM (SELECT DISTINCT * FROM water_readings)
"""


class _Squarer:
    """A per-task resource: holds its state from open to close (a stand-in for a client)."""

    def __init__(self):
        self.open = True
        self.rows = 0

    def square(self, batch: pd.DataFrame) -> pd.DataFrame:
        if not self.open:
            raise RuntimeError("resource used after close")
        self.rows += len(batch)
        vc = batch["vc"].astype("Int64")
        return pd.DataFrame({"reading_id": batch["reading_id"], "sensor_id": batch["sensor_id"],
                             "vc_sq": vc * vc})

    def close(self):
        self.open = False


def map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row map with a resource opened once per task and closed after its last row."""
    schema = T.StructType([T.StructField("reading_id", T.LongType()),
                           T.StructField("sensor_id", T.StringType()),
                           T.StructField("vc_sq", T.LongType())])
    return transforms.map_with_resource(
        readings(spark, base_dir, ("reading_id", "sensor_id", "vc")), schema,
        _Squarer, lambda r, b: r.square(b), lambda r: r.close())


MAP_WITH_SETUP_SQL = MAP_ROWS_SQL


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row in, two out: the square and the cube of each non-null level."""
    powers = F.array(F.struct(F.lit(2).alias("power"), (_vc_long() * _vc_long()).alias("value")),
                     F.struct(F.lit(3).alias("power"), (_vc_long() * _vc_long() * _vc_long()).alias("value")))
    return (readings(spark, base_dir, ("reading_id", "vc")).where(F.col("vc").isNotNull())
            .select("reading_id", F.inline(powers)))


FLAT_MAP_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc IS NOT NULL)
SELECT reading_id, 2 AS power, CAST(vc AS BIGINT) * vc AS value FROM r
UNION ALL SELECT reading_id, 3, CAST(vc AS BIGINT) * vc * vc FROM r
"""


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the readings whose level is even."""
    return (readings(spark, base_dir, READING_FIELDS)
            .where(F.pmod(F.col("vc"), F.lit(2)) == 0)
            .select("reading_id", "sensor_id", "ts", "vc"))


FILTER_ROWS_SQL = """
SELECT reading_id, sensor_id, ts, vc FROM (SELECT DISTINCT * FROM water_readings) WHERE vc % 2 = 0
"""


def process_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-row handler that sees the key each reading is grouped under.

    Grouping by a key only decides placement; a per-row handler needs no
    shuffle, so the key is carried as a column and the output does not
    depend on how keys are spread over tasks.
    """
    return readings(spark, base_dir, READING_FIELDS).select(
        F.col("sensor_id").alias("current_key"), "reading_id", "ts", "vc")


PROCESS_KEYED_SQL = """
SELECT sensor_id AS current_key, reading_id, ts, vc FROM (SELECT DISTINCT * FROM water_readings)
"""


def side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading on the main output; readings with level above 5 also on the side output."""
    return transforms.tag_outputs(readings(spark, base_dir, ("reading_id", "sensor_id", "vc")),
                                  ["reading_id", "sensor_id", "vc"],
                                  F.col("vc") > 5)


SIDE_OUTPUT_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings)
SELECT 'main' AS output, reading_id, sensor_id, vc FROM r
UNION ALL SELECT 'side', reading_id, sensor_id, vc FROM r WHERE vc > 5
"""


def redistribute(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Every reading, repeats included, spread evenly over exactly ``n`` partitions."""
    return transforms.redistribute(tables.water_readings(spark, base_dir), n)


REDISTRIBUTE_SQL = "SELECT * FROM water_readings"


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauge and probe readings merged into one stream of id, ts, vc, duplicates kept."""
    gauge = tables.water_readings(spark, base_dir).select(
        F.lit("gauge").alias("source"), F.col("reading_id").alias("row_id"), "sensor_id", "ts", "vc")
    probe = tables.probe_readings(spark, base_dir).select(
        F.lit("probe").alias("source"), F.col("probe_id").alias("row_id"), "sensor_id", "ts", "vc")
    return gauge.unionByName(probe)


UNION_ALL_SQL = """
SELECT 'gauge' AS source, reading_id AS row_id, sensor_id, ts, vc FROM water_readings
UNION ALL SELECT 'probe', probe_id, sensor_id, ts, vc FROM probe_readings
"""


def connect_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and switch commands carried together, each side recoverable."""
    return transforms.connect(tables.water_readings(spark, base_dir),
                              tables.switch_commands(spark, base_dir),
                              "reading", "command", "reading", "command")


CONNECT_STREAMS_SQL = """
SELECT 'reading' AS side, {'reading_id': reading_id, 'sensor_id': sensor_id, 'ts': ts, 'vc': vc,
        'ingested_at': ingested_at} AS reading, NULL AS command FROM water_readings
UNION ALL
SELECT 'command', NULL, {'command_id': command_id, 'issued_at': issued_at, 'name': name,
        'value': value} FROM switch_commands
"""


def co_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """One handler per side of readings and commands, both emitting (side, id, label, level, note)."""
    def on_reading(df: DataFrame) -> DataFrame:
        return df.select(F.lit("reading").alias("side"), F.col("reading_id").alias("id"),
                         F.col("sensor_id").alias("label"), F.col("vc").alias("level"),
                         F.lit(None).cast("string").alias("note"))

    def on_command(df: DataFrame) -> DataFrame:
        return df.select(F.lit("command").alias("side"), F.col("command_id").alias("id"),
                         F.col("name").alias("label"), F.lit(None).cast("int").alias("level"),
                         F.col("value").alias("note"))

    return transforms.co_process(readings(spark, base_dir, ("reading_id", "sensor_id", "vc")),
                                 tables.switch_commands(spark, base_dir),
                                 on_reading, on_command)


CO_PROCESS_SQL = """
SELECT 'reading' AS side, reading_id AS id, sensor_id AS label, vc AS level, CAST(NULL AS VARCHAR) AS note
FROM (SELECT DISTINCT * FROM water_readings)
UNION ALL SELECT 'command', command_id, name, NULL, value FROM switch_commands
"""


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with an event-time timestamp from its epoch-millisecond ``ts``."""
    return with_event_time(tables.water_readings(spark, base_dir).select(
        "reading_id", "sensor_id", "ts", "vc"), "ts", unit="ms")


EVENT_TIME_SQL = """
SELECT reading_id, sensor_id, ts, vc, make_timestamp(ts * 1000) AS event_time FROM water_readings
"""


def processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the wall-clock time at which it is handled."""
    return with_processing_time(tables.water_readings(spark, base_dir).select(
        "reading_id", "sensor_id", "ts", "vc"))


#: Alert limits per sensor, written as literals in the job (sensor_id, limit_vc).
ALERT_LIMITS = [("sensor_1", 300), ("sensor_2", 250), ("sensor_3", 200)]


def literal_rules_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings above the literal alert limit of their sensor.

    The rule table is three literal rows, so broadcasting it is safe by
    construction and the readings are never shuffled for the join.
    """
    rules = spark.createDataFrame(ALERT_LIMITS, "sensor_id string, limit_vc int")
    df = readings(spark, base_dir, READING_FIELDS)
    return (df.join(small_side(rules, max_rows=len(ALERT_LIMITS)), "sensor_id")
            .where(F.col("vc") > F.col("limit_vc"))
            .select("reading_id", "sensor_id", "ts", "vc", "limit_vc"))


LITERAL_RULES_JOIN_SQL = """
SELECT r.reading_id, r.sensor_id, r.ts, r.vc, l.limit_vc
FROM (SELECT DISTINCT * FROM water_readings) r
JOIN (VALUES ('sensor_1', 300), ('sensor_2', 250), ('sensor_3', 200)) l(sensor_id, limit_vc)
  ON r.sensor_id = l.sensor_id
WHERE r.vc > l.limit_vc
"""

#: SQL run directly on an unregistered frame, bound as ``{readings}``.
SENSOR_1_QUERY = """
SELECT reading_id, sensor_id AS id, ts, vc FROM {readings}
WHERE sensor_id = 'sensor_1' AND vc >= 20
"""


def sql_on_dataframe(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL on an unregistered readings frame: sensor_1 readings with level at least 20."""
    return spark.sql(SENSOR_1_QUERY, readings=tables.water_readings(spark, base_dir))


SQL_ON_DATAFRAME_SQL = """
SELECT reading_id, sensor_id AS id, ts, vc FROM water_readings WHERE sensor_id = 'sensor_1' AND vc >= 20
"""

#: Count and level sum per sensor over the session view ``sensor``.
SENSOR_VIEW_QUERY = """
SELECT sensor_id AS id, count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS sum_vc FROM sensor GROUP BY sensor_id
"""


def sql_on_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings registered as the session view ``sensor`` and summarised in SQL."""
    tables.water_readings(spark, base_dir).createOrReplaceTempView("sensor")
    return spark.sql(SENSOR_VIEW_QUERY)


SQL_ON_VIEW_SQL = """
SELECT sensor_id AS id, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc FROM water_readings GROUP BY sensor_id
"""

#: The lateral join in SQL, through the registered table function.
LATERAL_QUERY = """
SELECT r.reading_id, p.pos, p.word, r.vc FROM {readings} r, LATERAL id_pieces(r.sensor_id) p
"""


def lateral_split_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading joined with the pieces of its sensor id split on underscores."""
    udfs.register_id_pieces(spark)
    return spark.sql(LATERAL_QUERY, readings=readings(spark, base_dir, ("reading_id", "sensor_id", "vc")))


def lateral_split_inline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows as ``lateral_split_join`` with the split called inline."""
    return (readings(spark, base_dir, ("reading_id", "sensor_id", "vc"))
            .select("reading_id", "vc", F.posexplode(split_dropping_trailing("sensor_id", "_")))
            .select("reading_id", F.col("pos").cast("int").alias("pos"),
                    F.col("col").alias("word"), "vc"))


LATERAL_SPLIT_JOIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
p AS (SELECT reading_id, vc, CASE WHEN sensor_id = '' THEN ['']
                                  WHEN rtrim(sensor_id, '_') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(sensor_id, '_'), '_') END AS pieces FROM r)
SELECT reading_id, CAST(i - 1 AS INT) AS pos, pieces[i] AS word, vc
FROM p, range(1, len(pieces) + 1) t(i)
"""


def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The length of each reading's sensor id from a registered scalar function (SQL form)."""
    udfs.register_id_length(spark)
    return spark.sql("SELECT reading_id, sensor_id, id_len(sensor_id) AS id_len FROM {r}",
                     r=readings(spark, base_dir, ("reading_id", "sensor_id")))


def udf_scalar_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows as ``udf_scalar``, calling the function by its registered name."""
    name = udfs.register_id_length(spark)
    return readings(spark, base_dir, ("reading_id", "sensor_id")).select("reading_id", "sensor_id",
                                            F.call_function(name, F.col("sensor_id")).alias("id_len"))


UDF_SCALAR_SQL = """
SELECT reading_id, sensor_id, CAST(length(sensor_id) AS INT) AS id_len FROM (SELECT DISTINCT * FROM water_readings)
"""

#: Mean level per sensor in SQL: Spark's partial aggregates build (sum, count)
#: accumulators per sensor and task, and the registered aggregate merges them.
MEAN_LEVEL_QUERY = """
SELECT sensor_id, mean_level(_sum, _cnt) AS avg_vc FROM {partials} GROUP BY sensor_id
"""


def udaf_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor from a registered, mergeable user aggregate."""
    udfs.register_mean_level(spark)
    levels = readings(spark, base_dir, ("reading_id", "sensor_id", "vc"))
    partials = udfs.partial_means(levels, ["sensor_id"], "vc")
    return spark.sql(MEAN_LEVEL_QUERY, partials=partials)


UDAF_AVERAGE_SQL = """
SELECT sensor_id, CAST(avg(vc) AS DOUBLE) AS avg_vc FROM (SELECT DISTINCT * FROM water_readings) GROUP BY sensor_id
"""


def reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with re-delivered copies removed: one row per reading_id, columns unchanged."""
    return readings(spark, base_dir)


READING_DEDUP_SQL = "SELECT DISTINCT * FROM water_readings"
