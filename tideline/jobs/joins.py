"""Joins of the readings with the switch commands and with the probe readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..plans import ordered
from ..sources import tables
from .common import readings
from .levels import has_level


def switch_config_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each reading by the switch value in force when it arrived: '1', '0' or 'other'.

    Only commands named exactly ``switch`` count; a command applies from its
    own instant, and of commands at the same instant the later-issued wins.
    The commands are a small table joined as-of to every reading.
    """
    commands = (tables.switch_commands(spark, base_dir).where(F.col("name") == "switch")
                .select("issued_at", "command_id", F.col("value").alias("switch_value")))
    arrivals = readings(spark, base_dir, ("reading_id", "sensor_id", "ingested_at"))
    routed = joins.as_of_rules(arrivals, commands, "ingested_at", "issued_at",
                               ["issued_at", "command_id"], ["switch_value"])
    branch = (F.when(F.col("switch_value") == "1", "1").when(F.col("switch_value") == "0", "0")
              .otherwise("other"))
    return routed.select("reading_id", "sensor_id", "switch_value", branch.alias("branch"))


SWITCH_CONFIG_ROUTING_SQL = """
WITH r AS (SELECT DISTINCT * FROM water_readings),
c AS (SELECT * FROM switch_commands WHERE name = 'switch'),
m AS (SELECT r.reading_id, r.sensor_id, max({'t': c.issued_at, 'id': c.command_id}) AS k
      FROM r LEFT JOIN c ON c.issued_at <= r.ingested_at GROUP BY r.reading_id, r.sensor_id)
SELECT m.reading_id, m.sensor_id, c.value AS switch_value,
       CASE WHEN c.value = '1' THEN '1' WHEN c.value = '0' THEN '0' ELSE 'other' END AS branch
FROM m LEFT JOIN c ON c.command_id = m.k.id
"""


def paired_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauge and probe readings of the same sensor arriving in the same 5 s window."""
    gauge = readings(spark, base_dir, ("reading_id", "sensor_id", "ingested_at", "vc")).select(
        "sensor_id", "ingested_at", "reading_id", F.col("vc").alias("reading_vc"))
    probe = tables.probe_readings(spark, base_dir).select(
        "sensor_id", F.col("ingested_at").alias("probe_at"), "probe_id",
        F.col("vc").alias("probe_vc"))
    return joins.window_pairs(gauge, probe, ["sensor_id"], "ingested_at", "probe_at",
                              "5 seconds").select(
        "sensor_id", "window_start", "reading_id", "probe_id", "reading_vc", "probe_vc")


PAIRED_WINDOW_JOIN_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(floor(epoch_us(ingested_at) / 5000000.0) AS BIGINT) AS w FROM water_readings),
p AS (SELECT *, CAST(floor(epoch_us(ingested_at) / 5000000.0) AS BIGINT) AS w FROM probe_readings)
SELECT r.sensor_id, make_timestamp(r.w * 5000000) AS window_start, r.reading_id, p.probe_id,
       r.vc AS reading_vc, p.vc AS probe_vc
FROM r JOIN p ON r.sensor_id = p.sensor_id AND r.w = p.w
"""


#: Probe levels from here down are faults of the probe.
PROBE_FAULT = -900


def probe_gauge_check(spark: SparkSession, base_dir: str, chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each probe reading beside the level that its gauge last reported at that moment, and their difference."""
    probe = tables.probe_readings(spark, base_dir).select("probe_id", "sensor_id", "ts", F.col("vc").alias("probe_vc"))
    gauge = (tables.water_readings(spark, base_dir).where(has_level())
             .select("sensor_id", "ts", "reading_id", F.col("vc").alias("gauge_vc"), F.col("ts").alias("gauge_ts")))
    checked = joins.latest_before(probe, gauge, ["sensor_id"], "ts", ["ts", "reading_id"],
                                  ["reading_id", "gauge_vc", "gauge_ts"], chunk_rows)
    level = F.when(F.col("probe_vc") > PROBE_FAULT, F.col("probe_vc")).cast("long")
    return checked.select("probe_id", "sensor_id", "probe_vc", "reading_id", "gauge_vc",
                          (F.col("ts") - F.col("gauge_ts")).alias("age_ms"), (level - F.col("gauge_vc")).alias("diff_vc"))


PROBE_GAUGE_CHECK_SQL = """
WITH g AS (SELECT sensor_id, ts, max({'id': reading_id, 'vc': vc}) AS r FROM water_readings
           WHERE vc IS NOT NULL AND vc <> -999 GROUP BY sensor_id, ts)
SELECT p.probe_id, p.sensor_id, p.vc AS probe_vc, g.r.id AS reading_id, g.r.vc AS gauge_vc, p.ts - g.ts AS age_ms,
       CAST(CASE WHEN p.vc > -900 THEN p.vc - g.r.vc END AS BIGINT) AS diff_vc
FROM probe_readings p ASOF LEFT JOIN g ON g.sensor_id = p.sensor_id AND g.ts <= p.ts
"""
