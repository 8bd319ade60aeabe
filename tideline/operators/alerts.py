"""Alerts and timers per key in event order.

Timers are re-aimed as what they compute: a follow-up per key and time, or
an alert when a condition held for a span of event time. In batch every
pending timer fires at the end of input.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans import ordered
from ..plans.ordered import Running


def follow_ups(df: DataFrame, keys: Sequence[str], fire_at: Column, name: str) -> DataFrame:
    """One timer per key and firing time, with the number of rows that registered it.

    Rows registering the same (key, time) share one timer, so the timers are
    a partial aggregate: hot keys collapse inside each task before the shuffle.
    """
    return df.groupBy(*keys, fire_at.alias(name)).agg(F.count(F.lit(1)).alias("readings"))


def rising_alerts(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  value: str, span: int, chunking: ordered.Chunking) -> DataFrame:
    """Alerts when a key's value keeps rising for ``span`` of event time.

    In order, a row is a *rise* if it is the key's first or its value exceeds
    the previous value. A rise arms a timer at ``t + span`` unless one is
    armed; a non-rise cancels it; an armed timer fires at its deadline unless
    a non-rise at or before the deadline comes first; the next rise after a
    fire or cancel arms again; pending timers fire at the end.

    Plan: a first scan marks rises by the previous value, a second one counts
    the non-rises before each row. Rows with equal counts are a run of rises
    and the non-rise that ends it. Both scans work on rows clustered and
    sorted once. Inside a run the timers chain: the first rise arms, and each
    rise later than the armed deadline means the timer fired and that rise
    re-arms. A strictly rising run is bounded by the value range, so folding
    a run's sorted times with ``aggregate`` is cheap. Rows with a null value
    are ignored.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull())
    with_prev = ordered.running(rows, keys, order, chunking,
                                [Running("_prev", "last", F.col(value))], inclusive=False, keep_chunk=True)
    rise = F.col("_prev").isNull() | (F.col(value) > F.col("_prev"))
    tagged = with_prev.withColumn("_rise", rise).withColumn(
        "_stop", F.when(~F.col("_rise"), F.col(time_col)))
    runs = ordered.running(tagged, keys, order, chunking, [
        Running("_run", "count", F.col("_stop")),
        Running("_rose", "last", F.col("_rise")),
    ], inclusive=False)
    grouped = (runs.where(F.col("_rise") | F.col("_rose"))
               .groupBy(*keys, "_run")
               .agg(F.array_sort(F.collect_list(F.when(F.col("_rise"), F.col(time_col)))).alias("_times"),
                    F.min("_stop").alias("_end")))
    init = F.struct(F.lit(None).cast("long").alias("armed"),
                    F.array().cast("array<long>").alias("fired"))

    def step(acc, t):
        fire = acc["armed"].isNotNull() & (t > acc["armed"] + span)
        return F.struct(
            F.when(acc["armed"].isNull() | fire, t).otherwise(acc["armed"]).alias("armed"),
            F.when(fire, F.concat(acc["fired"], F.array(acc["armed"]))).otherwise(acc["fired"])
            .alias("fired"))

    def finish(acc):
        last_fires = acc["armed"].isNotNull() & (
            F.col("_end").isNull() | (F.col("_end") > acc["armed"] + span))
        return F.when(last_fires, F.concat(acc["fired"], F.array(acc["armed"]))).otherwise(acc["fired"])

    alerts = grouped.select(*keys, F.explode(F.aggregate("_times", init, step, finish)).alias("armed_ts"))
    return alerts.select(*keys, "armed_ts", (F.col("armed_ts") + span).alias("alert_ts"))
