"""Joins over time: as-of joins to a small versioned rules table, and joins of
two streams within the same window."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans import ordered
from ..plans.broadcast import small_side

#: Rule intervals are cut into buckets of this many seconds for the equi-join.
BUCKET_SECONDS = 3600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def _carried_rules(rows: DataFrame, rules: DataFrame, row_time: str, rule_time: str,
                   rule_order: Sequence[str], rule_cols: Sequence[str]) -> DataFrame:
    """The rule in force per row for any number of rules: the latest one is carried forward in time order."""
    rule = F.struct(*dict.fromkeys([rule_time, *rule_order]), F.struct(*rule_cols).alias("_values"))
    events = (rules.where(F.col(rule_time).isNotNull())
              .select(F.unix_micros(rule_time).alias("_at"), F.lit(0).alias("_kind"), rule.alias("_new"))
              .unionByName(rows.select(F.unix_micros(row_time).alias("_at"), F.lit(1).alias("_kind"),
                                       F.struct(*rows.columns).alias("_row")), allowMissingColumns=True))
    carried = ordered.running(events, [], ["_at", "_kind"], ordered.plan_chunks(events, "_at"),
                              [ordered.Running("_rule", "max", F.col("_new"))])
    return carried.where("_kind = 1").select("_row.*", "_rule._values.*")


def as_of_rules(rows: DataFrame, rules: DataFrame, row_time: str, rule_time: str,
                rule_order: Sequence[str], rule_cols: Sequence[str],
                bucket_seconds: int = BUCKET_SECONDS, max_rule_rows: int = 100_000) -> DataFrame:
    """Give each row the rule in force at its time: the latest rule with ``rule_time <= row_time``.

    Rules apply from their own instant, inclusive; among rules with the same
    time the last in ``rule_order`` wins. Rows before the first rule get
    nulls. Each rule becomes an interval ``[from, to)`` up to the next rule;
    intervals are cut into time buckets so the lookup is an equi-join on the
    bucket plus a range check. More than ``max_rule_rows`` rules are merged
    with the rows in time order instead. The bucketed rules are broadcast when their
    row count is proven small, else joined with a shuffle; the last rule,
    open-ended, is matched by clamping a row's bucket to the last rule's.
    """
    if rules.limit(max_rule_rows + 1).count() > max_rule_rows:
        return _carried_rules(rows, rules, row_time, rule_time, rule_order, rule_cols)
    w = Window.orderBy(*[F.col(c) for c in rule_order])
    intervals = (rules.select(*rule_order, *[c for c in rule_cols if c not in rule_order])
                 .withColumn("_from", F.col(rule_time))
                 .withColumn("_to", F.lead(rule_time).over(w)))
    intervals = intervals.withColumn("_fb", _bucket(F.col("_from"), bucket_seconds))
    last_bucket = intervals.agg(F.max("_fb").alias("m")).first()["m"]
    if last_bucket is None:
        return rows.select("*", *[F.lit(None).cast(rules.schema[c].dataType).alias(c)
                                  for c in rule_cols])
    exploded = (intervals
                .withColumn("_b", F.explode(F.sequence(
                    F.col("_fb"),
                    F.coalesce(F.least(_bucket(F.col("_to"), bucket_seconds), F.lit(last_bucket)),
                               F.lit(last_bucket)))))
                .select("_b", "_from", "_to", *rule_cols))
    keyed = rows.withColumn("_rb", F.least(_bucket(F.col(row_time), bucket_seconds),
                                           F.lit(last_bucket)))
    side = small_side(exploded, max_rule_rows)
    cond = ((keyed["_rb"] == side["_b"]) & (side["_from"] <= keyed[row_time])
            & (side["_to"].isNull() | (keyed[row_time] < side["_to"])))
    return keyed.join(side, cond, "left").drop("_rb", "_b", "_from", "_to")


def window_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                 right_time: str, size: str) -> DataFrame:
    """Inner equi-join of rows with equal keys falling in the same tumbling window.

    Both sides gain ``window_start``; the join key is ``(*keys, window_start)``,
    so the work per key and window is bounded by the window's span.
    """
    a = left.withColumn("window_start", F.window(left_time, size).start)
    b = right.withColumn("window_start", F.window(right_time, size).start)
    return a.join(b, [*keys, "window_start"])


def latest_before(rows: DataFrame, updates: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                  values: Sequence[str], chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Give each row the latest update of its key at that moment, from a second table of any size.

    Both tables have the numeric column ``time``; of a key's updates with a
    time up to the row's, the largest by ``order`` counts, and its ``values``
    are added. They are null where there is none. Both tables are merged in
    time order and cut into chunks of time, so a busy key is spread over
    tasks and no pair of rows is made that isn't in the result. Rows without
    a key or a time are kept without values.
    """
    known = F.lit(True)
    for name in [*keys, time]:
        known = known & F.col(name).isNotNull()
    update = F.struct(*[F.col(c) for c in order], F.struct(*values).alias("values"))
    merged = (updates.where(known).select(*keys, F.col(time).alias("_at"), F.lit(0).alias("_side"), update.alias("_update"))
              .unionByName(rows.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_side"),
                                       F.struct(*rows.columns).alias("_row")), allowMissingColumns=True))
    chunking = ordered.plan_chunks(merged, "_at", chunk_rows)
    carried = ordered.running(ordered.clustered(merged, keys, chunking), keys, ["_at", "_side"], chunking,
                              [ordered.Running("_latest", "max", F.col("_update"))])
    return carried.where("_side = 1").select("_row.*", "_latest.values.*")
