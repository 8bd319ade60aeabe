"""Event-sequence patterns over keyed, time-ordered rows.

A pattern stage is a boolean ``Column`` (a condition on one row). Matching
runs per key in an event order that is unique within the key, and reports
all overlapping matches. Each kind of contiguity maps onto a plan:

* strict ("next"): the neighbouring row, from a chunked ``lead``;
* relaxed ("followed by"): the nearest later matching row, from a chunked
  suffix scan;
* a forbidden event in an open interval ("not followed by"): the same scan,
  carrying whichever of the forbidden and the closing row is nearer;
* non-deterministic relaxed ("followed by any", combinations): a band join on
  the key and a time bucket, bounded by a ``within`` span;
* loops (``times``): the following matching rows, from ``lead`` over the rows
  that pass the loop's condition.

Open-ended loops and any-pairs need a ``within`` bound, since their match
count grows quadratically; without one the operators refuse to run.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import ordered
from ..plans.ordered import CHUNK, Running


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              chunking: ordered.Chunking, payload: Column, k: int = 1,
              name: str = "nxt") -> DataFrame:
    """Add ``name``: the following ``k`` rows' payloads of the key, nearest first."""
    return ordered.neighbors(df, keys, order, chunking, payload, after=k, next_name=name)


def strict_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                chunking: ordered.Chunking, first: Column, then: Column,
                payload: Column) -> DataFrame:
    """Rows passing ``first`` whose very next row of the key passes ``then``.

    Adds ``nxt``: the next row's payload. The condition on the next row is
    evaluated before any filtering, so rows in between are never skipped.
    """
    tagged = df.withColumn("_first", first).withColumn("_then", F.coalesce(then, F.lit(False)))
    pay = F.struct(payload.alias("p"), F.col("_then").alias("ok"))
    out = with_next(tagged, keys, order, chunking, pay)
    nxt = F.try_element_at("nxt", F.lit(1))
    return (out.where(F.coalesce(F.col("_first"), F.lit(False)) & (F.size("nxt") == 1) & nxt["ok"])
            .withColumn("nxt", nxt["p"]).drop("_first", "_then"))


def not_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             chunking: ordered.Chunking, first: Column, then: Column,
             payload: Column) -> DataFrame:
    """Rows passing ``first`` that have a next row, and that row fails ``then``."""
    tagged = df.withColumn("_first", first).withColumn("_then", F.coalesce(then, F.lit(False)))
    pay = F.struct(payload.alias("p"), F.col("_then").alias("ok"))
    out = with_next(tagged, keys, order, chunking, pay)
    nxt = F.try_element_at("nxt", F.lit(1))
    return (out.where(F.coalesce(F.col("_first"), F.lit(False)) & (F.size("nxt") == 1) & ~nxt["ok"])
            .withColumn("nxt", nxt["p"]).drop("_first", "_then"))


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                chunking: ordered.Chunking, first: Column, then: Column,
                payload: Column) -> DataFrame:
    """Each row passing ``first`` with the nearest later row passing ``then`` (``nxt``).

    A suffix scan carries the latest-seen ``then`` row while walking the key
    backwards, so every row learns its nearest later match in one pass.
    """
    tagged = df.withColumn("_first", F.coalesce(first, F.lit(False)))
    later = F.when(F.coalesce(then, F.lit(False)), payload)
    out = ordered.running(tagged, keys, order, chunking, [Running("nxt", "last", later)],
                          inclusive=False, descending=True)
    return out.where(F.col("_first") & F.col("nxt").isNotNull()).drop("_first")


def not_followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunking: ordered.Chunking,
                    first: Column, forbidden: Column, until: Column, payload: Column) -> DataFrame:
    """Each row passing ``first`` with the nearest later row passing ``until`` (``nxt``), if none in between is ``forbidden``.

    The interval is open: other rows may lie in it. Whichever of the two comes
    first decides, so one backward scan carries the nearest row that passes
    either. A row that passes both counts as forbidden.
    """
    tagged = df.withColumn("_ends", F.struct(F.coalesce(forbidden, F.lit(False)).alias("bad"), payload.alias("p")))
    decides = F.when(F.col("_ends.bad") | F.coalesce(until, F.lit(False)), F.col("_ends"))
    out = ordered.running(tagged, keys, order, chunking, [Running("_end", "last", decides)], inclusive=False, descending=True)
    return out.where(first & ~F.col("_end.bad")).withColumn("nxt", F.col("_end.p")).drop("_ends", "_end")


def band_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str,
               id_col: str, within_ms: int) -> DataFrame:
    """All pairs (a, b) of the same key with b after a and ``b.t - a.t < within_ms``.

    "After" is the event order ``(time, id)``. Both sides are bucketed by
    ``time div within_ms``; b can only sit in a's bucket or the next, so each
    right row is copied into its own bucket and the previous one and the
    pairs come from an equi-join on ``(key, bucket)``. Work per bucket is
    bounded by the span, however hot the key. Output columns are the key,
    then ``a`` and ``b`` structs of each side's columns.
    """
    if within_ms is None or within_ms <= 0:
        raise ValueError("pairs of any later match need a positive within bound")
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    a = left.select(*keys, F.struct(*lcols).alias("a"),
                    F.expr(f"`{time_col}` div {within_ms}").alias("_b"))
    b = right.select(*keys, F.struct(*rcols).alias("b"),
                     F.explode(F.array(F.expr(f"`{time_col}` div {within_ms}"),
                                       F.expr(f"`{time_col}` div {within_ms} - 1"))).alias("_b"))
    cond = ((F.col(f"b.{time_col}") - F.col(f"a.{time_col}") < within_ms)
            & (F.struct(F.col(f"b.{time_col}"), F.col(f"b.{id_col}"))
               > F.struct(F.col(f"a.{time_col}"), F.col(f"a.{id_col}"))))
    return a.join(b, [*keys, "_b"]).where(cond).drop("_b")


def following_within(df: DataFrame, keys: Sequence[str], time_col: str, id_col: str,
                     chunking: ordered.Chunking, within_ms: int, name: str = "later") -> DataFrame:
    """Add ``name``: the ids of the key's later rows with ``t - own t < within_ms``, in order.

    A forward RANGE frame per ``(key, time chunk)``; rows near a chunk's end
    see the next chunks' rows through context copies.
    """
    if within_ms is None or within_ms <= 0:
        raise ValueError("an open-ended loop needs a positive within bound")
    ctx = ordered.with_time_context(df, keys, time_col, chunking, within_ms - 1, forward=True)
    w = (Window.partitionBy(*keys, CHUNK).orderBy(time_col)
         .rangeBetween(0, within_ms - 1))
    frame = F.array_sort(F.collect_list(F.struct(time_col, id_col)).over(w))
    own = F.struct(F.col(time_col), F.col(id_col))
    later = F.transform(F.filter(frame, lambda e: e > own), lambda e: e[id_col])
    return ctx.withColumn(name, later).where(~F.col("_ctx")).drop(CHUNK, "_ctx")


def expand_runs(first_id: Column, later_ids: Column, n_min: int, n_max: int | None) -> Column:
    """For each length n in [n_min, n_max], the run ``[first, later[0..n-2]]`` as (n, ids)."""
    longest = F.size(later_ids) + 1
    top = longest if n_max is None else F.least(longest, F.lit(n_max))
    return F.transform(
        F.filter(F.sequence(F.lit(n_min), F.greatest(top, F.lit(n_min))),
                 lambda n: n <= top),
        lambda n: F.struct(n.cast("int").alias("n"),
                           F.concat(F.array(first_id), F.slice(later_ids, 1, n - 1)).alias("ids")))


def first_later_exceeding(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          value: str, id_col: str, chunking: ordered.Chunking | None = None,
                          out_id: str = "second_id", out_value: str = "second_value") -> DataFrame:
    """For each row, the first later row of its key with a strictly larger ``value``.

    A condition that reads the already accepted first event (the classic
    next-greater-element problem), solved per ``(key, chunk)`` so a hot key
    is spread over many tasks:

    1. Inside each chunk a sorted scan walks the rows from last to first with
       a stack of candidates whose values grow towards the bottom; each row is
       pushed and popped once, and most rows find their answer here.
    2. A row left without an answer in its chunk needs the first later chunk
       whose maximum exceeds its value. A second scan over the small table of
       chunk maxima and unanswered rows, walking the key's chunks backwards
       with a stack of maxima, finds that chunk by binary search.
    3. In that chunk the answer is the first *record* (a row larger than all
       rows before it in the chunk) above the value: a join on
       ``(key, chunk)`` with the chunk's records, which are few.

    Rows with a null value and rows without such a later row are dropped.
    """
    keys = list(keys)
    order = list(order)
    idt, vt = df.schema[id_col].dataType, df.schema[value].dataType
    base = df.where(F.col(value).isNotNull()).select(*keys, *order, *([] if id_col in order else [id_col]), value)
    if chunking is None:
        chunking = ordered.Chunking(order[0])
    base = ordered.with_chunk(base, keys, chunking)
    group = [*keys, CHUNK]
    schema = T.StructType([*[df.schema[k] for k in keys], T.StructField(CHUNK, T.LongType()),
                           T.StructField(id_col, idt), T.StructField(value, vt),
                           T.StructField(out_id, idt), T.StructField(out_value, vt)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list = []
        current = None
        for pdf in batches:
            out = {c: [] for c in schema.names}
            groups = list(zip(*[pdf[g].tolist() for g in group]))
            for g, rid, v in zip(groups, pdf[id_col].tolist(), pdf[value].tolist()):
                if g != current:
                    current, stack = g, []
                while stack and stack[-1][1] <= v:
                    stack.pop()
                for name, gv in zip(group, g):
                    out[name].append(gv)
                out[id_col].append(rid)
                out[value].append(v)
                out[out_id].append(stack[-1][0] if stack else None)
                out[out_value].append(stack[-1][1] if stack else None)
                stack.append((rid, v))
            if out[id_col]:
                yield pd.DataFrame(out, columns=schema.names)

    local = ((base.repartition(*group) if chunking.single else base)
             .sortWithinPartitions(*group, *[F.col(o).desc() for o in order])
             .mapInPandas(scan, schema))
    found = local.where(F.col(out_id).isNotNull()).drop(CHUNK)
    if chunking.single:
        return found

    # Rows answered in a later chunk: find the chunk, then the record in it.
    open_rows = local.where(F.col(out_id).isNull()).select(*group, id_col, value)
    w = Window.partitionBy(*group).orderBy(*[F.col(o) for o in order])
    before = F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    records = (base.withColumn("_before", before)
               .where(F.col("_before").isNull() | (F.col(value) > F.col("_before")))
               .select(*group, F.struct(*order, *([] if id_col in order else [id_col]), value)
                       .alias("_rec")))
    maxima = base.groupBy(*group).agg(F.max(value).alias("_max"))
    events = (maxima.select(*group, F.lit(1).alias("_kind"), F.col("_max").alias("_v"),
                            F.lit(None).cast(idt).alias(id_col))
              .unionByName(open_rows.select(*group, F.lit(0).alias("_kind"),
                                            F.col(value).cast(vt).alias("_v"), id_col)))
    target_schema = T.StructType([*[df.schema[k] for k in keys], T.StructField(id_col, idt),
                                  T.StructField("_v", vt), T.StructField("_target", T.LongType())])

    def nearest_larger_chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import bisect
        current, chunks, negmax = None, [], []
        for pdf in batches:
            out = {c: [] for c in target_schema.names}
            kcols = list(zip(*[pdf[k].tolist() for k in keys])) if keys else [()] * len(pdf)
            for k, c, kind, v, rid in zip(kcols, pdf[CHUNK].tolist(), pdf["_kind"].tolist(),
                                          pdf["_v"].tolist(), pdf[id_col].tolist()):
                if k != current:
                    current, chunks, negmax = k, [], []
                if kind == 1:
                    while chunks and -negmax[-1] <= v:
                        chunks.pop()
                        negmax.pop()
                    chunks.append(c)
                    negmax.append(-v)
                    continue
                i = bisect.bisect_left(negmax, -v)
                if i > 0:
                    for name, kv in zip(keys, k):
                        out[name].append(kv)
                    out[id_col].append(rid)
                    out["_v"].append(v)
                    out["_target"].append(chunks[i - 1])
            if out[id_col]:
                yield pd.DataFrame(out, columns=target_schema.names)

    targets = (events.repartition(*keys)
               .sortWithinPartitions(*keys, F.col(CHUNK).desc(), F.col("_kind"))
               .mapInPandas(nearest_larger_chunk, target_schema))
    recs = records.withColumnRenamed(CHUNK, "_target")
    first_rec = F.min_by(F.col("_rec"), F.struct(*[F.col(f"_rec.{o}") for o in order]))
    later = (targets.join(recs, [*keys, "_target"])
             .where(F.col(f"_rec.{value}") > F.col("_v"))
             .groupBy(*keys, id_col, "_v").agg(first_rec.alias("_rec"))
             .select(*keys, id_col, F.col("_v").alias(value),
                     F.col(f"_rec.{id_col}").alias(out_id), F.col(f"_rec.{value}").alias(out_value)))
    return found.unionByName(later)
