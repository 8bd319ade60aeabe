"""Time windows (tumbling, sliding, session) and count windows per key.

Time windows are epoch-aligned, half-open ``[start, end)`` and emit nothing
when empty. They are plain ``groupBy(key, window)`` aggregates, so Spark
aggregates partially before the shuffle and a hot key costs one partial row
per task and window rather than all its rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans import ordered
from .runs import runs


def tumbling(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and fixed window of ``size`` (e.g. ``"10 seconds"``)."""
    out = df.groupBy(*keys, F.window(time_col, size).alias("window")).agg(*aggs)
    return _flatten_window(out, "window_start", "window_end")


def sliding(df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str,
            aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and overlapping window of ``size`` starting every ``slide``.

    Each row is expanded into ``size / slide`` windows before the partial
    aggregate; the argument order is (size, slide), the reverse of ``HOP``.
    """
    out = df.groupBy(*keys, F.window(time_col, size, slide).alias("window")).agg(*aggs)
    return _flatten_window(out, "window_start", "window_end")


def session(df: DataFrame, keys: Sequence[str], time_col: str, gap: str | Column,
            aggs: Sequence[Column]) -> DataFrame:
    """Sessions per key: rows whose spans ``[t, t + gap)`` overlap or touch merge.

    ``gap`` is a duration string or a per-row interval column (a dynamic gap).
    A session ends at its last time plus that row's gap.
    """
    out = df.groupBy(*keys, F.session_window(time_col, gap).alias("session")).agg(*aggs)
    return _flatten_window(out, "session_start", "session_end", src="session")


def hot_key_sessions(df: DataFrame, keys: Sequence[str], time_ms: str, order: Sequence[str], gap_ms: Column,
                     aggs: Sequence[ordered.Running], chunking: ordered.Chunking) -> DataFrame:
    """Sessions per key as ``session`` makes them, but found in parallel over a key with very many rows.

    Rows up to ``gap_ms`` apart share a session; the gap is a column that
    depends on the key alone. ``chunking`` cuts ``time_ms``.
    """
    found = runs(df, keys, order, chunking, F.struct(F.col(time_ms).alias("t")),
                 lambda before, this: this["t"] - before["t"] <= gap_ms,
                 [ordered.Running("_from", "min", F.col(time_ms)), ordered.Running("_to", "max", F.col(time_ms)), *aggs])
    return found.select(*keys, F.timestamp_millis("_from").alias("session_start"),
                        F.timestamp_millis(F.col("_to") + gap_ms).alias("session_end"), *[a.name for a in aggs])


def _flatten_window(df: DataFrame, start: str, end: str, src: str = "window") -> DataFrame:
    """Replace the window struct by its start and end columns, in place."""
    at = df.columns.index(src)
    keys, rest = df.columns[:at], df.columns[at + 1:]
    return df.select(*keys, F.col(f"{src}.start").alias(start),
                     F.col(f"{src}.end").alias(end), *rest)


def count_windows(df: DataFrame, keys: Sequence[str], order: str, size: int,
                  aggs: Sequence[Column], chunking: ordered.Chunking) -> DataFrame:
    """Tumbling count windows: rows ``n`` with equal ``(n - 1) div size`` per key.

    Only full windows emit. Row numbers per key come from a chunked running
    count, so a hot key is numbered in parallel.
    """
    numbered = ordered.running(df, keys, [order], chunking,
                               [ordered.Running("_n", "count", F.lit(1))])
    numbered = numbered.withColumn("window_no", F.expr(f"(_n - 1) div {size}"))
    out = numbered.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("cnt"), *aggs)
    return out.where(F.col("cnt") == size)


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order: str, size: int,
                          slide: int, value: str, chunking: ordered.Chunking) -> DataFrame:
    """On every ``slide``-th row of a key, count and sum the last ``size`` rows at most.

    Rows are numbered and joined by their neighbours in the same clustering.
    """
    numbered = ordered.running(df, keys, [order], chunking,
                               [ordered.Running("_n", "count", F.lit(1))], keep_chunk=True)
    with_prev = ordered.neighbors(numbered, keys, [order], chunking,
                                  F.struct(F.col(value).alias("v")), before=size - 1, edges_of=df)
    frame = F.concat(F.col("prev_rows"), F.array(F.struct(F.col(value).alias("v"))))
    vals = F.transform(frame, lambda r: r["v"])
    nonnull = F.filter(vals, lambda v: v.isNotNull())
    return (with_prev.where(F.col("_n") % slide == 0)
            .select(*keys, order,
                    F.size(frame).cast("long").alias("cnt"),
                    F.when(F.size(nonnull) > 0, F.aggregate(
                        nonnull, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long")))
                    .alias("sum_" + value)))


def process_windows(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                    row_cols: Sequence[str], fn) -> DataFrame:
    """Hand each (key, window) to ``fn(key, start, end, rows)`` returning output columns.

    ``rows`` is the array of the window's rows (structs of ``row_cols``). A time
    window holds a bounded span of one key's rows, so gathering it is safe;
    ``fn`` builds column expressions over it (``transform``, ``aggregate``,
    ``array_sort``), which keeps the work in generated JVM code.
    """
    grouped = df.groupBy(*keys, F.window(time_col, size).alias("window")).agg(
        F.collect_list(F.struct(*row_cols)).alias("_rows"))
    key = F.struct(*keys) if len(keys) != 1 else F.col(keys[0])
    outs = fn(key, F.col("window.start"), F.col("window.end"), F.col("_rows"))
    return grouped.select(*keys, F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *outs)
