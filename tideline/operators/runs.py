"""Runs of successive rows per key, found in parallel over a hot key.

A run is a longest stretch of rows in which each row continues the one before:
readings close in time (a session), or levels on the same side of a limit (an
episode). Each ``(key, chunk)`` finds its own runs. Only its first and last run
can continue across the chunk's edges, so only these, at most two for each
chunk, meet in one place per key to be merged; all runs in between are final.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import CHUNK, Chunking, Running, with_chunk

#: How a run's aggregate is made from rows, and from the parts of a run in several chunks.
_AGGREGATES = {"sum": (F.sum, F.sum), "count": (F.count, F.sum), "min": (F.min, F.min), "max": (F.max, F.max)}


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunking: Chunking, row: Column,
         continues: Callable[[Column, Column], Column], aggs: Sequence[Running], latest: str = "latest") -> DataFrame:
    """One row per run: the keys, ``aggs`` over its rows, and ``latest``, true for each key's last run.

    ``continues(before, row)`` says whether a row belongs to the run of the
    row before it; both are structs made by ``row``, and a null answer means
    no. It may also read the key columns. ``order`` is unique within a key and
    increases with the chunked column. Null keys form a key of their own.
    """
    keys = list(keys)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    belongs = lambda before, this: F.coalesce(continues(before, this), F.lit(False))
    rows = with_chunk(df, keys, chunking).withColumn("_row", row)
    rows = rows.withColumn("_starts", (~belongs(F.lag("_row").over(in_chunk), F.col("_row"))).cast("int"))
    rows = rows.withColumn("_run", F.sum("_starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct(*order)
    parts = rows.groupBy(*keys, CHUNK, "_run").agg(
        F.min_by("_row", place).alias("_head"), F.max_by("_row", place).alias("_tail"),
        *[_AGGREGATES[a.kind][0](a.expr).alias(a.name) for a in aggs])
    parts = parts.withColumn("_runs", F.max("_run").over(Window.partitionBy(*keys, CHUNK)))
    names = [a.name for a in aggs]
    if chunking.single:
        return parts.select(*keys, *names, (F.col("_run") == F.col("_runs")).alias(latest))

    at_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_runs"))
    over_chunks = Window.partitionBy(*keys).orderBy(CHUNK, "_run")
    edges = parts.where(at_edge).withColumns({
        "_joins": (F.col("_run") == 1) & belongs(F.lag("_tail").over(over_chunks), F.col("_head")),
        "_latest": F.lead(F.lit(True)).over(over_chunks).isNull()})
    edges = edges.withColumn("_whole", F.sum((~F.col("_joins")).cast("int")).over(
        over_chunks.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy(*keys, "_whole").agg(
        *[_AGGREGATES[a.kind][1](a.name).alias(a.name) for a in aggs], F.max("_latest").alias(latest))
    return (parts.where(~at_edge).select(*keys, *names, F.lit(False).alias(latest))
            .unionByName(merged.select(*keys, *names, latest)))
