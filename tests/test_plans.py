"""Chunked ordered scans equal plain per-key windows, whatever the chunk size or key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.plans import ordered
from tideline.plans.ordered import Running


def frame(spark, seed, n=300):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(i, rnd.choice(keys), rnd.choice([None, rnd.randint(-5, 50)])) for i in range(n)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "seq long, k string, v int")


@pytest.mark.parametrize("seed,chunk_rows", [(1, 7), (2, 31), (3, 1000)])
def test_running_equals_plain_window(spark, seed, chunk_rows):
    df = frame(spark, seed)
    chunking = ordered.plan_chunks(df, "seq", chunk_rows)
    aggs = [Running("s", "sum", F.col("v").cast("long")), Running("c", "count", F.col("v")),
            Running("lo", "min", F.col("v")), Running("hi", "max", F.col("v")),
            Running("f", "first", F.col("v")), Running("l", "last", F.col("v"))]
    got = ordered.running(df, ["k"], ["seq"], chunking, aggs).select("seq", "s", "c", "lo", "hi", "f", "l")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum(F.col("v").cast("long")).over(w).alias("s"),
                     F.count("v").over(w).alias("c"), F.min("v").over(w).alias("lo"),
                     F.max("v").over(w).alias("hi"), F.first("v", True).over(w).alias("f"),
                     F.last("v", True).over(w).alias("l"))
    assert sorted(got.collect()) == sorted(want.collect())

    back = ordered.running(df, ["k"], ["seq"], chunking, [Running("nx", "last", F.col("v"))],
                           inclusive=False, descending=True).select("seq", "nx")
    wd = Window.partitionBy("k").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    want_back = df.select("seq", F.last("v", True).over(wd).alias("nx"))
    assert sorted(back.collect()) == sorted(want_back.collect())


@pytest.mark.parametrize("seed,chunk_rows", [(4, 5), (5, 60)])
def test_neighbors_and_context_equal_lag_lead(spark, seed, chunk_rows):
    df = frame(spark, seed)
    chunking = ordered.plan_chunks(df, "seq", chunk_rows)
    got = ordered.neighbors(df, ["k"], ["seq"], chunking, F.struct("seq", "v"), before=2, after=3)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("seq", F.collect_list(F.struct("seq", "v")).over(w.rowsBetween(-2, -1)).alias("p"),
                     F.collect_list(F.struct("seq", "v")).over(w.rowsBetween(1, 3)).alias("n"))
    assert sorted(got.select("seq", "prev_rows", "next_rows").collect()) == sorted(want.collect())

    ctx = ordered.with_context(df, ["k"], ["seq"], chunking, before=2)
    wc = Window.partitionBy("k", ordered.CHUNK).orderBy("seq").rowsBetween(-2, 0)
    chunked = ctx.withColumn("s", F.sum("v").over(wc)).where("not _ctx").select("seq", "s")
    plain = df.select("seq", F.sum("v").over(w.rowsBetween(-2, 0)).alias("s"))
    assert sorted(chunked.collect()) == sorted(plain.collect())


def test_chunks_stay_small_beside_values_far_off(spark):
    df = spark.range(1_000_000, 1_009_000).unionByName(spark.createDataFrame([(0,), (10**13,), (None,)], "id long"))
    for chunk_rows, largest in ((1000, 2000), (20, 200)):
        chunking = ordered.plan_chunks(df, "id", chunk_rows)
        sizes = df.groupBy(chunking.expr().alias("chunk")).agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
        rows = sizes.orderBy("chunk").collect()
        assert rows[0]["chunk"] is None and rows[0]["n"] == 1
        assert max(r["n"] for r in rows) < largest
        assert all(a["hi"] < b["lo"] for a, b in zip(rows[1:], rows[2:]))
