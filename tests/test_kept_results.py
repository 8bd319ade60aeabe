"""Results that are carried on: window revisions, folds, runs, updates at a moment, lines of a service.

All rows are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
import synthetic
from landing_util import land_in_parts
from tideline.jobs import levels, watermarks
from tideline.operators.folds import running_fold
from tideline.operators.joins import latest_before
from tideline.operators.runs import runs
from tideline.plans import ordered
from tideline.sources.line_service import TextFileLines, pull_readings
from tideline.sources.tables import READING_SCHEMA
from tideline.streaming import jobs, revisions
from tideline.streaming.runner import run_available


def _rows(df):
    return sorted(oracle.rows_of_spark(df), key=repr)


@pytest.fixture(scope="module")
def dense(tmp_path_factory):
    return synthetic.write_readings(str(tmp_path_factory.mktemp("dense")), n=400, seed=11)


@pytest.mark.parametrize("cuts", [(2, 4), (1, 5, 7)])
def test_revisions_do_not_depend_on_batches(spark, dense, tmp_path, cuts):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land = land_in_parts(os.path.join(dense, "storm_readings.parquet"), "reading_id", landing, max(cuts))
    done = 0
    for cut in cuts:  # each turn is a restart from the checkpoint
        land(done, cut)
        done = cut
        revisions.window_revisions(jobs.landing_stream(spark, landing, "storm_readings"), out, checkpoint)
    got = revisions.emitted(spark, out)
    assert got.where("late_id IS NOT NULL").count() > 5
    _, want = oracle.rows_of_duck(oracle.duck(dense), watermarks.LATE_WINDOW_REVISIONS_SQL)
    assert _rows(got) == sorted(want, key=repr)


def _land(spark, folder, *readings):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, "a", ts, 1, at) for i, ts in readings]
    spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_revision_after_the_close_and_copies_long_after(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    sent = []
    for batch in ([(1, 1000), (2, 2000)], [(3, 9000)], [(2, 2000), (4, 3000)], [(1, 1000)], [(5, 99_000), (6, 4000)]):
        _land(spark, landing, *batch)
        revisions.window_revisions(jobs.landing_stream(spark, landing, "storm_readings"), out, checkpoint)
        sent.append(sorted((r.revision, r.late_id, r.cnt) for r in revisions.emitted(spark, out, ended=False).where(
            F.col("window_start") == F.timestamp_millis(F.lit(0))).collect()))
    assert sent == [[], [(1, None, 2)], [(1, None, 2), (2, 4, 3)], [(1, None, 2), (2, 4, 3)], [(1, None, 2), (2, 4, 3)]]
    assert [r.reading_id for r in spark.read.parquet(f"{out}/too_late").collect()] == [6]
    assert sorted(r.reading_id for r in spark.read.parquet(f"{out}/resent").collect()) == [1, 2]
    assert revisions.emitted(spark, out).count() == 4


def test_smoothing_stream_keeps_results_and_drops_copies(spark, dense, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    land = land_in_parts(os.path.join(dense, "water_readings.parquet"), "reading_id", landing, 5)
    for i, j in ((0, 2), (2, 5)):
        land(i, j)
        jobs.smoothed_levels(spark, landing, checkpoint, sink)
    table = spark.read.parquet(os.path.join(dense, "water_readings.parquet")).where("reading_id < 2000")
    table.coalesce(1).write.mode("append").parquet(landing)  # sent again long after
    jobs.smoothed_levels(spark, landing, checkpoint, sink)
    assert _rows(spark.read.parquet(sink)) == _rows(levels.smoothed_levels(spark, dense))


def test_any_fold_over_rows_with_nulls(spark):
    rows = [("a", 3, None), ("a", 1, "x"), (None, 1, "n"), ("a", 2, "y"), ("a", 2, "y"), (None, 2, None), ("b", 1, "")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    said = running_fold(df, ["k"], "n", ["k", "n", "v"], lambda so_far, row: (so_far or []) + [row.v], "all", "array<string>")
    assert sorted((r.k or "", r.n, r["all"]) for r in said.collect()) == [
        ("", 1, ["n"]), ("", 2, ["n", None]), ("a", 1, ["x"]), ("a", 2, ["x", "y"]), ("a", 3, ["x", "y", None]), ("b", 1, [""])]
    assert running_fold(df.limit(0), ["k"], "n", ["k", "n"], lambda a, r: r.n, "r", "int").count() == 0


@pytest.mark.parametrize("chunk_rows", [3, 10, 10_000])
def test_runs_across_chunks(spark, chunk_rows):
    """One hot key whose runs span whole chunks, and a null key, against a plain loop."""
    rng = random.Random(3)
    rows, want = [], []
    for key in ["hot", None, "b"]:
        kind, run = None, None
        for n in range(200 if key == "hot" else 7):
            new = kind if rng.random() < 0.8 and kind is not None else rng.randrange(3)
            if new != kind:
                run = [key, n, 0, 0, False]
                want.append(run)
            run[2], run[3], kind = n, run[3] + 1, new
            rows.append((key, n, new))
        run[4] = True
    df = spark.createDataFrame(rows, "k string, n int, kind int").repartition(5)
    chunking = ordered.plan_chunks(df, "n", chunk_rows)
    got = runs(df, ["k"], ["n"], chunking, F.struct("kind"), lambda before, this: before["kind"] == this["kind"],
               [ordered.Running("a", "min", F.col("n")), ordered.Running("b", "max", F.col("n")),
                ordered.Running("cnt", "count", F.lit(1))])
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(tuple(r)) for r in want)


@pytest.mark.parametrize("chunk_rows", [4, 10_000])
def test_latest_update_at_a_moment(spark, chunk_rows):
    rng = random.Random(5)
    updates = [(rng.choice("ab"), rng.randrange(50), n, n * 10) for n in range(60)] + [(None, 1, 99, 0), ("a", None, 98, 0)]
    rows = [(rng.choice("abc"), rng.randrange(-5, 60), n) for n in range(80)] + [(None, 5, 80), ("a", None, 81)]
    got = latest_before(spark.createDataFrame(rows, "k string, t long, row long"),
                        spark.createDataFrame(updates, "k string, t long, id long, v long"), ["k"], "t", ["t", "id"], ["id", "v"], chunk_rows)
    want = []
    for k, t, n in rows:
        known = [(u[1], u[2], u[3]) for u in updates if None not in (k, t, u[1]) and u[0] == k and u[1] <= t]
        want.append((k, t, n, *(max(known)[1:] if known else (None, None))))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_line_stream_continues_after_a_restart(spark, tmp_path):
    paths = [str(tmp_path / f"service-{i}") for i in range(3)]
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    want = []
    for turn in range(3):
        for i, path in enumerate(paths):
            with open(path, "a", encoding="utf-8") as lines:
                for n in range(turn * (i + 1)):
                    lines.write(f"s{i},{turn},{n}\n")
                    want.append((f"s{i}", turn, n))
        run_available(pull_readings(spark, paths, TextFileLines, stream=True), checkpoint, sink)
    got = spark.read.parquet(sink)
    assert sorted((r.sensor_id, r.ts, r.vc) for r in got.collect()) == sorted(want)
    assert _rows(pull_readings(spark, paths, TextFileLines)) == _rows(got)
