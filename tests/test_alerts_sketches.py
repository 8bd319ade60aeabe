"""Alerts, timers and sketches checked against brute force on the same rows."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import synthetic
from datadir import data_root
from tideline.jobs import alerts, sketches
from tideline.operators.alerts import rising_alerts
from tideline.plans import ordered


def distinct_readings(base: str) -> pd.DataFrame:
    df = pq.read_table(os.path.join(base, "water_readings.parquet")).to_pandas()
    return df.drop_duplicates("reading_id")


def brute_rising(df: pd.DataFrame, span: int) -> set:
    """The alert rules walked row by row, one sensor at a time."""
    out = set()
    df = df[df["vc"].notna()].sort_values(["sensor_id", "ts", "reading_id"])
    for sensor, g in df.groupby("sensor_id", sort=False):
        prev, armed = None, None
        for ts, vc in zip(g["ts"].tolist(), g["vc"].tolist()):
            if armed is not None and ts > armed + span:
                out.add((sensor, armed, armed + span))
                armed = None
            rise = prev is None or vc > prev
            if rise and armed is None:
                armed = ts
            elif not rise:
                armed = None
            prev = vc
        if armed is not None:
            out.add((sensor, armed, armed + span))
    return out


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    return synthetic.write_readings(str(tmp_path_factory.mktemp("dense")), n=900, seed=11)


@pytest.mark.parametrize("chunk_rows", [ordered.DEFAULT_CHUNK_ROWS, 50])
def test_rising_alert_matches_row_by_row_rules(spark, dense_dir, chunk_rows):
    for base in (dense_dir, os.path.join(data_root(), "sf0.001")):
        got = {tuple(r) for r in alerts.rising_alert(spark, base, chunk_rows=chunk_rows).collect()}
        assert got == brute_rising(distinct_readings(base), 5000)


@pytest.mark.parametrize("rows,expected", [
    ([(1, 10), (3, 20), (7, 30)], {(1000, 6000), (7000, 12000)}),
    ([(1, 10), (3, 10)], set()),
    ([(1, 10), (6, 5)], set()),
    ([(1, 10), (7, 5)], {(1000, 6000)}),
    ([], set()),
])
def test_rising_alert_fixtures(spark, rows, expected):
    df = spark.createDataFrame([(i, "s", sec * 1000, vc) for i, (sec, vc) in enumerate(rows)],
                               "reading_id long, sensor_id string, ts long, vc int")
    chunking = ordered.Chunking("ts")
    out = rising_alerts(df, ["sensor_id"], ["ts", "reading_id"], "ts", "vc", 5000, chunking)
    assert {(r.armed_ts, r.alert_ts) for r in out.collect()} == expected


@pytest.mark.parametrize("chunking", [ordered.Chunking("ts"), ordered.Chunking("ts", (0, 3000, 7000, 8000), (1, 1, 1, 1))],
                         ids=["one chunk", "several chunks"])
def test_rising_alert_on_odd_rows(spark, chunking):
    """Made-up readings without a sensor, a time or a level, and two falls at one time with a rise between them."""
    df = spark.createDataFrame([
        (1, None, 1000, 5), (2, None, 3000, 4), (3, None, 9000, 6),
        (4, "a", 0, 10), (5, "a", 7000, 3), (6, "a", 7000, 5), (7, "a", 7000, 4), (8, "a", 8000, 9), (9, "a", 8500, None),
        (10, "b", None, 30), (11, "b", 1000, 40), (12, "b", 7000, 41), (13, "b", 7500, 41),
    ], "reading_id long, sensor_id string, ts long, vc int")
    out = rising_alerts(df, ["sensor_id"], ["ts", "reading_id"], "ts", "vc", 5000, chunking)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(None, 9000, 14000), ("a", 0, 5000), ("a", 8000, 13000), ("b", 1000, 6000)], key=str)


def test_quantiles_within_rank_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = sketches.approx_level_quantiles(spark, base).toPandas()
    df = distinct_readings(base)
    df = df[df["vc"].notna()]
    df["day"] = pd.to_datetime(df["ts"], unit="ms", utc=True).dt.date
    groups = {k: np.sort(g["vc"].to_numpy()) for k, g in df.groupby(["sensor_id", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.sensor_id, r.day)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            below = np.searchsorted(vals, v, "left")
            at_or_below = np.searchsorted(vals, v, "right")
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_active_sensors_within_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = sketches.approx_active_sensors(spark, base).toPandas()
    df = pq.read_table(os.path.join(base, "water_readings.parquet")).to_pandas()
    df["hour"] = pd.to_datetime(df["ts"] // 3_600_000 * 3_600_000, unit="ms")
    exact = df.groupby("hour").agg(readings=("reading_id", "nunique"), sensors=("sensor_id", "nunique"))
    got["hour"] = pd.to_datetime(got["hour_start"])
    merged = got.merge(exact, left_on="hour", right_index=True, how="outer")
    assert merged["readings_x"].notna().all() and merged["readings_y"].notna().all()
    assert (merged["readings_x"] == merged["readings_y"]).all()
    err = (merged["active_sensors"] - merged["sensors"]).abs()
    assert (err <= np.maximum(1, 0.05 * merged["sensors"])).all()


def test_timers_count_registering_readings(spark):
    base = os.path.join(data_root(), "odd")
    df = distinct_readings(base)
    got = {(r.sensor_id, r.fire_ts): r.readings for r in alerts.event_timer(spark, base).collect()}
    want = defaultdict(int)
    for s, ts in zip(df["sensor_id"], df["ts"]):
        want[(s, ts + 3000)] += 1
    assert got == dict(want)
