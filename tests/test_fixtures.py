"""Small hand-built readings with known answers: patterns, lateness classes, ties."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from synthetic import READING_TYPE
from tideline.jobs import patterns, running, watermarks


def write(folder, rows):
    """rows: (reading_id, sensor_id, ts_ms, vc); arrival time follows reading_id."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_arrays([
        pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows]),
        pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int32()),
        pa.array([1_700_000_000_000_000 + r[0] * 1000 for r in rows], pa.timestamp("us", tz="UTC")),
    ], schema=READING_TYPE)
    pq.write_table(table, os.path.join(folder, "water_readings.parquet"))
    return folder


# Surges (A) at 1, 2, 4, 5 and faults (B) at 3, 6, one reading per second.
SIX = [(1, "s", 1000, 600), (2, "s", 2000, 700), (3, "s", 3000, None),
       (4, "s", 4000, 800), (5, "s", 5000, 900), (6, "s", 6000, -999)]


@pytest.fixture(scope="module")
def six(tmp_path_factory):
    return write(str(tmp_path_factory.mktemp("six")), SIX)


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


@pytest.mark.parametrize("chunk_rows", [1 << 20, 2])
def test_pattern_fixtures(spark, six, chunk_rows):
    kw = {"chunk_rows": chunk_rows}
    assert pairs(patterns.match_times(spark, six, **kw), "first_id", "second_id") == [(1, 2), (2, 4), (4, 5)]
    runs = sorted(tuple(r.ids) for r in patterns.match_times_range(spark, six, **kw).collect())
    assert runs == sorted([(1, 2), (1, 2, 4), (1, 2, 4, 5), (2, 4), (2, 4, 5), (4, 5)])
    assert pairs(patterns.match_next(spark, six, **kw), "surge_id", "fault_id") == [(2, 3), (5, 6)]
    assert pairs(patterns.match_followed_by(spark, six, **kw), "surge_id", "fault_id") == \
        [(1, 3), (2, 3), (4, 6), (5, 6)]
    assert pairs(patterns.match_followed_by_any(spark, six), "surge_id", "fault_id") == \
        [(1, 3), (1, 6), (2, 3), (2, 6), (4, 6), (5, 6)]
    assert pairs(patterns.match_consecutive(spark, six, **kw), "first_id", "second_id") == [(1, 2), (4, 5)]
    assert pairs(patterns.match_combinations(spark, six), "first_id", "second_id") == \
        [(1, 2), (1, 4), (1, 5), (2, 4), (2, 5), (4, 5)]
    opt = sorted((tuple(r.loop_ids), r.end_id) for r in patterns.match_optional(spark, six, **kw).collect())
    assert opt == sorted([((1, 2), 3), ((4, 5), 6), ((), 3), ((), 6)])
    grp = [(tuple(r.surge_ids), tuple(r.fault_ids)) for r in patterns.match_group(spark, six, **kw).collect()]
    assert grp == [((2, 5), (3, 6))]
    assert pairs(patterns.match_within(spark, six, **kw), "surge_id", "fault_id") == [(2, 3), (5, 6)]
    assert pairs(patterns.match_not(spark, six, **kw), "surge_id", "next_id") == [(1, 2), (4, 5)]
    until = sorted(tuple(r.ids) for r in patterns.match_until(spark, six, **kw).collect())
    assert until == [(1, 2), (4, 5)]
    assert pairs(patterns.match_iterative(spark, six, **kw), "first_id", "second_id") == \
        [(1, 2), (2, 4), (4, 5)]


def test_greedy_documented_case(spark, tmp_path):
    base = write(str(tmp_path), [(1, "s", 1000, 600), (2, "s", 2000, 700), (3, "s", 3000, 800),
                                 (4, "s", 4000, 450), (5, "s", 5000, 10)])
    got = sorted((tuple(r.loop_ids), r.end_id) for r in patterns.match_greedy(spark, base).collect())
    assert got == [((1, 2, 3), 4), ((2, 3), 4)]


def test_lateness_classes(spark, tmp_path):
    # One sensor; event seconds 1, 8, 2, 11, 3, 5 in arrival order.
    secs = [1, 8, 2, 11, 3, 5]
    base = write(str(tmp_path), [(i + 1, "s", t * 1000, 1) for i, t in enumerate(secs)])
    counts = sorted((r.window_start.second, r.cnt, r.late_cnt)
                    for r in watermarks.late_window_side_output(spark, base).collect())
    assert counts == [(0, 2, 1), (5, 2, 0), (10, 1, 0)]
    assert [r.reading_id for r in watermarks.late_rows(spark, base).collect()] == [5]
    audit = {r.reading_id: r.max_before for r in watermarks.lateness_audit(spark, base).collect()}
    assert audit == {1: None, 2: 1000, 3: 8000, 4: 8000, 5: 11000, 6: 11000}


def test_running_ties_and_first_rows(spark, tmp_path):
    # Levels 20, 50, 50 for one sensor, 10, 30 for another (arrival order = id).
    base = write(str(tmp_path), [(1, "a", 2000, 20), (2, "a", 4000, 50), (3, "a", 6000, 50),
                                 (4, "b", 3000, 10), (5, "b", 5000, 30)])
    ext = {r.reading_id: r.max_reading_id for r in running.running_extreme_row(spark, base).collect()}
    assert ext == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    sums = {r.reading_id: (r.first_ts, r.sum_vc) for r in running.running_sum(spark, base).collect()}
    assert sums == {1: (2000, 20), 2: (2000, 70), 3: (2000, 120), 4: (3000, 10), 5: (3000, 40)}
    tops = {r.reading_id: list(r.top3) for r in running.running_top_n(spark, base).collect()}
    assert tops[3] == [50, 50, 20] and tops[5] == [30, 10]


def test_jobs_accept_empty_input(spark, tmp_path):
    from tideline.jobs import alerts, over, windows
    base = write(str(tmp_path), [])
    for job in (windows.hourly_sensor_report, windows.session_window, windows.count_window,
                running.running_sum, running.running_top_n, running.jump_alert,
                over.over_last_rows, over.over_time_range, patterns.match_greedy,
                patterns.match_iterative, watermarks.late_window_side_output,
                watermarks.sql_tumble_report, alerts.rising_alert):
        assert job(spark, base).count() == 0, job.__name__


def test_boundaries_and_equal_times(spark, tmp_path):
    from tideline.jobs import over, windows
    # A reading on a window's end opens the next window; readings exactly one
    # session gap apart share a session; equal times share a RANGE result.
    base = write(str(tmp_path), [(1, "s", 0, 1), (2, "s", 10_000, 2), (3, "s", 16_000, 4),
                                 (4, "s", 16_000, 8), (5, "s", 22_001, 16)])
    tumbling = sorted((r.window_start.second, r.cnt) for r in windows.tumbling_window(spark, base).collect())
    assert tumbling == [(0, 1), (10, 3), (20, 1)]
    sessions = sorted((r.cnt, r.sum_vc) for r in windows.session_window(spark, base).collect())
    assert sessions == [(1, 1), (1, 16), (3, 14)]
    ranged = {r.reading_id: r.sum_vc for r in over.over_unbounded_range(spark, base).collect()}
    assert ranged[3] == ranged[4] == 15
    rows = {r.reading_id: r.sum_vc for r in over.over_unbounded_rows(spark, base).collect()}
    assert (rows[3], rows[4]) == (7, 15)
