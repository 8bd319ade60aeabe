"""Plan checks: native jobs stay in the JVM, scans are chunked, filters reach the scan."""

import glob
import os
import re

import pytest

from datadir import data_root
from tideline.jobs import alerts, levels, over, patterns, reports, running, watermarks, windows
from tideline.operators import transforms
from tideline.plans import ordered

BASE = os.path.join(data_root(), "sf0.01")
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [windows.hourly_sensor_report, windows.session_window,
                                 running.running_sum, running.retract_changelog,
                                 over.over_time_range, over.over_named_window,
                                 patterns.match_followed_by, patterns.match_greedy,
                                 watermarks.late_window_side_output])
def test_native_jobs_have_no_python_nodes(spark, job):
    text = plan(job(spark, BASE))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("job", [running.running_sum, watermarks.lateness_audit,
                                 over.over_unbounded_rows])
def test_ordered_scans_partition_by_chunk(spark, job):
    text = plan(job(spark, BASE, chunk_rows=500))
    assert "hashpartitioning(" in text and "_chunk" in text, text
    # Every window is either per (key, chunk) or the fold over the per-chunk
    # summary ordered by chunk; none spans a whole key or the whole table.
    windows_ = [line for line in text.splitlines() if line.strip().lstrip("+- :").startswith("Window [")]
    assert windows_ and all("_chunk" in line for line in windows_), text


class LoggedResource:
    """A per-task resource that records its opening and closing in a folder."""

    def __init__(self, folder):
        import uuid
        self.path = os.path.join(folder, uuid.uuid4().hex)
        with open(self.path + ".open", "w"):
            pass

    def close(self):
        with open(self.path + ".closed", "w"):
            pass


def test_map_with_resource_closes_on_success_and_failure(spark, tmp_path):
    import pandas as pd
    folder = str(tmp_path)
    df = spark.range(0, 1000, numPartitions=4)

    def double(resource, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(id=batch["id"] * 2)

    out = transforms.map_with_resource(df, "id long", lambda: LoggedResource(folder), double,
                                       lambda r: r.close())
    assert sorted(r.id for r in out.collect()) == list(range(0, 2000, 2))
    opened = glob.glob(os.path.join(folder, "*.open"))
    assert len(opened) == 4 and len(glob.glob(os.path.join(folder, "*.closed"))) == 4

    def fail(resource, batch):
        raise RuntimeError("made-up failure for the test")

    broken = transforms.map_with_resource(spark.range(0, 10, numPartitions=1), "id long",
                                          lambda: LoggedResource(folder), fail, lambda r: r.close())
    with pytest.raises(Exception):
        broken.collect()
    assert len(glob.glob(os.path.join(folder, "*.open"))) == len(
        glob.glob(os.path.join(folder, "*.closed")))


@pytest.fixture
def no_broadcast(spark):
    """A session whose joins all count as too large to broadcast a side."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield spark
    spark.conf.set(setting, before)


#: Jobs that sort each sensor's readings in chunks.
ORDERED_JOBS = [
    windows.dynamic_session,
    windows.session_window,
    levels.high_water_episodes,
    running.running_top_n,
    patterns.match_consecutive,
    patterns.match_group,
    patterns.match_next,
    patterns.match_not,
    patterns.match_within,
    levels.flood_exposure,
    running.running_extreme_row,
    patterns.match_select,
    patterns.match_followed_by,
    over.over_last_rows,
    over.over_named_window,
    alerts.rising_alert,
    running.running_min_max,
    running.running_sum,
    reports.sensor_silence_report,
    windows.sliding_count_window,
]


@pytest.mark.parametrize("job", ORDERED_JOBS, ids=lambda job: job.__name__)
def test_tasks_that_sort_readings_follow_the_row_count(no_broadcast, monkeypatch, job):
    """Readings are dealt out over a planned number of tasks, and stay there for all later steps."""
    monkeypatch.setattr(ordered, "TASK_ROWS", 1000)
    rows = no_broadcast.read.parquet(f"{BASE}/water_readings.parquet").where("vc is not null and vc <> -999").count()
    text = plan(job(no_broadcast, BASE, chunk_rows=5000))
    dealt = re.findall(r"hashpartitioning\((.*?), (\d+)\), (\w+)", text)
    by_chunk = [(int(tasks), origin) for keys, tasks, origin in dealt if "_chunk" in keys]
    assert by_chunk and all(origin == "REPARTITION_BY_NUM" for _, origin in by_chunk), text
    assert all(rows / 1000 <= tasks for tasks, _ in by_chunk), by_chunk


@pytest.mark.parametrize("job", [alerts.rising_alert, windows.sliding_count_window], ids=lambda job: job.__name__)
def test_successive_scans_deal_readings_out_once(spark, job):
    """Every scan joins its summary to the readings, which stay on the first side of the plan."""
    node = job(spark, BASE, chunk_rows=5000)._jdf.queryExecution().optimizedPlan()
    dealt = 0
    while not node.children().isEmpty():
        dealt += node.nodeName() == "RepartitionByExpression"
        node = node.children().head()
    assert dealt == 1


def test_neighbours_are_found_without_joins_of_an_earlier_scan(spark):
    """Numbering and neighbours take one summary each from the readings: two joins, and none inside a summary."""
    text = windows.sliding_count_window(spark, BASE, chunk_rows=5000)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join LeftOuter") == 2, text
