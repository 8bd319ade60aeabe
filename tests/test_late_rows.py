"""Streams with rows that land late, and rule tables of any size. All rows are made up for the tests."""

import datetime as dt
import glob
import json
import os

from test_io import FileClient
from tideline.operators.joins import as_of_rules
from tideline.sources.tables import READING_SCHEMA
from tideline.streaming import jobs

START = dt.datetime(2024, 1, 1)


def _land(spark, folder, *readings):
    rows = [(i, "sensor_1", i * 1000, i, START + dt.timedelta(minutes=minute)) for i, minute in readings]
    spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_first_reading_survives_dedup(spark, tmp_path):
    land, ck, sink = (str(tmp_path / name) for name in ("land", "ck", "sink"))
    for batch in ([(1, 0), (2, 60)], [(3, 61), (2, 60)], [(4, 29), (1, 0)], [(5, 62)]):
        _land(spark, land, *batch)
        jobs.reading_dedup(spark, land, ck, sink)
    assert sorted(r.reading_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4, 5]


def test_each_reading_comes_out_once_after_any_stop(spark, tmp_path):
    """Copies far behind the stream's clock, first readings later still, and ids on both sides of a block's edge."""
    land, ck, sink = (str(tmp_path / name) for name in ("land", "ck", "sink"))
    edge = 4096
    for batch in ([(edge, 0), (edge - 1, 0), (-1, 0)], [(3 * edge, 600_000)], [(edge, 0), (7, 1), (7, 1)], [(7, 1), (-1, 0), (8, 0)]):
        _land(spark, land, *batch)
        jobs.reading_dedup(spark, land, ck, sink)
    assert sorted(r.reading_id for r in spark.read.parquet(sink).collect()) == [-1, 7, 8, edge - 1, edge, 3 * edge]


def test_late_copy_does_not_replace_newer_reading(spark, tmp_path):
    land, ck, sent = (str(tmp_path / name) for name in ("land", "ck", "sent"))
    os.makedirs(sent)
    for batch in ([(1, 0), (2, 1)], [(1, 0)]):
        _land(spark, land, *batch)
        jobs.latest_hash(spark, land, ck, lambda: FileClient(sent))
    state = {}
    for path in sorted(glob.glob(os.path.join(sent, "*.jsonl")), key=os.path.getmtime):
        for line in open(path, encoding="utf-8"):
            state.update(json.loads(line)["mapping"])
    assert json.loads(state["sensor_1"])["vc"] == 2


def test_many_rules_give_the_same_as_few(spark):
    at = lambda minute: None if minute is None else START + dt.timedelta(minutes=minute)
    rows = spark.createDataFrame([(i, at(m)) for i, m in enumerate([0, 1, 2, 2, 5, 99, None])], "id long, t timestamp")
    rules = spark.createDataFrame([(1, at(1), "a"), (2, at(2), "b"), (3, at(2), "c"), (4, at(6), None)],
                                  "rule long, since timestamp, value string")
    few, many = [sorted(map(tuple, as_of_rules(rows, rules, "t", "since", ["since", "rule"], ["value"],
                                               max_rule_rows=most).select("id", "value").collect()))
                 for most in (100, 1)]
    assert few == many == [(0, None), (1, "a"), (2, "c"), (3, "c"), (4, "c"), (5, None), (6, None)]
