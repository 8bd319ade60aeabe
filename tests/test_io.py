"""Connectors and row operators: round trips, brute-force decoders, fake transports."""

import csv
import glob
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from datadir import data_root
from tideline.jobs import  transforms
from tideline.sources import tables


def base(scale="sf0.01"):
    return os.path.join(data_root(), scale)


def _int_text(s, bits):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def brute_csv_forward(values):
    """Each message decoded with Python's csv module and the forwarding rules."""
    out = {}
    for part, off, value in values:
        if value is None:
            continue
        fields = next(csv.reader([value]), [])
        if len(fields) != 3 or fields[0] != "sensor_1":
            continue
        ts = _int_text(fields[1], 64)
        vc = None if fields[2] == "" else _int_text(fields[2], 32)
        if ts is None or (fields[2] != "" and vc is None):
            continue
        out[(part, off)] = f"sensor_1,{ts},{'' if vc is None else vc}"
    return out


class FileClient:
    """A stand-in for a hash or index client: appends every request to a file per task."""

    def __init__(self, folder):
        import uuid
        self.path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")
        self.fh = open(self.path, "w", encoding="utf-8")

    def hset(self, name, mapping):
        self.fh.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def bulk(self, actions):
        self.fh.write(json.dumps({"bulk": actions}) + "\n")

    def close(self):
        self.fh.close()


def test_redistribute_is_even_and_whole(spark):
    df = transforms.redistribute(spark, base("odd"), n=12)
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 12
    assert max(sizes) - min(sizes) <= max(2, 0.03 * max(sizes))
    assert df.count() == tables.water_readings(spark, base("odd")).count()


def test_user_function_call_forms_agree(spark):
    sql_form = transforms.udf_scalar(spark, base("odd")).collect()
    by_name = transforms.udf_scalar_by_name(spark, base("odd")).collect()
    assert sorted(sql_form) == sorted(by_name)
    lateral = transforms.lateral_split_join(spark, base("odd")).collect()
    inline = transforms.lateral_split_inline(spark, base("odd")).collect()
    assert sorted(lateral) == sorted(inline)


def test_table_aggregate_top_two_matches_ranking(spark):
    from pyspark.sql import types as T

    from tideline.jobs import running
    from tideline.operators.table_aggregates import table_aggregate, top_two
    df = tables.water_readings(spark, base("odd")).distinct().repartition(7)
    schema = T.StructType([T.StructField("sensor_id", T.StringType()),
                           T.StructField("rank", T.IntegerType()), T.StructField("vc", T.IntegerType())])
    got = table_aggregate(df, ["sensor_id"], "vc", *top_two(), schema)
    assert sorted(got.collect()) == sorted(running.top_n_ranked(spark, base("odd")).collect())


def test_mean_level_takes_levels_or_accumulators(spark):
    from tideline.functions.udfs import register_mean_level
    register_mean_level(spark)
    df = spark.createDataFrame([("a", 1), ("a", 4), ("a", None), ("b", None)], "id string, vc int")
    got = spark.sql("SELECT id, mean_level(vc) AS m FROM {df} GROUP BY id ORDER BY id", df=df).collect()
    assert [tuple(r) for r in got] == [("a", 2.5), ("b", None)]
