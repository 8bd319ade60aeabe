"""Typed access to the monitoring tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READING_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

WORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

COMMAND_SCHEMA = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "water_readings": READING_SCHEMA,
    "probe_readings": PROBE_SCHEMA,
    "storm_readings": READING_SCHEMA,
    "reading_lines": LINE_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "word_lines": WORD_LINE_SCHEMA,
    "switch_commands": COMMAND_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred from the data)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table read as a stream of its files; the pattern lets it be a single file or a folder."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{table_path(base_dir, name)}*")


def water_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "water_readings")


def probe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "probe_readings")


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_lines")


def topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def switch_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "switch_commands")
