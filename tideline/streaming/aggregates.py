"""Streaming aggregates: keyed results kept current across micro-batches.

Spark keeps the aggregation state in the checkpoint; each micro-batch emits
the keys whose result changed (``update`` mode). ``upsert_batches`` writes
those changes to a folder per batch, and ``current_state`` reads the latest
value of every key back, which is the aggregate over all input so far.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def upsert_batches(path: str):
    """A ``foreachBatch`` function writing each batch's changed rows under ``path/batch=<id>``.

    Writing a batch id's folder in overwrite mode makes a replayed batch
    idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}")
    return write


def current_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key over all written batches."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (df.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .drop("_r", "_batch", "batch"))


def sums_by_key(stream: DataFrame, key: str, value: str, out: str, where=None) -> DataFrame:
    """Running sum of ``value`` per key as an update stream (partial aggregation per batch)."""
    if where is not None:
        stream = stream.where(where)
    return stream.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def counts_by_key(stream: DataFrame, key: str, out: str = "cnt") -> DataFrame:
    """Running row count per key as an update stream."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def dedup_within(stream: DataFrame, id_col: str, horizon: str) -> DataFrame:
    """Drop re-delivered copies of a row, remembering ids only while copies can still arrive.

    ``horizon`` is how long after the original a copy can arrive. It counts
    from when the stream reads a row, not from a time in the row, so a row
    seen for the first time is kept however late it is. Older ids are
    forgotten, so state stays bounded by the horizon.
    """
    return (stream.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", horizon)
            .dropDuplicatesWithinWatermark([id_col]).drop("_read_at"))
