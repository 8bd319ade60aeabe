"""Keeping an intermediate table where every executor can read it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it from there.

    Later uses neither repeat the work before it nor depend on executors that
    may be gone. The folder is new in each run; it stays, as lazy results read
    it, and goes with the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
