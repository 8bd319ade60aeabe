"""User functions callable inline, by registered name and from SQL.

Scalar and table functions are SQL functions: their bodies are Spark
expressions, so the optimizer inlines them and they run in generated code.
The aggregate is a mergeable accumulator ``(sum, count)``: partial
accumulators are built by Spark's own partial aggregation inside each task,
and the registered function only merges those partials and finishes the
mean, so no group is ever gathered whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import split_sql

ID_LENGTH = "id_len"
ID_PIECES = "id_pieces"
MEAN_LEVEL = "mean_level"


def register_id_length(spark: SparkSession) -> str:
    """Register ``id_len(s)``: the number of characters (code points) of ``s``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {ID_LENGTH}(s STRING) RETURNS INT "
              "RETURN char_length(s)")
    return ID_LENGTH


def id_length(col: str | Column) -> Column:
    """Inline form of ``id_len``."""
    return F.char_length(F.col(col) if isinstance(col, str) else col).cast("int")


def register_id_pieces(spark: SparkSession, sep: str = "_") -> str:
    """Register the table function ``id_pieces(s)`` -> rows ``(pos, word)``.

    It cuts ``s`` at each ``sep``, dropping empty pieces at the end; use it
    as ``FROM t, LATERAL id_pieces(t.sensor_id)``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {ID_PIECES}(s STRING) "
        "RETURNS TABLE (pos INT, word STRING) "
        f"RETURN SELECT pos, col AS word FROM (SELECT posexplode({split_sql('s', sep)}))")
    return ID_PIECES


def mean_of_levels(sums: pd.Series, counts: pd.Series = None) -> float:
    """Mean of levels, or of ``(sum, count)`` accumulators (None when empty)."""
    n = sums.count() if counts is None else counts.sum()
    return float(sums.sum()) / float(n) if n else None


def register_mean_level(spark: SparkSession) -> str:
    """Register the mean as an aggregate, by name and in SQL.

    ``mean_level(vc)`` takes the levels themselves, and one task then holds
    all levels of a group. ``mean_level(sum, count)`` merges accumulators
    from ``partial_means``, which suits groups of any size.
    """
    udaf = F.pandas_udf(mean_of_levels, "double")
    spark.udf.register(MEAN_LEVEL, udaf)
    return MEAN_LEVEL


def partial_means(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Accumulators ``(_sum, _cnt)`` per key and task: the partial step of the mean.

    Grouping by the task's partition id keeps one accumulator per key per
    input partition, so even the hottest key reaches the merge as at most
    one row per partition.
    """
    return (df.groupBy(*keys, F.spark_partition_id().alias("_part"))
            .agg(F.sum(F.col(value).cast("long")).alias("_sum"),
                 F.count(value).alias("_cnt")))
