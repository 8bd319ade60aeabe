"""Removing re-delivered copies of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def once_per_id(df: DataFrame) -> DataFrame:
    """Keep one row per id where a re-delivered copy repeats every column of the original.

    A distinct over all columns is a hash aggregate with a map-side partial
    step (no sort), shuffled on the hash of the whole row, so it spreads
    evenly however skewed the sensors are; a later grouping by sensor or
    window then aggregates partially before its own, much smaller, shuffle.
    """
    return df.distinct()
