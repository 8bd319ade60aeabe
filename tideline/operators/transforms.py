"""Stateless row operators: maps, flat maps, filters, keyed handlers, side
outputs, unions of streams and redistribution. All are the same in batch
and streaming queries."""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_with_resource(df: DataFrame, schema: T.StructType | str,
                      open_resource: Callable[[], object],
                      map_batch: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None]) -> DataFrame:
    """Map Arrow batches with a resource opened once per task and always closed.

    ``open_resource`` runs in the task before its first batch,
    ``map_batch(resource, batch)`` maps each batch, and ``close_resource``
    runs after the last batch, also when the task fails, so a retried task
    on another executor opens its own resource.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield map_batch(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def tag_outputs(df: DataFrame, columns: Sequence[str | Column], side_when: Column,
                main: str = "main", side: str = "side", tag: str = "output") -> DataFrame:
    """One pass producing a main output (every row) and a side output (rows passing ``side_when``).

    Rows come back tagged; ``write_tagged`` writes each tag to its own folder
    in one job, so the input is read once for both outputs.
    """
    rows = F.array(F.lit(main), F.when(F.coalesce(side_when, F.lit(False)), F.lit(side)))
    return (df.select(F.explode(F.filter(rows, lambda t: t.isNotNull())).alias(tag), *columns))


def write_tagged(df: DataFrame, path: str, tag: str = "output", fmt: str = "parquet",
                 mode: str = "overwrite") -> None:
    """Write each output tag to ``path/<tag>=<value>`` in one job."""
    df.write.mode(mode).partitionBy(tag).format(fmt).save(path)


def redistribute(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over exactly ``n`` partitions, no key deciding placement.

    Round-robin partitioning (sorted inside each input partition first, so a
    retried task sends every row to the same place) gives partitions that
    differ by at most one row per input partition, however skewed the keys.
    Use ``coalesce`` instead to scale down without moving every row.
    """
    return df.repartition(n)


def connect(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
            left_side: str, right_side: str) -> DataFrame:
    """Carry two differently typed inputs together, each recoverable by its side tag.

    Each row becomes ``(side, left struct, right struct)`` with the other
    side's struct null; filtering on ``side`` and expanding the struct gives
    the input back exactly.
    """
    ltype = T.StructType(left.schema.fields)
    rtype = T.StructType(right.schema.fields)
    a = left.select(F.lit(left_side).alias("side"), F.struct(*left.columns).alias(left_name),
                    F.lit(None).cast(rtype).alias(right_name))
    b = right.select(F.lit(right_side).alias("side"), F.lit(None).cast(ltype).alias(left_name),
                     F.struct(*right.columns).alias(right_name))
    return a.unionByName(b)


def co_process(left: DataFrame, right: DataFrame,
               left_handler: Callable[[DataFrame], DataFrame],
               right_handler: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply one handler per side of two connected inputs; both emit one output type."""
    return left_handler(left).unionByName(right_handler(right))
