"""Running folds by a user's own function: after each row, the new row folded into the result so far.

Such a function can't be merged from parts, so the rows of a key are taken one
after the other. A table is scanned in sorted order, with one result in memory
however many rows a key has; a stream keeps each key's result in its state.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Fold = Callable[[Any, Any], Any]


def running_fold(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], fold: Fold,
                 name: str, result_type: str) -> DataFrame:
    """``columns`` of each row, and ``name``: ``fold(result so far, row)``, per key in ``order``.

    The result so far is None for a key's first row; ``row`` has ``columns``
    as attributes. ``fold`` returns a value of ``result_type`` (a Spark type).
    ``keys`` and ``order`` must be among ``columns``. A row whose ``order``
    isn't above that of the row before it is a repeated delivery: it's left
    out. Null keys form a key of their own. On a stream, rows must arrive in
    order; where batches are cut doesn't matter.
    """
    keys, columns = list(keys), list(columns)
    result = T._parse_datatype_string(f"{name} {result_type}").fields[0]
    schema = T.StructType([df.schema[c] for c in columns] + [result])
    scan = _stream_fold if df.isStreaming else _table_fold
    return scan(df.select(*columns), keys, order, fold, schema)


def _table_fold(df: DataFrame, keys: list[str], order: str, fold: Fold, schema: T.StructType) -> DataFrame:
    arrow, columns = to_arrow_schema(schema), df.columns
    at, place = [columns.index(k) for k in keys], columns.index(order)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = namedtuple("Row", columns)._make
        current = last = so_far = None
        for batch in batches:
            kept, results = [], []
            for i, values in enumerate(zip(*[column.to_pylist() for column in batch.columns])):
                key = [values[k] for k in at]
                if key != current:
                    current, so_far = key, None
                elif values[place] <= last:
                    continue
                last = values[place]
                so_far = fold(so_far, make(values))
                kept.append(i)
                results.append(so_far)
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(results, arrow.types[-1])], schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(scan, schema)


def _stream_fold(df: DataFrame, keys: list[str], order: str, fold: Fold, schema: T.StructType) -> DataFrame:
    columns, name = df.columns, schema.names[-1]
    whole = [isinstance(df.schema[c].dataType, T.IntegralType) for c in columns]
    state_schema = T.StructType([T.StructField("so_far", schema[name].dataType), T.StructField("last", df.schema[order].dataType)])

    def plain(column: pd.Series, integral: bool) -> list:
        """Values as a table scan gives them: None for a missing one, and whole numbers as int."""
        return [None if v is None or v != v else int(v) if integral else v for v in column.tolist()]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        make = namedtuple("Row", columns)._make
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        so_far, last = state.get if state.exists else (None, None)
        kept, results = [], []
        for i, values in enumerate(zip(*[plain(rows[c], w) for c, w in zip(columns, whole)])):
            row = make(values)
            if last is None or getattr(row, order) > last:
                last = getattr(row, order)
                so_far = fold(so_far, row)
                kept.append(i)
                results.append(so_far)
        state.update((so_far, last))
        yield rows.iloc[kept].assign(**{name: results})

    return df.groupBy(*keys).applyInPandasWithState(step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)
