"""User table aggregates: many rows in, many rows out per key, with bounded state.

A table aggregate is four plain functions: ``create()`` makes an empty
accumulator, ``add(acc, value)`` folds one value in, ``merge(a, b)``
combines two accumulators, and ``emit(acc)`` yields the output rows. It runs
in two phases, like Spark's own partial aggregation: each task folds its rows
into one accumulator per key (Arrow batches, no shuffle), the accumulators
are shuffled by key, and each key's accumulators (at most one per input
partition) are merged and emitted. No key's rows are ever gathered in one
place, so a hot key costs one accumulator per task.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def table_aggregate(df: DataFrame, keys: Sequence[str], value: str,
                    create: Callable[[], object], add: Callable[[object, object], object],
                    merge: Callable[[object, object], object],
                    emit: Callable[[object], list[tuple]],
                    out_schema: T.StructType) -> DataFrame:
    """Run a user table aggregate of ``value`` per key; ``out_schema`` lists keys then emitted fields.

    Accumulators must be JSON-serialisable (lists, numbers, strings).
    """
    keys = list(keys)
    acc_schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("_acc", T.StringType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                acc = accs.get(key)
                if acc is None:
                    acc = create()
                for v in group[value].tolist():
                    if v is not None and v == v:
                        acc = add(acc, v)
                accs[key] = acc
        if accs:
            rows = [(*[None if (isinstance(x, float) and x != x) else x for x in k], json.dumps(a))
                    for k, a in accs.items()]
            yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    def final(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for text in pdf["_acc"].tolist():
            acc = merge(acc, json.loads(text))
        rows = [(*key, *row) for row in emit(acc)]
        return pd.DataFrame(rows, columns=out_schema.names)

    partials = df.select(*keys, value).mapInPandas(partial, acc_schema)
    return partials.groupBy(*keys).applyInPandas(final, out_schema)


def top_two():
    """The two highest values with ranks (equal values take both ranks), as a table aggregate."""
    def create():
        return []

    def add(acc, v):
        return sorted(acc + [v], reverse=True)[:2]

    def merge(a, b):
        return sorted(a + b, reverse=True)[:2]

    def emit(acc):
        return [(rank + 1, v) for rank, v in enumerate(acc)]

    return create, add, merge, emit
