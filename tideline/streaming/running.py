"""Running aggregates per key on a stream, kept in checkpointed state.

Each micro-batch's rows of a key are sorted by the order columns and folded
on from the key's stored accumulators: sums and counts continue, extremes
compare with the stored extreme, ``first`` keeps the stored first value and
``last`` starts from the stored last value. Rows must arrive in order (every
row of a later micro-batch comes after those of earlier ones). State per key
is a few numbers, however long the stream runs.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KINDS = ("sum", "count", "min", "max", "first", "last")


def _fold(kind: str, vals: pd.Series, seed_v, seed_n: int, inclusive: bool):
    """Running values of one aggregate over ``vals`` from the seed; returns (series, new seed)."""
    present = vals.notna()
    n = seed_n + present.cumsum()
    if kind == "count":
        out = n.astype("float64")
        new = (float(n.iloc[-1]), int(n.iloc[-1]))
    elif kind == "sum":
        s = (0 if seed_v is None else seed_v) + vals.fillna(0).cumsum()
        out = s.where(n > 0)
        new = (float(s.iloc[-1]) if n.iloc[-1] > 0 else None, int(n.iloc[-1]))
    elif kind in ("min", "max"):
        arr = vals.to_numpy(dtype="float64")
        start = np.nan if seed_v is None else float(seed_v)
        acc = (np.fmin if kind == "min" else np.fmax).accumulate(np.concatenate([[start], arr]))[1:]
        out = pd.Series(acc, index=vals.index)
        new = (None if np.isnan(acc[-1]) else float(acc[-1]), int(n.iloc[-1]))
    elif kind == "first":
        if seed_v is not None:
            out = pd.Series(float(seed_v), index=vals.index)
        else:
            out = vals.where(present).bfill().where(n > 0)
            out = pd.Series(out.dropna().iloc[0] if present.any() else np.nan, index=vals.index).where(n > 0)
        first = seed_v if seed_v is not None else (vals[present].iloc[0] if present.any() else None)
        new = (None if first is None else float(first), int(n.iloc[-1]))
    elif kind == "last":
        out = vals.ffill()
        if seed_v is not None:
            out = out.fillna(float(seed_v))
        last = out.iloc[-1]
        new = (None if pd.isna(last) else float(last), int(n.iloc[-1]))
    else:
        raise ValueError(kind)
    if not inclusive:
        before = {"count": float(seed_n), "sum": seed_v if seed_n else None}.get(kind, seed_v)
        out = out.shift(1)
        out.iloc[0] = np.nan if before is None else before
    return out, new


def running_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str], aggs: Sequence[tuple]) -> DataFrame:
    """Add running aggregates ``(name, kind, source column, inclusive)`` per key to a stream.

    Sources are integer columns; results are 64-bit integers (``count``
    counts non-null values of its source).
    """
    keys, order, columns = list(keys), list(order), list(columns)
    out_schema = T.StructType([stream.schema[c] for c in columns]
                              + [T.StructField(a[0], T.LongType()) for a in aggs])
    state_fields = []
    for name, *_ in aggs:
        state_fields += [f"{name}_v double", f"{name}_n long"]
    state_schema = ", ".join(state_fields)

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        pdf = pdf.reset_index(drop=True)
        seeds = state.get if state.exists else tuple([None, 0] * len(aggs))
        out = pdf[columns].copy()
        new_state = []
        for i, (name, kind, src, inclusive) in enumerate(aggs):
            vals = pdf[src].astype("float64")
            seed_v, seed_n = seeds[2 * i], seeds[2 * i + 1] or 0
            series, (v, nn) = _fold(kind, vals, seed_v, seed_n, inclusive)
            out[name] = series.round().astype("Int64")
            new_state += [v, nn]
        state.update(tuple(new_state))
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
