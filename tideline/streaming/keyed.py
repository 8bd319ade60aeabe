"""Keyed streaming operators with small per-key state: first-seen rows, top-n
values and rankings that re-emit what changed.

All take rows that arrive in order (later micro-batches hold later rows) and
keep their state in the query's checkpoint, so they continue across restarts.
"""

from __future__ import annotations

import heapq
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def first_seen(stream: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Emit, once and forever, the earliest row (smallest ``order``) of each key.

    The state per key is one flag, kept without expiry, so a key seen again
    months later is still dropped. A null key value forms its own key.
    """
    keys, columns = list(keys), list(columns)
    schema = T.StructType([stream.schema[c] for c in columns])

    def pick(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            return
        state.update((True,))
        yield pdf.sort_values(order, kind="stable").head(1)[columns]

    return stream.groupBy(*keys).applyInPandasWithState(
        pick, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def once_ever(stream: DataFrame, id_col: str, block: int = 4096) -> DataFrame:
    """The first row of each id, however late it comes, and none of its copies, however long after.

    Ids are whole numbers that mostly lie close together, as counters give
    them. ``block`` neighbouring ids share one state, a bit for each, so that
    all ids ever seen can be kept: a billion take 125 MB over all executors.
    Rows without an id are dropped.
    """
    columns = stream.columns

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(block, np.uint8)
        for rows in batches:
            rows = rows.drop_duplicates(id_col)
            at = (rows[id_col] % block).to_numpy()
            new = seen[at] == 0
            seen[at] = 1
            yield rows.loc[new, columns]
        state.update((np.packbits(seen).tobytes(),))

    blocks = stream.where(F.col(id_col).isNotNull()).withColumn("_block", F.floor(F.col(id_col) / block))
    return blocks.groupBy("_block").applyInPandasWithState(
        unseen, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


def running_top(stream: DataFrame, keys: Sequence[str], order: str, value: str, n: int,
                columns: Sequence[str], out: str = "top") -> DataFrame:
    """After each row, the ``n`` largest non-null values of its key so far, descending.

    The state per key is at most ``n`` values.
    """
    keys, columns = list(keys), list(columns)
    vtype = stream.schema[value].dataType
    schema = T.StructType([stream.schema[c] for c in columns] + [T.StructField(out, T.ArrayType(vtype))])

    def scan(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        top = sorted(state.get[0]) if state.exists else []
        results = []
        for v in pdf[value].tolist():
            if v is not None and v == v:
                if len(top) < n:
                    heapq.heappush(top, int(v))
                elif int(v) > top[0]:
                    heapq.heapreplace(top, int(v))
            results.append(sorted(top, reverse=True))
        state.update((list(top),))
        result = pdf[columns].copy()
        result[out] = results
        yield result

    return stream.groupBy(*keys).applyInPandasWithState(
        scan, schema, f"top array<{vtype.simpleString()}>", "append", GroupStateTimeout.NoTimeout)


def ranked_top(stream: DataFrame, key: str, value: str, n: int, rank_name: str = "rank") -> DataFrame:
    """The ``n`` highest non-null values per key with ranks; each batch re-emits the ranks that changed.

    Downstream, the latest row per (key, rank) is the current ranking.
    """
    ktype = stream.schema[key].dataType
    vtype = stream.schema[value].dataType
    schema = T.StructType([T.StructField(key, ktype), T.StructField(rank_name, T.IntegerType()),
                           T.StructField(value, vtype)])

    def rank(keyv: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        old = list(state.get[0]) if state.exists else []
        vals = [int(v) for v in pdf[value].tolist() if v is not None and v == v]
        new = sorted(old + vals, reverse=True)[:n]
        state.update((new,))
        changed = [(i + 1, v) for i, v in enumerate(new) if i >= len(old) or old[i] != v]
        if changed:
            yield pd.DataFrame({key: [keyv[0]] * len(changed), rank_name: [r for r, _ in changed],
                                value: [v for _, v in changed]})

    return stream.groupBy(key).applyInPandasWithState(
        rank, schema, f"top array<{vtype.simpleString()}>", "append", GroupStateTimeout.NoTimeout)
