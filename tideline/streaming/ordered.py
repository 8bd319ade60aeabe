"""OVER-style row frames on a stream, in event order.

Spark refuses OVER windows on streams, and readings arrive out of event
order. Each key's rows therefore wait in state (an ordered buffer) until the
watermark passes them; released rows are applied in ``(time, id)`` order to
a running sum and to the last few values the frame needs, and emitted with
their frame's result. Rows later than the watermark are dropped by Spark, so
its delay must cover the stream's disorder.
"""

from __future__ import annotations

from collections import deque
from itertools import groupby
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def frame_sums(stream: DataFrame, key: str, time_ms: str, id_col: str, value: str,
               disorder: str, preceding: int | None = None, out: str = "sum_vc",
               range_ms: int | None = None) -> DataFrame:
    """Per key in event order, the sum of non-null ``value`` over a frame.

    ``preceding=None`` sums from the key's first row (``UNBOUNDED PRECEDING``);
    ``preceding=k`` sums this row and the ``k`` rows before it; ``range_ms``
    sums the rows with time in ``[t - range_ms, t]``, rows of equal time
    included. The sum is null while every value in the frame is null. State
    per key: the buffer of rows not yet passed by the watermark, the running
    sum, and the last ``k`` values or the values still inside the range.
    """
    timed = stream.withColumn("_event_time", F.timestamp_millis(F.col(time_ms))).withWatermark(
        "_event_time", disorder)
    schema = T.StructType([T.StructField(key, stream.schema[key].dataType),
                           T.StructField(id_col, T.LongType()), T.StructField(time_ms, T.LongType()),
                           T.StructField(value, T.IntegerType()), T.StructField(out, T.LongType())])
    state_schema = ("total long, seen long, tail array<long>, tail_t array<long>, "
                    "buf_t array<long>, buf_id array<long>, buf_v array<long>")

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        if state.exists:
            total, seen, tail, tail_t, bt, bi, bv = state.get
            tail, tail_t = list(tail), list(tail_t)
            buf = list(zip(bt, bi, bv))
        else:
            total, seen, tail, tail_t, buf = 0, 0, [], [], []
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            vals = [None if v is None or v != v else int(v) for v in pdf[value].tolist()]
            buf += list(zip(pdf[time_ms].tolist(), pdf[id_col].tolist(), vals))
        buf.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in buf if r[0] < wm]
        buf = [r for r in buf if r[0] >= wm]
        rows = {key: [], id_col: [], time_ms: [], value: [], out: []}
        if range_ms is not None:
            window = deque(zip(tail_t, tail))
            inside, count = sum(x for x in tail if x is not None), sum(x is not None for x in tail)
            for t, peers in groupby(ready, key=lambda r: r[0]):
                peers = list(peers)
                for _, _, v in peers:
                    window.append((t, v))
                    if v is not None:
                        inside, count = inside + v, count + 1
                while window and window[0][0] < t - range_ms:
                    _, old = window.popleft()
                    if old is not None:
                        inside, count = inside - old, count - 1
                result = inside if count else None
                for _, rid, v in peers:
                    for name, x in ((key, k[0]), (id_col, rid), (time_ms, t), (value, v),
                                    (out, result)):
                        rows[name].append(x)
            tail_t, tail = [w[0] for w in window], [w[1] for w in window]
            ready = []
        for t, rid, v in ready:
            if preceding is None:
                if v is not None:
                    total += v
                    seen += 1
                result = total if seen else None
            else:
                frame = [x for x in tail + [v] if x is not None]
                result = sum(frame) if frame else None
                tail = (tail + [v])[-preceding:] if preceding else []
            for name, x in ((key, k[0]), (id_col, rid), (time_ms, t), (value, v), (out, result)):
                rows[name].append(x)
        state.update((total, seen, tail, tail_t, [r[0] for r in buf], [r[1] for r in buf],
                      [r[2] for r in buf]))
        if buf:
            state.setTimeoutTimestamp(max(buf[0][0] + 1, wm + 1))
        if rows[id_col]:
            yield pd.DataFrame(rows).astype({value: "Int32", out: "Int64"})

    return timed.groupBy(key).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


def ordered_scan(stream: DataFrame, key: str, time_ms: str, id_col: str, columns: list[str],
                 disorder: str, step, out_schema: T.StructType) -> DataFrame:
    """Apply ``step(carry, row) -> (carry, out_rows)`` to each key's rows in event order.

    ``carry`` is a small JSON-serialisable dict kept per key (the matcher's
    partial matches, the previous row, ...), ``row`` a dict of ``columns``;
    ``out_rows`` are dicts of ``out_schema`` fields. Rows wait in the
    ordered buffer until the watermark passes them, exactly as for
    ``frame_sums``; ``step`` must be a self-contained function.
    """
    import json

    timed = stream.withColumn("_event_time", F.timestamp_millis(F.col(time_ms))).withWatermark(
        "_event_time", disorder)
    names = out_schema.names

    def run(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        if state.exists:
            carry_text, bt, bi, brow = state.get
            carry = json.loads(carry_text)
            buf = list(zip(bt, bi, brow))
        else:
            carry, buf = {}, []
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            for rec in pdf[columns].astype(object).where(pdf[columns].notna(), None).to_dict("records"):
                buf.append((int(rec[time_ms]), int(rec[id_col]), json.dumps(rec, default=int)))
        buf.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in buf if r[0] < wm]
        buf = [r for r in buf if r[0] >= wm]
        produced = []
        for _, _, text in ready:
            carry, out = step(carry, json.loads(text))
            produced.extend(out)
        state.update((json.dumps(carry), [r[0] for r in buf], [r[1] for r in buf],
                      [r[2] for r in buf]))
        if buf:
            state.setTimeoutTimestamp(max(buf[0][0] + 1, wm + 1))
        if produced:
            yield pd.DataFrame(produced, columns=names)

    return timed.groupBy(key).applyInPandasWithState(
        run, out_schema, "carry string, buf_t array<long>, buf_id array<long>, buf_row array<string>",
        "append", GroupStateTimeout.EventTimeTimeout)
