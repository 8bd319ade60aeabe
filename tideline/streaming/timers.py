"""Event-time follow-up timers on a stream, with readings passed through.

Every reading registers a timer for its key at ``time + delay``; readings
registering the same (key, time) share one timer. A timer fires when the
query's watermark passes it, or at once if it is already behind the
watermark when registered. Pending timers per key live in checkpointed
state, and Spark calls back when the watermark passes the earliest one.
The output carries both kinds of rows, tagged ``reading`` and ``timer``; a
late reading for an already fired timer fires it again with its own count,
so summing a timer's rows gives the number of readings that registered it.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def event_timers(stream: DataFrame, key: str, time_ms: str, delay_ms: int,
                 watermark_delay: str = "0 seconds", id_col: str = "reading_id",
                 value_col: str = "vc") -> DataFrame:
    """Readings passed through plus fired timers ``(key, fire_ts, readings)``."""
    timed = stream.withColumn("_event_time", F.timestamp_millis(F.col(time_ms))).withWatermark(
        "_event_time", watermark_delay)
    schema = T.StructType([
        T.StructField("output", T.StringType()), T.StructField(key, stream.schema[key].dataType),
        T.StructField(id_col, T.LongType()), T.StructField(time_ms, T.LongType()),
        T.StructField(value_col, T.IntegerType()), T.StructField("fire_ts", T.LongType()),
        T.StructField("readings", T.LongType())])

    def timer_rows(k, due: dict) -> pd.DataFrame:
        fires = sorted(due)
        return pd.DataFrame({"output": "timer", key: [k] * len(fires), id_col: None, time_ms: None,
                             value_col: None, "fire_ts": fires, "readings": [due[f] for f in fires]})

    def keep(state: GroupState, pending: dict) -> None:
        if pending:
            state.update((list(pending), list(pending.values())))
            state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        pending = dict(zip(*state.get)) if state.exists else {}
        if state.hasTimedOut:
            due = {f: c for f, c in pending.items() if f <= wm}
            keep(state, {f: c for f, c in pending.items() if f > wm})
            if due:
                yield timer_rows(k[0], due)
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        yield pd.DataFrame({"output": "reading", key: pdf[key], id_col: pdf[id_col],
                            time_ms: pdf[time_ms], value_col: pdf[value_col],
                            "fire_ts": None, "readings": None})
        for t in pdf[time_ms].tolist():
            pending[t + delay_ms] = pending.get(t + delay_ms, 0) + 1
        due = {f: c for f, c in pending.items() if f <= wm}
        keep(state, {f: c for f, c in pending.items() if f > wm})
        if due:
            yield timer_rows(k[0], due)

    return timed.groupBy(key).applyInPandasWithState(
        step, schema, "fires array<long>, counts array<long>", "append",
        GroupStateTimeout.EventTimeTimeout)
