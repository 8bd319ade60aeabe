"""Rising-level alerts on a stream: readings pass through, alerts go to a side output.

Readings arrive out of event order, so each sensor's readings wait in state
(an ordered buffer) until the watermark passes them; then they are applied
in event order to the alert rules, whose own state is the last level and the
armed timer. A timer fires once the watermark has passed its deadline with
no cancelling reading at or before it. Readings later than the watermark are
dropped by Spark, so its delay must cover the stream's disorder.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def rising_alerts(stream: DataFrame, key: str, time_ms: str, id_col: str, value: str, span: int,
                  disorder: str) -> DataFrame:
    """Rows tagged ``reading`` (every input row) and ``alert`` (``armed_ts``, ``alert_ts``)."""
    timed = stream.withColumn("_event_time", F.timestamp_millis(F.col(time_ms))).withWatermark(
        "_event_time", disorder)
    schema = T.StructType([
        T.StructField("output", T.StringType()), T.StructField(key, stream.schema[key].dataType),
        T.StructField(id_col, T.LongType()), T.StructField(time_ms, T.LongType()),
        T.StructField(value, T.IntegerType()), T.StructField("armed_ts", T.LongType()),
        T.StructField("alert_ts", T.LongType())])
    state_schema = ("prev long, armed long, buf_t array<long>, buf_id array<long>, "
                    "buf_v array<long>")

    def alerts_frame(k, armed_list):
        return pd.DataFrame({"output": "alert", key: [k] * len(armed_list), id_col: None,
                             time_ms: None, value: None, "armed_ts": armed_list,
                             "alert_ts": [a + span for a in armed_list]})

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        if state.exists:
            prev, armed, bt, bi, bv = state.get
            buf = list(zip(bt, bi, bv))
        else:
            prev, armed, buf = None, None, []
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            yield pd.DataFrame({"output": "reading", key: pdf[key], id_col: pdf[id_col],
                                time_ms: pdf[time_ms], value: pdf[value],
                                "armed_ts": None, "alert_ts": None})
            rows = pdf[pdf[value].notna()]
            buf += list(zip(rows[time_ms].tolist(), rows[id_col].tolist(),
                            [int(v) for v in rows[value].tolist()]))
        buf.sort()
        ready = [r for r in buf if r[0] < wm]
        buf = [r for r in buf if r[0] >= wm]
        fired = []
        for t, _, v in ready:
            if armed is not None and t > armed + span:
                fired.append(armed)
                armed = None
            rise = prev is None or v > prev
            if rise and armed is None:
                armed = t
            elif not rise:
                armed = None
            prev = v
        if armed is not None and armed + span < wm and (not buf or buf[0][0] > armed + span):
            fired.append(armed)
            armed = None
        state.update((prev, armed, [r[0] for r in buf], [r[1] for r in buf], [r[2] for r in buf]))
        wake = [x for x in ([buf[0][0]] if buf else []) + ([armed + span] if armed is not None else [])]
        if wake:
            state.setTimeoutTimestamp(max(min(wake) + 1, wm + 1))
        if fired:
            yield alerts_frame(k[0], fired)

    return timed.groupBy(key).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
