"""Sequence patterns on a stream: matchers stepped over each sensor's readings in event order.

Each matcher is a small step function over an ordered scan
(``streaming.ordered.ordered_scan``): its carry holds what the pattern
still waits for (the previous reading for strict contiguity, the surges
waiting for a fault for relaxed contiguity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .ordered import ordered_scan

PAIR_SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()),
                            T.StructField("surge_id", T.LongType()),
                            T.StructField("fault_id", T.LongType())])


def _is_surge(vc) -> bool:
    return vc is not None and vc >= 500


def _is_fault(vc) -> bool:
    return vc is None or vc == -999


def next_fault(carry: dict, row: dict):
    """Strict contiguity: a surge whose very next reading is a fault."""
    prev = carry.get("prev")
    out = []
    if prev is not None and _is_surge(prev["vc"]) and _is_fault(row["vc"]):
        out.append({"sensor_id": row["sensor_id"], "surge_id": prev["reading_id"],
                    "fault_id": row["reading_id"]})
    return {"prev": row}, out


def first_later_fault(carry: dict, row: dict):
    """Relaxed contiguity: every waiting surge takes the first fault after it."""
    waiting = carry.get("waiting", [])
    out = []
    if _is_fault(row["vc"]):
        out = [{"sensor_id": row["sensor_id"], "surge_id": s, "fault_id": row["reading_id"]}
               for s in waiting]
        waiting = []
    if _is_surge(row["vc"]):
        waiting = waiting + [row["reading_id"]]
    return {"waiting": waiting}, out


def surge_fault_matches(stream: DataFrame, step, disorder: str) -> DataFrame:
    """Run a surge-then-fault matcher over a readings stream (``reading_id, sensor_id, ts, vc``)."""
    return ordered_scan(stream, "sensor_id", "ts", "reading_id",
                        ["reading_id", "sensor_id", "ts", "vc"], disorder, step, PAIR_SCHEMA)


def _pair_schema(first: str, second: str, extra: tuple = ()) -> T.StructType:
    return T.StructType([T.StructField("sensor_id", T.StringType()),
                         T.StructField(first, T.LongType()), T.StructField(second, T.LongType()),
                         *[T.StructField(e, T.LongType()) for e in extra]])


def next_not_fault(carry: dict, row: dict):
    """Negative strict contiguity: a surge whose next reading is not a fault."""
    prev = carry.get("prev")
    out = []
    if prev is not None and _is_surge(prev["vc"]) and not _is_fault(row["vc"]):
        out.append({"sensor_id": row["sensor_id"], "surge_id": prev["reading_id"],
                    "next_id": row["reading_id"]})
    return {"prev": row}, out


def adjacent_surges(carry: dict, row: dict):
    """Two surges with nothing in between."""
    prev = carry.get("prev")
    out = []
    if prev is not None and _is_surge(prev["vc"]) and _is_surge(row["vc"]):
        out.append({"sensor_id": row["sensor_id"], "first_id": prev["reading_id"],
                    "second_id": row["reading_id"]})
    return {"prev": row}, out


def next_fault_within(span_ms: int):
    """A surge directly followed by a fault less than ``span_ms`` later."""
    def step(carry: dict, row: dict):
        prev = carry.get("prev")
        out = []
        if (prev is not None and _is_surge(prev["vc"]) and _is_fault(row["vc"])
                and row["ts"] - prev["ts"] < span_ms):
            out.append({"sensor_id": row["sensor_id"], "surge_id": prev["reading_id"],
                        "fault_id": row["reading_id"], "span_ms": row["ts"] - prev["ts"]})
        return {"prev": row}, out
    return step


#: Stream matchers by name: (step function, output schema).
MATCHERS = {
    "next": (next_fault, PAIR_SCHEMA),
    "followed_by": (first_later_fault, PAIR_SCHEMA),
    "not_next": (next_not_fault, _pair_schema("surge_id", "next_id")),
    "consecutive": (adjacent_surges, _pair_schema("first_id", "second_id")),
    "within": (next_fault_within(2000), _pair_schema("surge_id", "fault_id", ("span_ms",))),
}


def match_stream(stream: DataFrame, name: str, disorder: str) -> DataFrame:
    """Run the named matcher over a readings stream (``reading_id, sensor_id, ts, vc``)."""
    step, schema = MATCHERS[name]
    return ordered_scan(stream, "sensor_id", "ts", "reading_id",
                        ["reading_id", "sensor_id", "ts", "vc"], disorder, step, schema)


RUN_SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()),
                           T.StructField("first_id", T.LongType()), T.StructField("n", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(T.LongType()))])


def _runs_ending_at(row: dict, earlier: list) -> list:
    """Runs from each earlier surge (oldest first in ``earlier``) through this surge."""
    ids = [s["reading_id"] for s in earlier] + [row["reading_id"]]
    return [{"sensor_id": row["sensor_id"], "first_id": ids[i], "n": len(ids) - i, "ids": ids[i:]}
            for i in range(len(ids) - 1)]


def next_surge(carry: dict, row: dict):
    """Two surges, other readings allowed in between: each surge with the next surge."""
    if not _is_surge(row["vc"]):
        return carry, []
    prev = carry.get("surge")
    out = [] if prev is None else [{"sensor_id": row["sensor_id"], "first_id": prev["reading_id"],
                                    "second_id": row["reading_id"]}]
    return {"surge": row}, out


def surge_runs(max_len: int):
    """Two to ``max_len`` successive surges: each run is emitted when its last surge arrives."""
    def step(carry: dict, row: dict):
        if not _is_surge(row["vc"]):
            return carry, []
        recent = carry.get("recent", [])
        out = _runs_ending_at(row, recent)
        return {"recent": (recent + [row])[-(max_len - 1):]}, out
    return step


def surge_runs_within(span_ms: int):
    """Two or more successive surges spanning less than ``span_ms``; state holds the span's surges."""
    def step(carry: dict, row: dict):
        if not _is_surge(row["vc"]):
            return carry, []
        recent = [s for s in carry.get("recent", []) if row["ts"] - s["ts"] < span_ms]
        return {"recent": recent + [row]}, _runs_ending_at(row, recent)
    return step


def surge_runs_until_fault(carry: dict, row: dict):
    """Two or more successive surges inside a segment that a fault ends."""
    if _is_fault(row["vc"]):
        return {"segment": []}, []
    if not _is_surge(row["vc"]):
        return carry, []
    segment = carry.get("segment", [])
    return {"segment": segment + [row]}, _runs_ending_at(row, segment)


def surge_pairs_within(span_ms: int):
    """Every time-ordered pair of surges less than ``span_ms`` apart."""
    def step(carry: dict, row: dict):
        if not _is_surge(row["vc"]):
            return carry, []
        recent = [s for s in carry.get("recent", []) if row["ts"] - s["ts"] < span_ms]
        out = [{"sensor_id": row["sensor_id"], "first_id": s["reading_id"],
                "second_id": row["reading_id"]} for s in recent]
        return {"recent": recent + [row]}, out
    return step


MATCHERS.update({
    "times": (next_surge, _pair_schema("first_id", "second_id")),
    "times_range": (surge_runs(4), RUN_SCHEMA),
    "times_or_more": (surge_runs_within(60000), RUN_SCHEMA),
    "until": (surge_runs_until_fault, RUN_SCHEMA),
    "combinations": (surge_pairs_within(60000), _pair_schema("first_id", "second_id")),
})


def greedy_loops(carry: dict, row: dict):
    """Two or three successive surges whose last surge's next reading is high (at least 400).

    Greedy: a two-surge loop is not reported when that next reading is itself a surge.
    """
    prev, surges = carry.get("prev"), carry.get("surges", [])
    out = []
    if prev is not None and _is_surge(prev["vc"]) and row["vc"] is not None and row["vc"] >= 400:
        ids = [s["reading_id"] for s in surges]
        if len(ids) >= 3:
            out.append({"sensor_id": row["sensor_id"], "loop_ids": ids[-3:], "end_id": row["reading_id"]})
        if len(ids) >= 2 and not _is_surge(row["vc"]):
            out.append({"sensor_id": row["sensor_id"], "loop_ids": ids[-2:], "end_id": row["reading_id"]})
    if _is_surge(row["vc"]):
        surges = (surges + [row])[-3:]
    return {"prev": row, "surges": surges}, out


def optional_loop_then_fault(carry: dict, row: dict):
    """Every fault alone, and two successive surges directly followed by a fault."""
    prev, surges = carry.get("prev"), carry.get("surges", [])
    out = []
    if _is_fault(row["vc"]):
        out.append({"sensor_id": row["sensor_id"], "loop_ids": [], "end_id": row["reading_id"]})
        if prev is not None and _is_surge(prev["vc"]) and len(surges) >= 2:
            out.append({"sensor_id": row["sensor_id"],
                        "loop_ids": [s["reading_id"] for s in surges[-2:]],
                        "end_id": row["reading_id"]})
    if _is_surge(row["vc"]):
        surges = (surges + [row])[-2:]
    return {"prev": row, "surges": surges}, out


def repeated_pairs(carry: dict, row: dict):
    """A surge directly followed by a fault, matched with the next such pair."""
    prev, pair = carry.get("prev"), carry.get("pair")
    out = []
    if prev is not None and _is_surge(prev["vc"]) and _is_fault(row["vc"]):
        current = [prev["reading_id"], row["reading_id"]]
        if pair is not None:
            out.append({"sensor_id": row["sensor_id"], "surge_ids": [pair[0], current[0]],
                        "fault_ids": [pair[1], current[1]]})
        pair = current
    return {"prev": row, "pair": pair}, out


def next_higher_surge(carry: dict, row: dict):
    """Each surge with the first later surge of a strictly higher level."""
    if not _is_surge(row["vc"]):
        return carry, []
    waiting = carry.get("waiting", [])
    out = []
    while waiting and waiting[-1]["vc"] < row["vc"]:
        s = waiting.pop()
        out.append({"sensor_id": row["sensor_id"], "first_id": s["reading_id"],
                    "second_id": row["reading_id"], "first_vc": s["vc"], "second_vc": row["vc"]})
    return {"waiting": waiting + [{"reading_id": row["reading_id"], "vc": row["vc"]}]}, out


LOOP_END_SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()),
                                T.StructField("loop_ids", T.ArrayType(T.LongType())),
                                T.StructField("end_id", T.LongType())])

MATCHERS.update({
    "greedy": (greedy_loops, LOOP_END_SCHEMA),
    "optional": (optional_loop_then_fault, LOOP_END_SCHEMA),
    "group": (repeated_pairs, T.StructType([T.StructField("sensor_id", T.StringType()),
                                            T.StructField("surge_ids", T.ArrayType(T.LongType())),
                                            T.StructField("fault_ids", T.ArrayType(T.LongType()))])),
    "iterative": (next_higher_surge, T.StructType([T.StructField("sensor_id", T.StringType()),
                                                   T.StructField("first_id", T.LongType()),
                                                   T.StructField("second_id", T.LongType()),
                                                   T.StructField("first_vc", T.IntegerType()),
                                                   T.StructField("second_vc", T.IntegerType())])),
})


def calm_without_fault(carry: dict, row: dict):
    """Each surge with the first normal level after it, unless a fault comes before that."""
    waiting = carry.get("waiting", [])
    if _is_surge(row["vc"]):
        return {"waiting": waiting + [row["reading_id"]]}, []
    if _is_fault(row["vc"]):
        return {"waiting": []}, []
    return {"waiting": []}, [{"sensor_id": row["sensor_id"], "surge_id": s, "normal_id": row["reading_id"]} for s in waiting]


MATCHERS["not_followed_by"] = (calm_without_fault, _pair_schema("surge_id", "normal_id"))
