"""Small made-up monitoring tables with dense patterns and awkward rows.

The values are invented for the tests: many surges, faults and equal
timestamps, re-delivered copies, case and space variants of sensor names,
and a hot sensor, so every pattern and chunk edge occurs in a few hundred rows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

READING_TYPE = pa.schema([
    ("reading_id", pa.int64()), ("sensor_id", pa.string()), ("ts", pa.int64()),
    ("vc", pa.int32()), ("ingested_at", pa.timestamp("us", tz="UTC")),
])


def readings_table(n: int = 600, seed: int = 7) -> pa.Table:
    rng = np.random.default_rng(seed)
    sensors = np.array(["sensor_1"] * 5 + ["sensor_2", "sensor_3", "sensor_17", "SENSOR_1",
                                           "sensor_1 ", "s_", "_x__y_"])
    ids = np.arange(1000, 1000 + n, dtype=np.int64) * 7
    sensor = sensors[rng.integers(0, len(sensors), n)]
    base = 1_709_251_200_000
    arrival = base + np.arange(n, dtype=np.int64) * 700
    lag = rng.choice([0, 0, 0, 300, 2500, 9000, 70_000], size=n)
    ts = arrival - lag
    ts = np.where(rng.random(n) < 0.3, (ts // 1000) * 1000, ts)
    kind = rng.random(n)
    vc = np.where(kind < 0.25, rng.integers(500, 900, n),
         np.where(kind < 0.35, rng.integers(400, 500, n),
         np.where(kind < 0.42, -999, rng.integers(-5, 400, n)))).astype(np.int32)
    mask = rng.random(n) < 0.06
    table = pa.Table.from_arrays(
        [pa.array(ids), pa.array(sensor), pa.array(ts), pa.array(vc, mask=mask),
         pa.array((arrival + 40) * 1000, type=pa.timestamp("us", tz="UTC"))],
        schema=READING_TYPE)
    copies = table.take(pa.array(rng.choice(n, size=n // 20, replace=False)))
    return pa.concat_tables([table, copies])


def write_readings(folder: str, n: int = 600, seed: int = 7) -> str:
    os.makedirs(folder, exist_ok=True)
    for table in ("water_readings", "storm_readings"):
        pq.write_table(readings_table(n, seed), os.path.join(folder, f"{table}.parquet"))
    return folder
