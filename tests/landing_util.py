"""Test helper: drop a table's rows into a landing folder as ordered files."""

from __future__ import annotations

import os
import time
import uuid

import pyarrow.parquet as pq


def land_in_parts(table_path: str, order_col: str, folder: str, pieces: int):
    """Split a Parquet table by ``order_col`` into ``pieces`` files; return a function landing them.

    ``land(i, j)`` moves pieces ``i..j-1`` into ``folder`` in order, with
    increasing modification times.
    """
    table = pq.read_table(table_path).sort_by(order_col)
    n = table.num_rows
    cuts = [round(i * n / pieces) for i in range(pieces + 1)]
    staged = []
    os.makedirs(folder + "_staging", exist_ok=True)
    for i in range(pieces):
        path = os.path.join(folder + "_staging", f"piece-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        staged.append(path)

    def land(i: int, j: int) -> None:
        os.makedirs(folder, exist_ok=True)
        for src in staged[i:j]:
            dst = os.path.join(folder, f"{time.time_ns()}-{uuid.uuid4().hex[:6]}.parquet")
            os.replace(src, dst)
            stamp = time.time()
            os.utime(dst, (stamp, stamp))
            time.sleep(0.01)

    return land
