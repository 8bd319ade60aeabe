"""Event-time window counts with allowed lateness; too-late readings to a side output.

    spark-submit -m tideline.apps.late_windows --input LANDING --output OUT \
        --side-output LATE --checkpoint CK [--window-ms 5000] [--delay-ms 3000] \
        [--lateness-ms 3000]

The input is a landing folder of reading files read as a stream; each run
takes what has landed and stops, and the next run with the same checkpoint
continues. Counts are written as per-batch increments under OUT/counts.
"""

from __future__ import annotations

import argparse

from ..session import build_session
from ..streaming import lateness
from ..streaming.jobs import landing_stream


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--side-output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--window-ms", type=int, default=5000)
    p.add_argument("--delay-ms", type=int, default=3000)
    p.add_argument("--lateness-ms", type=int, default=3000)
    p.add_argument("--max-files", type=int, default=100)
    args = p.parse_args(argv)
    spark = build_session("late-windows")
    stream = landing_stream(spark, args.input, "water_readings", args.max_files)
    lateness.late_windows(spark, stream, args.output, args.side_output, args.checkpoint,
                          args.window_ms, args.delay_ms, args.lateness_ms)


if __name__ == "__main__":
    main()
