"""Ingest raw reading lines: typed readings to one location, malformed lines to a quarantine.

    spark-submit -m tideline.apps.ingest_lines --input IN --output OUT \
        --quarantine BAD [--checkpoint CK] [--max-files N]

Without ``--checkpoint`` the input is read once as a batch (Parquet with the
received-lines schema). With it, the input is a landing folder read as a
stream; each run takes what has landed and stops, and the next run with the
same checkpoint continues.
"""

from __future__ import annotations

import argparse

from ..jobs import ingest
from ..session import build_session
from ..sources import tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint")
    p.add_argument("--max-files", type=int, default=100)
    args = p.parse_args(argv)
    spark = build_session("ingest-lines")
    if args.checkpoint:
        ingest.ingest_stream(spark, args.input, args.output, args.quarantine, args.checkpoint,
                             args.max_files)
    else:
        received = spark.read.schema(tables.LINE_SCHEMA).parquet(args.input)
        ingest.write_ingest(received, args.output, args.quarantine)


if __name__ == "__main__":
    main()
