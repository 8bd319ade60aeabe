"""Ingesting raw socket lines: typed readings out, malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources import lines, tables
from ..streaming.runner import run_available


def reading_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid readings parsed from the received lines (quarantine: ``quarantined_lines``)."""
    good, _ = lines.split_valid(tables.reading_lines(spark, base_dir))
    return good


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The received lines that are not valid readings, unchanged with line_id and channel."""
    _, bad = lines.split_valid(tables.reading_lines(spark, base_dir))
    return bad


def write_ingest(received: DataFrame, output: str, quarantine: str, mode: str = "append") -> None:
    """Parse once and write both outputs: typed readings and quarantined lines (Parquet).

    The parsed frame is cached for the two writes, so the input is read and
    parsed once; the cache is released afterwards.
    """
    parsed = lines.parse_reading_lines(received).cache()
    try:
        parsed.where("valid").select("line_id", "channel", "received_at", "sensor_id", "ts", "vc") \
            .write.mode(mode).parquet(output)
        parsed.where("not valid").select("line_id", "channel", "line") \
            .write.mode(mode).parquet(quarantine)
    finally:
        parsed.unpersist()


def ingest_stream(spark: SparkSession, landing: str, output: str, quarantine: str,
                  checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Ingest line files landing in a folder; each micro-batch writes both outputs once.

    Batches are idempotent per batch id: a batch replayed after a failure
    overwrites its own output folder rather than appending twice.
    """
    stream = (spark.readStream.schema(tables.LINE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_ingest(batch, f"{output}/batch={batch_id}", f"{quarantine}/batch={batch_id}",
                     mode="overwrite")

    return run_available(stream, checkpoint, foreach_batch=write_batch)


READING_LINES_INGEST_SQL = """
WITH l AS (SELECT *, CASE WHEN line = '' THEN ['']
                          WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ','), ',') END AS f FROM reading_lines)
SELECT line_id, channel, received_at, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS ts,
       CAST(f[3] AS INTEGER) AS vc
FROM l
WHERE len(f) = 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

QUARANTINED_LINES_SQL = """
WITH l AS (SELECT *, CASE WHEN line = '' THEN ['']
                          WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ','), ',') END AS f FROM reading_lines)
SELECT line_id, channel, line FROM l
WHERE NOT coalesce(len(f) = 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)
"""
