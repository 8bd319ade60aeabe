"""Late-data handling on a stream with the exact per-row watermark.

Spark's own streaming watermark moves between micro-batches, so it can accept
a row that the per-row rule calls too late. This form keeps the per-row rule:
each micro-batch is classified with the same chunked prefix maximum as the
batch job, seeded with the largest event time of all earlier batches (kept
in a small progress table beside the output, written per batch id so a
replayed batch overwrites itself). Accepted readings add to their window's
counts, each late accepted one being a revision of its window, and too-late
readings go unchanged to the side output. Copies are removed before, within
an arrival horizon, by Spark's watermarked deduplication.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import lateness
from ..plans import ordered
from .aggregates import dedup_within
from .runner import run_available


def _prior_max(spark: SparkSession, progress: str, batch_id: int):
    try:
        row = (spark.read.parquet(progress).where(F.col("batch") < batch_id)
               .agg(F.max("max_ts").alias("m")).first())
    except AnalysisException:
        return None
    return row["m"] if row else None


def late_windows(spark: SparkSession, stream: DataFrame, out: str, side: str, checkpoint: str,
                 size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000,
                 horizon: str = "1 hour", chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> StreamingQuery:
    """Window counts with allowed lateness and a side output of too-late readings, as a stream.

    ``out/counts/batch=<id>`` holds each batch's count increments per
    (sensor, window) with the number of late accepted revisions;
    ``window_counts`` sums them. ``side/batch=<id>`` holds too-late readings.
    """
    progress = f"{out}/progress"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prior = _prior_max(session, progress, batch_id)
        chunking = ordered.plan_chunks(batch, "reading_id", chunk_rows)
        audited = lateness.max_time_before(batch, "reading_id", "ts", chunking)
        if prior is not None:
            audited = audited.withColumn("max_before", F.greatest("max_before", F.lit(prior)))
        end = lateness.window_end_ms(F.col("ts"), size_ms)
        classified = (audited.withColumn("window_end_ms", end)
                      .withColumn("lateness", lateness.lateness_class(
                          F.col("max_before"), end, delay_ms, lateness_ms))).cache()
        try:
            (classified.where(F.col("lateness") != lateness.TOO_LATE)
             .groupBy("sensor_id", "window_end_ms")
             .agg(F.count(F.lit(1)).alias("cnt"),
                  F.count(F.when(F.col("lateness") == lateness.LATE_ACCEPTED, 1)).alias("late_cnt"))
             .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}"))
            (classified.where(F.col("lateness") == lateness.TOO_LATE)
             .select("reading_id", "sensor_id", "ts", "vc", "ingested_at")
             .write.mode("overwrite").parquet(f"{side}/batch={batch_id}"))
            top = classified.agg(F.max("ts").alias("m")).first()["m"]
            seen = [x for x in (prior, top) if x is not None]
            newest = max(seen) if seen else None
            (session.createDataFrame([(newest,)], "max_ts long")
             .write.mode("overwrite").parquet(f"{progress}/batch={batch_id}"))
        finally:
            classified.unpersist()

    deduped = dedup_within(stream, "reading_id", horizon)
    return run_available(deduped, checkpoint, foreach_batch=per_batch)


def window_counts(spark: SparkSession, out: str, size_ms: int = 5000) -> DataFrame:
    """Current counts per (sensor, window): the sum of all batches' increments."""
    inc = spark.read.parquet(f"{out}/counts")
    return (inc.groupBy("sensor_id", "window_end_ms")
            .agg(F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
            .select("sensor_id", F.timestamp_millis(F.col("window_end_ms") - size_ms).alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"), "cnt", "late_cnt"))
