"""Window counts that are sent again, in full, for every late reading that still counts.

A window's first result goes out when the watermark closes it. For as long as
the allowed lateness lasts, each late reading sends the whole new count as the
window's next revision; readings later than that go to a side output.

The watermark moves with every reading, not with every micro-batch, so the
revisions don't depend on how the input is cut into batches. Between batches
the stream keeps a clock (largest event time and last reading id so far) and
the counts of the windows that can still change. Both are written per batch
id, as the outputs are: a batch that runs again after a failure overwrites
what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import lateness
from ..plans import ordered
from .runner import run_available

CLOCK = "max_ts long, last_id long"
OPEN = "sensor_id string, window_end_ms long, on_time long, late long, closed boolean"
REVISION = "sensor_id string, window_end_ms long, revision int, late_id long, cnt long"


def _read(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What a batch wrote under ``path``; nothing for the batch before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")


def _counted(accepted: DataFrame, open_windows: DataFrame, watermark: int) -> DataFrame:
    """Accepted readings with their window's counts so far, continued from the windows still open.

    ``final`` marks the last row of each window: it has the window's counts
    after this batch. ``closes`` is true there if the watermark now closes the
    window for the first time.
    """
    kind = F.col("lateness")
    rows = accepted.select("sensor_id", "window_end_ms", "reading_id",
                           (kind == lateness.ON_TIME).cast("long").alias("on_time"),
                           (kind == lateness.LATE_ACCEPTED).cast("long").alias("late"),
                           F.lit(False).alias("closed"))
    kept = open_windows.withColumn("reading_id", F.lit(None).cast("long"))
    order = Window.partitionBy("sensor_id", "window_end_ms").orderBy(F.col("reading_id").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.unionByName(kept)
            .withColumns({"is_late": F.col("reading_id").isNotNull() & (F.col("late") > 0),
                          "final": F.lead(F.lit(True)).over(order).isNull()})
            .withColumns({"on_time": F.sum("on_time").over(so_far), "late": F.sum("late").over(so_far),
                          "closed": F.max("closed").over(so_far)})
            .withColumn("closes", F.col("final") & ~F.col("closed") & (F.col("window_end_ms") - 1 <= watermark)))


def _revisions(counted: DataFrame) -> DataFrame:
    """The rows to send: one for each window that closes, one for each late reading."""
    closed = (F.col("on_time") > 0).cast("int")
    late = F.when(F.col("is_late"), F.struct(
        (F.col("late").cast("int") + closed).alias("revision"), F.col("reading_id").alias("late_id"),
        (F.col("on_time") + F.col("late")).alias("cnt")))
    close = F.when(F.col("closes") & (F.col("on_time") > 0), F.struct(
        F.lit(1).alias("revision"), F.lit(None).cast("long").alias("late_id"), F.col("on_time").alias("cnt")))
    return (counted.select("sensor_id", "window_end_ms", F.explode(F.array_compact(F.array(close, late))).alias("r"))
            .select("sensor_id", "window_end_ms", "r.*"))


def window_revisions(stream: DataFrame, out: str, checkpoint: str, size_ms: int = 5000, delay_ms: int = 3000,
                     lateness_ms: int = 3000, chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> StreamingQuery:
    """Send every revision of each sensor's window count; readings must land in order of ``reading_id``.

    Under ``out``, each batch writes ``revisions``, ``too_late`` (readings
    beyond the allowed lateness) and ``resent`` (readings whose id isn't above
    those of earlier batches: copies, which count nowhere). ``emitted`` reads
    the revisions.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = _read(spark, f"{out}/clock", CLOCK, batch_id - 1).first()
        rows = batch.select("reading_id", "sensor_id", "ts", "vc", "ingested_at")
        if clock:
            seen = F.col("reading_id") <= clock["last_id"]
            rows.where(seen).write.mode("overwrite").parquet(f"{out}/resent/batch={batch_id}")
            rows = rows.where(~seen)
        chunking = ordered.plan_chunks(rows, "reading_id", chunk_rows)
        timed = lateness.max_time_before(ordered.clustered(rows, [], chunking, distinct=True), "reading_id", "ts", chunking)
        if clock:
            timed = timed.withColumn("max_before", F.greatest("max_before", F.lit(clock["max_ts"])))
        end = lateness.window_end_ms(F.col("ts"), size_ms)
        classified = timed.withColumns({"window_end_ms": end, "lateness": lateness.lateness_class(
            F.col("max_before"), end, delay_ms, lateness_ms)}).persist()
        newest = classified.agg(F.max("ts").alias("max_ts"), F.max("reading_id").alias("last_id")).first()
        if newest["last_id"] is None:  # nothing but copies
            newest = clock
        else:
            newest = (max(newest["max_ts"], clock["max_ts"] if clock else newest["max_ts"]), newest["last_id"])
        watermark = newest[0] - delay_ms - 1 if newest else None
        too_late = F.col("lateness") == lateness.TOO_LATE
        counted = _counted(classified.where(~too_late), _read(spark, f"{out}/open", OPEN, batch_id - 1), watermark).persist()
        outputs = {
            "revisions": _revisions(counted),
            "too_late": classified.where(too_late).select(*rows.columns),
            "open": (counted.where(F.col("final") & (F.col("window_end_ms") - 1 + lateness_ms > watermark))
                     .select("sensor_id", "window_end_ms", "on_time", "late", (F.col("closed") | F.col("closes")).alias("closed"))),
            "clock": spark.createDataFrame([tuple(newest)] if newest else [], CLOCK),
        }
        for name, rows_out in outputs.items():
            rows_out.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        counted.unpersist()
        classified.unpersist()

    return run_available(stream, checkpoint, foreach_batch=per_batch)


def emitted(spark: SparkSession, out: str, size_ms: int = 5000, ended: bool = True) -> DataFrame:
    """All revisions sent so far; with ``ended``, also the first result of windows that are still open.

    Pass ``ended=False`` while more input is to come: open windows then wait
    for the watermark.
    """
    sent = spark.read.schema(REVISION).parquet(f"{out}/revisions").drop("batch")
    if ended:
        last = spark.read.parquet(f"{out}/clock").agg(F.max("batch").alias("batch")).first()["batch"]
        waiting = _read(spark, f"{out}/open", OPEN, -1 if last is None else last).where(~F.col("closed") & (F.col("on_time") > 0))
        sent = sent.unionByName(waiting.select(
            "sensor_id", "window_end_ms", F.lit(1).alias("revision"), F.lit(None).cast("long").alias("late_id"),
            F.col("on_time").alias("cnt")))
    return sent.select("sensor_id", F.timestamp_millis(F.col("window_end_ms") - size_ms).alias("window_start"),
                       F.timestamp_millis("window_end_ms").alias("window_end"), "revision", "late_id", "cnt")
