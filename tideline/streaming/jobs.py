"""Streaming forms of the jobs: landing folders in, checkpointed state, restartable.

Each function starts a query that processes everything available in its
landing folder and stops; calling it again with the same checkpoint after
more files land continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..jobs.levels import exponential_smoothing, has_level
from ..operators import joins, words
from ..operators.folds import running_fold
from ..sinks import messages, upserts
from ..sources import tables, topics
from . import aggregates, alerts, counts, keyed, ordered, running, timers
from .runner import run_available


def landing_stream(spark: SparkSession, folder: str, table: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of one of the monitoring tables landing in ``folder``, oldest first."""
    return (spark.readStream.schema(tables.SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def running_word_count(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per word occurrence, the count of the word so far; counts survive restarts."""
    lines = landing_stream(spark, landing, "word_lines", max_files_per_trigger)
    occ = words.words(lines, "line", keep=("line_id",))
    return run_available(occ, checkpoint, foreach_batch=counts.running_counts(
        ["word"], ["line_id", "pos"], ["line_id", "pos", "word"], f"{checkpoint}/counts", sink))


def channel_line_counts(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                        max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per received line, the number of lines of its channel so far; counts survive restarts."""
    lines = landing_stream(spark, landing, "reading_lines", max_files_per_trigger)
    return run_available(lines.select("line_id", "channel"), checkpoint, foreach_batch=counts.running_counts(
        ["channel"], ["line_id"], ["line_id", "channel"], f"{checkpoint}/counts", sink))


def group_sum(spark: SparkSession, landing: str, checkpoint: str, out: str,
              max_files_per_trigger: int = 1) -> StreamingQuery:
    """Sum of levels (at least 20) per sensor, emitted as updated sums per micro-batch.

    Each reading counts once, however long after it a copy comes.
    """
    readings = keyed.once_ever(landing_stream(spark, landing, "water_readings", max_files_per_trigger), "reading_id")
    sums = aggregates.sums_by_key(readings.withColumnRenamed("sensor_id", "id"), "id", "vc",
                                  "sum_vc", where=F.col("vc") >= 20)
    return run_available(sums, checkpoint, output_mode="update",
                         foreach_batch=aggregates.upsert_batches(out))


def json_topic_counts(spark: SparkSession, landing: str, checkpoint: str, out: str,
                      max_files_per_trigger: int = 1) -> StreamingQuery:
    """Messages per sensor id on the JSON topic, emitted as updated counts per micro-batch."""
    from . import aggregates
    records = landing_stream(spark, landing, "topic_messages", max_files_per_trigger)
    decoded = topics.decode_json_readings(records.where(F.col("topic") == "sensor_json"))
    return run_available(aggregates.counts_by_key(decoded, "id"), checkpoint, output_mode="update",
                         foreach_batch=aggregates.upsert_batches(out))


def csv_forward(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                sensor: str = "sensor_1", max_files_per_trigger: int = 1) -> StreamingQuery:
    """Valid CSV messages of one sensor re-encoded for the sink topic (files here)."""
    records = landing_stream(spark, landing, "topic_messages", max_files_per_trigger)
    decoded = topics.decode_csv_readings(records.where(F.col("topic") == "sensor_csv"))
    out = (decoded.where(F.col("valid") & (F.col("id") == sensor))
           .select("partition_no", "offset_no", topics.encode_csv_reading().alias("value")))
    return run_available(out, checkpoint, sink)


def paired_windows(spark: SparkSession, gauge_landing: str, probe_landing: str, checkpoint: str,
                   sink: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Gauge and probe readings of one sensor in the same 5 s arrival window, as a stream-stream join.

    Both sides carry a watermark on their arrival time, so join state for a
    window is dropped once both watermarks pass it.
    """
    gauge = (landing_stream(spark, gauge_landing, "water_readings", max_files_per_trigger)
             .withWatermark("ingested_at", "30 seconds")
             .dropDuplicatesWithinWatermark(["reading_id"])
             .select("sensor_id", "reading_id", F.col("vc").alias("reading_vc"),
                     F.window("ingested_at", "5 seconds").alias("window")))
    probe = (landing_stream(spark, probe_landing, "probe_readings", max_files_per_trigger)
             .withWatermark("ingested_at", "30 seconds")
             .select(F.col("sensor_id").alias("p_sensor"), "probe_id", F.col("vc").alias("probe_vc"),
                     F.window("ingested_at", "5 seconds").alias("p_window")))
    joined = gauge.join(probe, (F.col("sensor_id") == F.col("p_sensor"))
                        & (F.col("window") == F.col("p_window")))
    out = joined.select("sensor_id", F.col("window.start").alias("window_start"), "reading_id",
                        "probe_id", "reading_vc", "probe_vc")
    return run_available(out, checkpoint, sink)


def running_sum(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per reading in arrival order: the sensor's first timestamp and running level sum.

    Copies are dropped within a 10 minute arrival horizon; the running state
    per sensor is its first timestamp and its sum.
    """
    readings = aggregates.dedup_within(
        landing_stream(spark, landing, "water_readings", max_files_per_trigger),
        "reading_id", "10 minutes")
    out = running.running_stream(readings, ["sensor_id"], ["reading_id"], ["reading_id", "sensor_id"],
                                 [("first_ts", "first", "ts", True), ("sum_vc", "sum", "vc", True)])
    return run_available(out, checkpoint, sink)


def smoothed_levels(spark: SparkSession, landing: str, checkpoint: str, sink: str, fold=exponential_smoothing(0.2),
                    max_files_per_trigger: int = 1) -> StreamingQuery:
    """Each sensor's levels smoothed in arrival order by ``fold``; the state per sensor is its last result.

    A reading whose id isn't above its sensor's last one is a copy and is left
    out, however long ago the original came.
    """
    levels = landing_stream(spark, landing, "water_readings", max_files_per_trigger).where(has_level())
    out = running_fold(levels, ["sensor_id"], "reading_id", ["reading_id", "sensor_id", "vc"], fold, "smooth_vc", "double")
    return run_available(out, checkpoint, sink)


def jump_alerts(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                threshold: int = 10, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Readings whose level moved by at least ``threshold`` from the sensor's previous level.

    The state per sensor is its last level; a sensor's first reading compares with 0.
    """
    readings = aggregates.dedup_within(
        landing_stream(spark, landing, "water_readings", max_files_per_trigger),
        "reading_id", "10 minutes").where(F.col("vc").isNotNull())
    prev = running.running_stream(readings, ["sensor_id"], ["reading_id"],
                                  ["reading_id", "sensor_id", "vc"],
                                  [("_prev", "last", "vc", False)])
    prev_vc = F.coalesce(F.col("_prev"), F.lit(0))
    out = (prev.where(F.abs(F.col("vc").cast("long") - prev_vc) >= threshold)
           .select("reading_id", "sensor_id", "vc", prev_vc.cast("int").alias("prev_vc")))
    return run_available(out, checkpoint, sink)


def _distinct_readings(spark: SparkSession, landing: str, max_files_per_trigger: int,
                       horizon: str = "10 minutes") -> DataFrame:
    return aggregates.dedup_within(
        landing_stream(spark, landing, "water_readings", max_files_per_trigger),
        "reading_id", horizon)


def reading_dedup(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                  max_files_per_trigger: int = 1) -> StreamingQuery:
    """Readings with re-delivered copies dropped, also after a long stop; late first readings are kept."""
    readings = landing_stream(spark, landing, "water_readings", max_files_per_trigger)
    return run_available(keyed.once_ever(readings, "reading_id"), checkpoint, sink)


def dedup_first(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                max_files_per_trigger: int = 1) -> StreamingQuery:
    """The first reading of each (sensor, level) pair, with seen pairs kept forever in state."""
    readings = landing_stream(spark, landing, "water_readings", max_files_per_trigger)
    out = keyed.first_seen(readings, ["sensor_id", "vc"], "reading_id",
                           ["sensor_id", "vc", "reading_id", "ts"])
    return run_available(out, checkpoint, sink)


def running_top_n(spark: SparkSession, landing: str, checkpoint: str, sink: str, n: int = 3,
                  max_files_per_trigger: int = 1) -> StreamingQuery:
    """The n highest levels so far per sensor after each reading; n values of state per sensor."""
    out = keyed.running_top(_distinct_readings(spark, landing, max_files_per_trigger),
                            ["sensor_id"], "reading_id", "vc", n, ["reading_id", "sensor_id"],
                            out=f"top{n}")
    return run_available(out, checkpoint, sink)


def top_n_ranked(spark: SparkSession, landing: str, checkpoint: str, out: str, n: int = 2,
                 max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per sensor, the two highest levels with ranks, re-emitting ranks as they change."""
    ranked = keyed.ranked_top(_distinct_readings(spark, landing, max_files_per_trigger),
                              "sensor_id", "vc", n)
    return run_available(ranked, checkpoint, foreach_batch=aggregates.upsert_batches(out))


def switch_routing(spark: SparkSession, landing: str, commands: str, checkpoint: str, sink: str,
                   max_files_per_trigger: int = 1) -> StreamingQuery:
    """Route each reading by the switch value in force when it arrived, as a stream.

    Every micro-batch re-reads the small commands table, so commands issued
    while the stream runs are picked up; the table is size-checked and
    broadcast to every task by the as-of join. Batch outputs are written per
    batch id, so a replayed batch overwrites itself.
    """


    def route(batch: DataFrame, batch_id: int) -> None:
        cmds = (batch.sparkSession.read.schema(tables.COMMAND_SCHEMA).parquet(commands)
                .where(F.col("name") == "switch")
                .select("issued_at", "command_id", F.col("value").alias("switch_value")))
        routed = joins.as_of_rules(batch, cmds, "ingested_at", "issued_at",
                                   ["issued_at", "command_id"], ["switch_value"])
        branch = (F.when(F.col("switch_value") == "1", "1")
                  .when(F.col("switch_value") == "0", "0").otherwise("other"))
        (routed.select("reading_id", "sensor_id", "switch_value", branch.alias("branch"))
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))

    return run_available(_distinct_readings(spark, landing, max_files_per_trigger), checkpoint,
                         foreach_batch=route)


def readings_json(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                  max_files_per_trigger: int = 1) -> StreamingQuery:
    """One JSON message per reading, repeats included, appended to a message sink folder.

    ``sinks.messages.write_topic`` sends the same frame to a topic instead.
    """
    stream = landing_stream(spark, landing, "water_readings", max_files_per_trigger)
    out = stream.select("reading_id", messages.reading_json().alias("value"))
    return run_available(out, checkpoint, sink)


def latest_hash(spark: SparkSession, landing: str, checkpoint: str, client_factory,
                hash_name: str = "sensor", max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the hash ``sensor`` current: per sensor id, its latest reading as JSON.

    The latest reading per sensor is kept in the query's state, so a copy of
    an older reading in a later batch never replaces a newer one. Replaying a
    batch re-sends the same values: the sink stays correct.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert_hash(batch, client_factory, hash_name)

    stream = landing_stream(spark, landing, "water_readings", max_files_per_trigger)
    latest = upserts.latest_per_key(stream, "sensor_id", "reading_id", messages.reading_json())
    return run_available(latest, checkpoint, output_mode="update", foreach_batch=send)


def event_timer(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                delay_ms: int = 3000, disorder: str = "4 days",
                max_files_per_trigger: int = 1) -> StreamingQuery:
    """Readings passed through, and per sensor one follow-up 3 s of event time after its readings.

    The watermark trails the largest event time by ``disorder``; Spark drops
    readings later than that, so it must cover the stream's worst lag. The
    query's one watermark is on event time, so the input is expected without
    re-delivered copies (e.g. the output of ``reading_dedup``).
    """
    out = timers.event_timers(landing_stream(spark, landing, "water_readings", max_files_per_trigger)
                              .select("reading_id", "sensor_id", "ts", "vc"),
                              "sensor_id", "ts", delay_ms, watermark_delay=disorder)
    return run_available(out, checkpoint, sink)


def processing_timer(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                     delay_ms: int = 5000, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Readings passed through, and per sensor one follow-up 5 s after each arrival.

    The stored arrival time stands in for the clock, so the timers are
    event-time timers on arrival: reproducible, and fired as arrivals move
    on. ``arrival_ms`` carries the arrival time; a timer row's ``fire_ts`` is
    arrival plus the delay, in epoch milliseconds. As with ``event_timer``,
    the input is expected without re-delivered copies.
    """
    readings = (landing_stream(spark, landing, "water_readings", max_files_per_trigger)
                .select("reading_id", "sensor_id", F.unix_millis("ingested_at").alias("arrival_ms"),
                        "vc"))
    out = timers.event_timers(readings, "sensor_id", "arrival_ms", delay_ms,
                              watermark_delay="1 minute")
    return run_available(out, checkpoint, sink)


def rising_alert(spark: SparkSession, landing: str, checkpoint: str, sink: str, span_ms: int = 5000,
                 disorder: str = "4 days", max_files_per_trigger: int = 1) -> StreamingQuery:
    """Readings passed through and alerts when a sensor's level keeps rising for 5 s of event time.

    Both kinds of rows go to the sink tagged ``reading`` and ``alert``; the
    input is expected without re-delivered copies.
    """
    readings = (landing_stream(spark, landing, "water_readings", max_files_per_trigger)
                .select("reading_id", "sensor_id", "ts", "vc"))
    out = alerts.rising_alerts(readings, "sensor_id", "ts", "reading_id", "vc", span_ms, disorder)
    return run_available(out, checkpoint, sink)


def over_event_order(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                     preceding: int | None = None, disorder: str = "4 days",
                     max_files_per_trigger: int = 1, range_ms: int | None = None) -> StreamingQuery:
    """Per sensor in event order, the level sum from the first reading (``preceding=None``),
    over each reading and the ``preceding`` readings before it, or over the readings of
    the last ``range_ms`` of event time, emitted as the watermark passes the readings.
    The input is expected without re-delivered copies."""
    readings = (landing_stream(spark, landing, "water_readings", max_files_per_trigger)
                .select("reading_id", "sensor_id", "ts", "vc"))
    out = ordered.frame_sums(readings, "sensor_id", "ts", "reading_id", "vc", disorder, preceding,
                             range_ms=range_ms)
    return run_available(out, checkpoint, sink)


def surge_fault_patterns(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                         relaxed: bool = False, disorder: str = "4 days",
                         max_files_per_trigger: int = 1, matcher: str | None = None) -> StreamingQuery:
    """Surge patterns per sensor in event order, as a stream.

    By default strict (a surge directly followed by a fault) or, with
    ``relaxed``, each surge with the first later fault; ``matcher`` picks
    another of ``streaming.patterns.MATCHERS`` (``not_next``,
    ``consecutive``, ``within``). The input is expected without
    re-delivered copies.
    """
    from . import patterns
    readings = (landing_stream(spark, landing, "water_readings", max_files_per_trigger)
                .select("reading_id", "sensor_id", "ts", "vc"))
    name = matcher or ("followed_by" if relaxed else "next")
    return run_available(patterns.match_stream(readings, name, disorder), checkpoint, sink)
