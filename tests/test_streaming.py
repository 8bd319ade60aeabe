"""Streaming forms equal their batch jobs, across a stop and a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from datadir import data_root
from landing_util import land_in_parts
from tideline.jobs import ingest, joins, running, words
from tideline.streaming import aggregates, counts, jobs, runner

BASE = os.path.join(data_root(), "sf0.001")


def _rows(df):
    return sorted(oracle.rows_of_spark(df), key=repr)


def _two_landings(tmp_path, table, order_col, start, pieces=4):
    os.makedirs(tmp_path, exist_ok=True)
    landing = str(tmp_path / "landing")
    land = land_in_parts(os.path.join(BASE, f"{table}.parquet"), order_col, landing, pieces)
    land(0, pieces // 2)
    start(landing)
    land(pieces // 2, pieces)
    start(landing)


def test_running_word_count_stream(spark, tmp_path):
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _two_landings(tmp_path, "word_lines", "line_id",
                lambda land: jobs.running_word_count(spark, land, ck, sink))
    got = spark.read.parquet(sink).select("line_id", "pos", "word", "cnt")
    assert _rows(got) == _rows(words.running_word_count(spark, BASE))


def test_many_tasks_number_the_lines_of_one_channel(spark, tmp_path):
    ck, state, sink, landing = (str(tmp_path / x) for x in ("ck", "state", "sink", "landing"))
    lines = spark.range(200).selectExpr("id as line_id", "if(id % 50 = 7, null, 'gauges') as channel")
    number = counts.running_counts(["channel"], ["line_id"], ["line_id", "channel"], state, sink, chunk_rows=20)
    for part in range(2):
        lines.where(f"line_id div 100 = {part}").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        runner.run_available(stream, ck, foreach_batch=number)
    written = spark.read.parquet(sink)
    got = {r.line_id: (r.channel, r.cnt) for r in written.collect()}
    silent = [7, 57, 107, 157]
    heard = [i for i in range(200) if i not in silent]
    assert got == {i: (None, n + 1) for n, i in enumerate(silent)} | {i: ("gauges", n + 1) for n, i in enumerate(heard)}
    files = written.where("channel is not null").select("batch", F.input_file_name()).distinct().groupBy("batch").count().collect()
    assert len(files) == 2 and all(r["count"] > 1 for r in files)


def test_ingest_stream_writes_both_outputs_once(spark, tmp_path):
    ck, out, bad = str(tmp_path / "ck"), str(tmp_path / "out"), str(tmp_path / "bad")
    _two_landings(tmp_path, "reading_lines", "line_id",
                lambda land: ingest.ingest_stream(spark, land, out, bad, ck))
    good = spark.read.parquet(out).drop("batch")
    assert _rows(good) == _rows(ingest.reading_lines_ingest(spark, BASE))
    assert _rows(spark.read.parquet(bad).drop("batch")) == _rows(ingest.quarantined_lines(spark, BASE))


def test_group_sum_update_stream(spark, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    _two_landings(tmp_path, "water_readings", "reading_id",
                lambda land: jobs.group_sum(spark, land, ck, out))
    got = aggregates.current_state(spark, out, ["id"]).select("id", "sum_vc")
    assert _rows(got) == _rows(running.group_sum(spark, BASE))


def test_paired_window_join_stream(spark, tmp_path):
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    g = land_in_parts(os.path.join(BASE, "water_readings.parquet"), "reading_id",
                       str(tmp_path / "g"), 2)
    p = land_in_parts(os.path.join(BASE, "probe_readings.parquet"), "probe_id",
                       str(tmp_path / "p"), 2)
    for i in range(2):
        g(i, i + 1)
        p(i, i + 1)
        jobs.paired_windows(spark, str(tmp_path / "g"), str(tmp_path / "p"), ck, sink)
    got = spark.read.parquet(sink)
    assert _rows(got) == _rows(joins.paired_window_join(spark, BASE))


def test_late_windows_stream_matches_batch(spark, tmp_path):
    from tideline.jobs import watermarks
    from tideline.streaming import lateness
    from tideline.streaming.jobs import landing_stream

    out, side, ck = str(tmp_path / "out"), str(tmp_path / "side"), str(tmp_path / "ck")

    def start(landing):
        lateness.late_windows(spark, landing_stream(spark, landing, "water_readings", 1),
                              out, side, ck)

    _two_landings(tmp_path, "water_readings", "reading_id", start)
    assert _rows(lateness.window_counts(spark, out)) == _rows(
        watermarks.late_window_side_output(spark, BASE))
    assert _rows(spark.read.parquet(side).drop("batch")) == _rows(watermarks.late_rows(spark, BASE))


def test_ingest_app_batch(spark, tmp_path):
    from tideline.apps import ingest_lines
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    ingest_lines.main(["--input", os.path.join(BASE, "reading_lines.parquet"),
                       "--output", out, "--quarantine", bad])
    assert _rows(spark.read.parquet(out)) == _rows(ingest.reading_lines_ingest(spark, BASE))
    assert spark.read.parquet(bad).count() == ingest.quarantined_lines(spark, BASE).count()


def test_running_sum_stream(spark, tmp_path):
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _two_landings(tmp_path, "water_readings", "reading_id",
                lambda land: jobs.running_sum(spark, land, ck, sink))
    got = spark.read.parquet(sink).select("reading_id", "sensor_id", "first_ts", "sum_vc")
    assert _rows(got) == _rows(running.running_sum(spark, BASE))


def test_jump_alert_stream(spark, tmp_path):
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _two_landings(tmp_path, "water_readings", "reading_id",
                lambda land: jobs.jump_alerts(spark, land, ck, sink))
    assert _rows(spark.read.parquet(sink)) == _rows(running.jump_alert(spark, BASE))


def test_keyed_state_streams(spark, tmp_path):
    from tideline.jobs import transforms
    for name, job, batch, cols in [
        ("dedup", jobs.reading_dedup, transforms.reading_dedup, None),
        ("first", jobs.dedup_first, running.dedup_first, ["sensor_id", "vc", "reading_id", "ts"]),
        ("top", jobs.running_top_n, running.running_top_n, ["reading_id", "sensor_id", "top3"]),
    ]:
        ck, sink = str(tmp_path / f"{name}-ck"), str(tmp_path / f"{name}-sink")
        _two_landings(tmp_path / name, "water_readings", "reading_id",
                    lambda land: job(spark, land, ck, sink))
        got = spark.read.parquet(sink)
        assert _rows(got.select(*cols) if cols else got) == _rows(batch(spark, BASE)), name


def test_ranked_top_stream(spark, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    _two_landings(tmp_path, "water_readings", "reading_id",
                lambda land: jobs.top_n_ranked(spark, land, ck, out))
    got = aggregates.current_state(spark, out, ["sensor_id", "rank"]).select("sensor_id", "rank", "vc")
    assert _rows(got) == _rows(running.top_n_ranked(spark, BASE))


def test_switch_routing_stream_picks_up_commands(spark, tmp_path):
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    commands = os.path.join(BASE, "switch_commands.parquet")
    _two_landings(tmp_path, "water_readings", "reading_id",
                lambda land: jobs.switch_routing(spark, land, commands, ck, sink))
    got = spark.read.parquet(sink).drop("batch")
    assert _rows(got) == _rows(joins.switch_config_routing(spark, BASE))


@pytest.mark.parametrize("kind", ["event", "processing", "rising", "over_rows", "over_last",
                                  "over_range", "next", "followed"])
def test_timer_streams(spark, tmp_path, kind):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tideline.jobs import alerts
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    distinct = str(tmp_path / "distinct.parquet")
    table = pq.read_table(os.path.join(BASE, "water_readings.parquet"))
    pq.write_table(pa.Table.from_pandas(table.to_pandas().drop_duplicates("reading_id"),
                                        schema=table.schema, preserve_index=False), distinct)
    landing = str(tmp_path / "landing")
    land = land_in_parts(distinct, "reading_id", landing, 4)
    job = {"event": jobs.event_timer, "processing": jobs.processing_timer,
           "rising": jobs.rising_alert, "over_rows": jobs.over_event_order,
           "over_last": lambda *a: jobs.over_event_order(*a, preceding=2),
           "over_range": lambda *a: jobs.over_event_order(*a, range_ms=3000),
           "next": jobs.surge_fault_patterns,
           "followed": lambda *a: jobs.surge_fault_patterns(*a, relaxed=True)}[kind]

    def start(folder):
        job(spark, folder, ck, sink)

    for i in range(0, 4, 2):
        land(i, i + 2)
        start(landing)
    # Made-up far-future readings: the first moves the watermark past every
    # pending timer, the second runs one more micro-batch in which they fire.
    for i in (1, 2):
        end = pa.Table.from_pylist([{"reading_id": (1 << 62) + i, "sensor_id": "~end",
                                     "ts": 4_102_444_800_000 + i * 10 ** 9, "vc": 0,
                                     "ingested_at": dt.datetime(2100, 1, 1 + i, tzinfo=dt.timezone.utc)}],
                                   schema=table.schema)
        pq.write_table(end, os.path.join(landing, f"zz-end-{i}.parquet"))
        start(landing)
    out = spark.read.parquet(sink).where("sensor_id <> '~end'")
    if kind in ("next", "followed"):
        from tideline.jobs import patterns
        want = (patterns.match_next if kind == "next" else patterns.match_followed_by)(spark, BASE)
        assert _rows(out) == _rows(want)
        return
    if kind.startswith("over"):
        from tideline.jobs import over
        if kind == "over_rows":
            want = over.over_unbounded_rows(spark, BASE)
            got = out.select("reading_id", "sensor_id", "ts", "vc", "sum_vc")
        elif kind == "over_last":
            want = over.over_last_rows(spark, BASE)
            got = out.select("reading_id", "sensor_id", "ts", F.col("sum_vc").alias("sum_3"))
        else:
            want = over.over_time_range(spark, BASE)
            got = out.select("reading_id", "sensor_id", "ts", F.col("sum_vc").alias("sum_3s"))
        assert _rows(got) == _rows(want)
        return
    if kind == "rising":
        got = out.where("output = 'alert'").select("sensor_id", "armed_ts", "alert_ts")
        assert _rows(got) == _rows(alerts.rising_alert(spark, BASE))
        assert out.where("output = 'reading'").count() == len(table.to_pandas().drop_duplicates("reading_id"))
        return
    timers = (out.where("output = 'timer'").groupBy("sensor_id", "fire_ts")
              .agg({"readings": "sum"}).withColumnRenamed("sum(readings)", "readings"))
    if kind == "event":
        want = alerts.event_timer(spark, BASE)
    else:
        want = alerts.processing_timer(spark, BASE).select(
            "sensor_id", F.unix_millis("fire_at").alias("fire_ts"), "readings")
    assert _rows(timers) == _rows(want)
    assert out.where("output = 'reading'").count() == want.groupBy().sum("readings").first()[0]


@pytest.mark.parametrize("matcher", ["next", "followed_by", "not_next", "consecutive", "within",
                                     "times", "times_range", "times_or_more", "until",
                                     "combinations", "greedy", "optional", "group", "iterative",
                                     "not_followed_by"])
def test_pattern_streams_on_dense_readings(spark, tmp_path, matcher):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    import synthetic
    from tideline.jobs import patterns
    dense = synthetic.write_readings(str(tmp_path / "dense"), n=800, seed=5)
    table = pq.read_table(os.path.join(dense, "water_readings.parquet"))
    distinct = str(tmp_path / "distinct.parquet")
    pq.write_table(pa.Table.from_pandas(table.to_pandas().drop_duplicates("reading_id"),
                                        schema=table.schema, preserve_index=False), distinct)
    ck, sink, landing = str(tmp_path / "ck"), str(tmp_path / "sink"), str(tmp_path / "landing")
    land = land_in_parts(distinct, "reading_id", landing, 4)

    def start():
        jobs.surge_fault_patterns(spark, landing, ck, sink, disorder="1 hour", matcher=matcher)

    for i in range(0, 4, 2):
        land(i, i + 2)
        start()
    # Made-up far-future readings release every buffered reading.
    for i in (1, 2):
        end = pa.Table.from_pylist([{"reading_id": (1 << 62) + i, "sensor_id": "~end",
                                     "ts": 4_102_444_800_000 + i * 10 ** 9, "vc": 0,
                                     "ingested_at": dt.datetime(2100, 1, i, tzinfo=dt.timezone.utc)}],
                                   schema=table.schema)
        pq.write_table(end, os.path.join(landing, f"zz-end-{i}.parquet"))
        start()
    want = {"next": patterns.match_next, "followed_by": patterns.match_followed_by,
            "not_next": patterns.match_not, "consecutive": patterns.match_consecutive,
            "within": patterns.match_within, "times": patterns.match_times,
            "times_range": patterns.match_times_range, "times_or_more": patterns.match_times_or_more,
            "until": patterns.match_until, "combinations": patterns.match_combinations,
            "greedy": patterns.match_greedy, "optional": patterns.match_optional,
            "group": patterns.match_group, "iterative": patterns.match_iterative,
            "not_followed_by": patterns.match_not_followed_by}[matcher](
        spark, dense)
    got = spark.read.parquet(sink)
    assert want.count() > 2
    assert _rows(got) == _rows(want)
