"""Streams equal batch on closed windows, across several micro-batches and a restart."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from netlens.operators import flows as fl
from netlens.operators import resources as rs
from netlens.sources.schemas import TABLES
from netlens.streaming import jobs as sj
from netlens.streaming.runs import folder_stream

from test_operators import empty_tags, packet, packets_df


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per slice of ``slice_id``."""
    for i in range(parts):
        df.filter(F.col("slice_id") == i).drop("slice_id").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/slice-{i:03d}")


def test_flow_stream_equals_batch_with_restart(spark):
    base = 1_772_409_600_000_000
    rows = []
    for w in range(6):
        for j in range(5):
            rows.append(packet(base + w * 300_000_000 + j * 1_000_003, 60 + j, src=f"10.0.0.{w % 3}"))
    p = packets_df(spark, rows).withColumn("slice_id", F.floor((F.col("collectiontime") - base) / 600_000_000))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    _land(p, landing, 3)
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-flow-", dir="/tmp"))
    job = sj.flow_summary_stream(spark, out, lambda: empty_tags(spark), delay_minutes=1)
    stream = spark.readStream.schema(TABLES["data_packets"]).option("maxFilesPerTrigger", 1).parquet(
        f"{landing}/slice-*")
    q = job.start(stream)
    q.awaitTermination()
    # Restart on the same checkpoint: nothing new, nothing repeated.
    job2 = sj.flow_summary_stream(spark, out, lambda: empty_tags(spark), delay_minutes=1)
    job2.start(spark.readStream.schema(TABLES["data_packets"]).option("maxFilesPerTrigger", 1).parquet(
        f"{landing}/slice-*")).awaitTermination()
    job2.drain()
    got = spark.read.parquet(out.result).select("window_start", *fl.DATA_SUMMARY_KEYS, *fl.STAT_COLUMNS)
    want = fl.summarize_data_flows(packets_df(spark, rows), *empty_tags(spark))
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_latency_stream_closed_windows_equal_batch(spark):
    rows = [(f"2026/03/02 00:{m:02d}:{s:02d}", "a", "b", float(m + s)) for m in range(0, 40, 3) for s in (5, 35)]
    rows.append(("not a time", "a", "b", 1.0))
    df = spark.createDataFrame(rows, TABLES["latency_probes"]).withColumn(
        "slice_id", F.floor(F.substring("probe_time", 15, 2).try_cast("int") / 15))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    df = df.withColumn("slice_id", F.coalesce("slice_id", F.lit(0)))
    _land(df, landing, 3)
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-lat-", dir="/tmp"))
    stream = spark.readStream.schema(TABLES["latency_probes"]).option("maxFilesPerTrigger", 1).parquet(
        f"{landing}/slice-*")
    sj.latency_stream(spark, out, delay_minutes=5).start(stream).awaitTermination()
    got = spark.read.parquet(out.result)
    want = rs.summarize_latency(spark.createDataFrame(rows, TABLES["latency_probes"]))
    got_rows, want_rows = _rows(got, want.columns), _rows(want, want.columns)
    # Every emitted window equals batch; only the newest windows may still be open.
    assert not (got_rows - want_rows)
    assert len(got_rows) >= len(want_rows) - 3


def test_metric_stream_drops_redelivered_messages(spark):
    # A metric message made up for the test, delivered twice.
    v = ('[{"namespace":"/intel/psutil/load/load1","data":1.5,"unit":"","tags":{"BoxID":"b"},'
         '"timestamp":"2026-03-02T00:00:00Z"}]')
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 0, 0, 1)
    msgs = spark.createDataFrame([(1, "snap", "b", t, v, 0), (1, "snap", "b", t, v, 1), (2, "snap", "b", t, v, 1)],
                                 StructType(TABLES["telemetry_messages"].fields + [StructField("slice_id", IntegerType())]))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    _land(msgs, landing, 2)
    registry = spark.createDataFrame([(2, "/intel/psutil/load/load1", "exact", "double")],
                                     "line_no int, namespace string, match string, type string")
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-snap-", dir="/tmp"))
    stream = folder_stream(spark, f"{landing}/slice-*", "telemetry_messages", max_files=1)
    sj.metric_points_stream(stream, registry, out).awaitTermination()
    got = sorted((r.msg_id, r.value_double) for r in spark.read.parquet(out.result).collect())
    assert got == [(1, 1.5), (2, 1.5)]


def test_wide_sample_and_envelope_streams(spark, root):
    from netlens.plans.registry import JOBS
    from netlens.sources.messages import flow_rate_records
    from netlens.sources.tables import read_table
    from netlens.streaming.runs import table_stream

    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-vm-", dir="/tmp"))
    sj.wide_samples_stream(table_stream(spark, root, "telemetry_messages"), "vm-metrics", out).awaitTermination()
    got = spark.read.parquet(out.result).drop("batch_id")
    want = JOBS["vm_metric_pivot"](spark, root)
    assert _rows(got, want.columns) == _rows(want, want.columns)

    env_out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-env-", dir="/tmp"))
    records = flow_rate_records(table_stream(spark, root, "telemetry_messages"))
    sj.envelope_stream(records, read_table(spark, root, "boxes"), env_out).awaitTermination()
    from netlens.plans.outputs import sampled_envelopes

    emitted = {(r.tick_start, r.envelope, r.value) for r in spark.read.json(env_out.result).collect()}
    batch = {(r.tick_start.isoformat(), r.envelope, r.value) for r in sampled_envelopes(spark, root).collect()}
    assert emitted and {(str(t)[:19], e, v) for t, e, v in emitted} <= {(t[:19], e, v) for t, e, v in batch}


def test_archive_keeps_messages_that_come_a_day_late(spark):
    # Messages made up for the test: shuffled over five files, copies included, a restart after the third file.
    import datetime as dt

    start = dt.datetime(2026, 3, 1)
    rows = [(i, "snap", None, start + dt.timedelta(minutes=i * 37), "x", i * 7 % 5) for i in range(100)]
    rows += [(i, *row[1:5], (row[5] + 2) % 5) for i, row in enumerate(rows) if i % 3 == 0]
    msgs = spark.createDataFrame(rows, StructType(TABLES["telemetry_messages"].fields + [StructField("slice_id", IntegerType())]))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-arch-", dir="/tmp"))
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")  # the default of a plain session
    try:
        for part in (F.col("slice_id") < 3, F.col("slice_id") >= 3):
            msgs.filter(part).repartition(3, "slice_id").drop("slice_id").write.mode("append").parquet(landing)
            sj.archive_stream(folder_stream(spark, landing, "telemetry_messages", max_files=1), out).awaitTermination()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    got = sorted(r.msg_id for r in spark.read.schema(sj.ARCHIVE_SCHEMA).parquet(out.result).collect())
    assert got == list(range(100))


def test_drained_windows_take_later_packets_and_closed_ones_count_them(spark):
    base, minute = 1_772_409_600_000_000, 60_000_000
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-flow-", dir="/tmp"))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")

    def run(*minutes):
        packets = packets_df(spark, [packet(base + m * minute + i) for i, m in enumerate(minutes)])
        packets.coalesce(1).write.mode("append").parquet(landing)
        job = sj.flow_summary_stream(spark, out, lambda: empty_tags(spark), delay_minutes=10)
        job.start(folder_stream(spark, landing, "data_packets")).awaitTermination()
        job.drain()
        rows = spark.read.parquet(out.result).select("window_start", "packets").collect()
        return {(r.window_start.timestamp() * 1_000_000 - base) // minute: r.packets for r in rows}

    assert run(1, 2, 6, 12) == {0: 2, 5: 1, 10: 1}
    assert run(3, 7, 17) == {0: 3, 5: 2, 10: 1, 15: 1}  # all windows were still open: the delay is ten minutes
    assert run(4, 8, 29) == {0: 3, 5: 3, 10: 1, 15: 1, 25: 1}  # minute 17 had closed the first window
    assert run(1, 9, 14, 30) == {0: 3, 5: 3, 10: 1, 15: 1, 25: 1, 30: 1}
    late = spark.read.parquet(out.side("late")).groupBy("window_us").sum("rows").collect()
    assert {(r[0] - base) // minute: r[1] for r in late} == {0: 2, 5: 1, 10: 1}


def test_late_probes_count_for_each_window_they_miss(spark):
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-lat-", dir="/tmp"))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    for minutes in ((1, 6, 21), (7, 8, 22)):
        rows = [(f"2026/03/02 00:{m:02d}:00", "a", "b", float(m)) for m in minutes]
        spark.createDataFrame(rows, TABLES["latency_probes"]).coalesce(1).write.mode("append").parquet(landing)
        job = sj.latency_stream(spark, out, delay_minutes=10)
        job.start(folder_stream(spark, landing, "latency_probes")).awaitTermination()
    job.drain()
    found = {r.window_start.strftime("%H:%M"): r.probes for r in spark.read.parquet(out.result).collect()}
    # After minute 21 the windows that end by minute 11 are closed: 23:55 to 00:05 and 00:00 to 00:10.
    assert found == {"23:55": 1, "00:00": 2, "00:05": 3, "00:15": 2, "00:20": 2}
    late = spark.read.parquet(out.side("late")).collect()
    assert [(r.window_us // 60_000_000 % 1440, r.rows) for r in late] == [(0, 2)]


def test_alerts_are_raised_once_over_files_stops_and_old_packets(spark):
    hour, year = 3_600_000_000, 365 * 24 * 3_600_000_000
    base = 1_772_409_600_000_000
    files = [[(base, "bad", "a"), (base + 1, "a", "bad"), (base + hour, "bad", "a")],
             [(base + 5, "bad", "a"), (base - year, "b", "bad"), (base, "bad", "worse")],
             [(base - year + 9, "bad", "b"), (base, "a", "b"), (base, "bad", "bad")]]
    listed = spark.createDataFrame([(" bad",), ("worse",), ("",)], "ipaddress string")
    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-alert-", dir="/tmp"))
    landing = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    for number, rows in enumerate([*files, files[0]]):
        packets_df(spark, [packet(t, src=a, dst=b) for t, a, b in rows]).coalesce(1).write.mode("append").parquet(landing)
        if number != 1:  # the second and third file come in one run
            stream = folder_stream(spark, landing, "data_packets", max_files=1)
            sj.blacklist_alert_stream(stream, listed, out).awaitTermination()
    got = sorted(((r.hour.timestamp() * 1_000_000 - base) // hour, r.listed_ip, r.peer_ip)
                 for r in spark.read.parquet(out.result).collect())
    assert got == [(-8760, "bad", "b"), (0, "bad", "a"), (0, "bad", "bad"), (0, "bad", "worse"), (0, "worse", "bad"),
                   (1, "bad", "a")]


def test_only_ids_of_the_batch_dates_are_read(spark):
    import datetime as dt

    out = sj.StreamOutput(tempfile.mkdtemp(prefix="run-seen-", dir="/tmp"))
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(i, day, 0) for i, day in enumerate(days)], sj.SEEN_SCHEMA)
    sj.replace_partitions(rows, out.side("seen"), "arrival_date", "batch_id")
    seen = sj.seen_ids(spark, out, days[1:2], 1)
    assert [r.msg_id for r in seen.collect()] == [1]
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "arrival_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
