"""Operations reports on small made-up rows, and their totals on the landed tables."""

import datetime as dt

from pyspark.sql import functions as F

from netlens.operators import reports as rp
from netlens.plans import reports as jobs
from netlens.sources.tables import read_table

START = dt.datetime(2026, 3, 2, 10)
US = int(dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_matrix_counts_each_packet_once_per_tenant_name(spark, root):
    packets = spark.createDataFrame([(US, 100, "a", "b", 10), (US, 100, "a", "b", 10), (US, None, "b", "a", 7)],
                                    "collectiontime long, vlan int, src_vm_ip string, dest_vm_ip string, databytes int")
    tags = spark.createDataFrame([(100, "red", "x"), (100, "red", "y")], "vlanid int, tenantname string, subnet string")
    found = rows(rp.tenant_traffic_matrix(packets, tags).drop("hour"), "src_vm_ip")
    assert found == [("red", "a", "b", 2, 20), (None, "b", "a", 1, 7)]
    names = jobs.tenant_traffic_matrix(spark, root).agg(F.sum("packets"), F.sum("bytes")).first()
    whole = read_table(spark, root, "data_packets").agg(F.count(F.lit(1)), F.sum("databytes")).first()
    assert names[0] >= whole[0] and names[1] >= whole[1]


def test_latency_runs(spark):
    values = [1.0, 1.0, 1.0, 2.0, 2.01, 5.0, 5.0, 1.0, 3.0, 1.0, 1.0]
    latency = spark.createDataFrame([(at(5 * i), at(5 * i + 10), "a", "b", v) for i, v in enumerate(values)],
                                    "window_start timestamp, window_end timestamp, source string, destination string, latency double")
    found = rows(rp.latency_degradation(latency), "start_ts")
    assert found == [("a", "b", at(20), at(40), 3, 5.0, at(25)), ("a", "b", at(40), at(50), 1, 3.0, at(40))]


def test_latency_runs_of_any_length(spark):
    values = [1.0] * 31 + [9.0] * 30
    latency = spark.createDataFrame([(at(5 * i), at(5 * i + 10), "a", "b", v) for i, v in enumerate(values)],
                                    "window_start timestamp, window_end timestamp, source string, destination string, latency double")
    assert rows(rp.latency_degradation(latency), "start_ts") == [("a", "b", at(155), at(310), 30, 9.0, at(155))]


def test_capture_loss_spreads_counters(spark, root):
    packets = spark.createDataFrame([(US, "a", 30), (US, "a", 30), (US + 1, "a", 20), (US, "c", 5)],
                                    "collectiontime long, measurementboxname string, databytes int")
    samples = spark.createDataFrame([("a", at(0), 100, None), ("a", at(10), 300, 5), ("a", at(15), 40, 5)],
                                    "box string, ts timestamp, data_bytes_sent long, data_bytes_recv long")
    found = rows(rp.capture_loss(packets, samples), "box", "window_start")
    assert found == [(at(0), "a", 50, 100.0, 0.5), (at(5), "a", 0, 100.0, 0.0), (at(10), "a", 0, 40.0, 0.0), (at(0), "c", 5, None, None)]


def test_silence(spark):
    boxes = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "boxname string")
    seen = [("a", at(0)), ("a", at(60)), ("a", at(121)), ("a", at(121)), ("b", at(0)), ("x", at(130)), ("b", dt.datetime(1970, 1, 2))]
    found = rows(rp.collector_silence(boxes, {"data": spark.createDataFrame(seen, "box string, ts timestamp")}), "boxname")
    assert found == [("a", "data", at(60), at(121)), ("b", "data", at(0), None), ("c", "data", None, None)]


def test_outages(spark):
    status = ["RED", "GREEN", "RED", None, "RED", "ORANGE", "RED"]
    health = spark.createDataFrame([("a", at(10 * i), s) for i, s in enumerate(status)], "boxname string, poll_ts timestamp, data_ip_status string")
    listed = spark.createDataFrame([("a", at(-61), "u0", "t"), ("a", at(-60), "u1", "t"), ("a", at(30), "u2", "t"), ("a", at(30), "u2", "t"),
                                    ("a", at(300), "u3", "s"), ("b", at(30), "u4", "t")], "host string, poll_ts timestamp, uuid string, tenantname string")
    found = rows(rp.host_outages(health, listed), "start_ts")
    assert found == [("a", at(0), at(10), 1, 1, 1), ("a", at(20), at(50), 2, 1, 1), ("a", at(60), None, 1, 2, 2)]
