"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from netlens.functions.timefn import rfc3339_ns
from netlens.operators import captures as cp
from netlens.operators import flows as fl
from netlens.operators import frames as fr
from netlens.operators import inventory as inv
from netlens.operators import tagging as tg
from netlens.operators.ownership import account_traffic
from netlens.sources.schemas import TABLES

PACKET_COLS = [f.name for f in TABLES["data_packets"].fields]


def packet(t_us, size=100, window=0, src_port=30000, dst_port=80, proto=6, vlan=101, src="10.0.0.1",
           dst="10.0.0.2", box="box-1"):
    return (t_us, box, "172.16.0.1", 4, "172.18.0.1", "172.18.0.2", 50000, 4789, src, dst, src_port, dst_port,
            4101, vlan, proto, window, size, "data/box-1/20260302-0000.csv")


def packets_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["data_packets"])


def empty_tags(spark):
    tenants = spark.createDataFrame([], "vlanid int, tenantid string, tenantname string, subnet string")
    vms = spark.createDataFrame([], "tenantid string, tenantname string, hostid string, uuid string, vmid string, "
                                    "controlip string, dataip string")
    rules = spark.createDataFrame([], "protocolid int, tagids int, appport int, tenantids string")
    names = spark.createDataFrame([], "tagid int, appclassids int, appclassname string, appids int, appname string")
    return tenants, vms, rules, names


def test_flow_statistics_worked_example(spark):
    # One flow: times 1, 2, 4 s; sizes 100, 200, 600.
    rows = [packet(1_000_000, 100), packet(2_000_000, 200), packet(4_000_000, 600)]
    out = fl.summarize_data_flows(packets_df(spark, rows), *empty_tags(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.packets == 3 and r.totaldatabytes == 900 and r.avgdatabytes == 300.0
    assert r.stddevdatabytes == 264.58
    assert (r.minipat, r.maxipat) == (0, 2_000_000)
    assert r.avgipat == pytest.approx(1_000_000.0) and r.stddevipat == 1_000_000.0
    assert r.flowduration == 3.0


def test_one_packet_flow_has_zero_deviation(spark):
    out = fl.summarize_data_flows(packets_df(spark, [packet(5, 64)]), *empty_tags(spark)).collect()[0]
    assert (out.stddevdatabytes, out.stddevipat, out.flowduration, out.minipat) == (0.0, 0.0, 0.0, 0)


def test_gap_across_sub_buckets_and_equal_times(spark):
    # Packets 1.5 s apart cross the one-second sub-buckets; a repeated row has gap 0.
    rows = [packet(100), packet(100), packet(1_500_100), packet(3_000_100)]
    ia = fl.inter_arrival(packets_df(spark, rows)).orderBy("collectiontime", "ipat").select("ipat").collect()
    assert [r.ipat for r in ia] == [0, 0, 1_500_000, 1_500_000]
    s = fl.summarize_data_flows(packets_df(spark, rows), *empty_tags(spark)).collect()[0]
    assert (s.packets, s.minipat, s.maxipat) == (4, 0, 1_500_000)
    assert s.avgipat == 750000.0


def test_packets_in_different_five_minute_windows(spark):
    # 00:04:59.999999 and 00:05:00 fall in different windows.
    t = 300_000_000
    out = fl.summarize_data_flows(packets_df(spark, [packet(t - 1), packet(t)]), *empty_tags(spark))
    assert out.count() == 2


def test_flow_statistics_equal_direct_computation(spark):
    # Tag fan-out: two rules with the same name give two copies merged into one group.
    rows = [packet(1_000_000 * i + (i % 3) * 7, 60 + 13 * i, window=512 * i) for i in range(1, 40)]
    p = packets_df(spark, rows)
    tenants, vms, _, _ = empty_tags(spark)
    rules = spark.createDataFrame([(6, 1, 80, "a"), (6, 1, 80, "b")], "protocolid int, tagids int, appport int, "
                                                                      "tenantids string")
    names = spark.createDataFrame([(1, 1, "web", 1, "http")], "tagid int, appclassids int, appclassname string, "
                                                                "appids int, appname string")
    got = fl.summarize_data_flows(p, tenants, vms, rules, names).collect()[0]
    sizes = [60 + 13 * i for i in range(1, 40)] * 2
    times = sorted([1_000_000 * i + (i % 3) * 7 for i in range(1, 40)] * 2)
    gaps = [0] + [b - a for a, b in zip(times, times[1:])]
    import statistics

    assert got.packets == 78
    assert got.avgdatabytes == round(sum(sizes) / 78, 2)
    assert got.stddevdatabytes == pytest.approx(round(statistics.stdev(sizes), 2))
    assert got.avgipat == pytest.approx(round(sum(gaps) / 78, 2))
    assert got.stddevipat == pytest.approx(round(statistics.stdev(gaps), 2))
    assert got.minipat == 0 and got.maxipat == max(gaps)


def test_tag_app_all_and_first(spark):
    # TCP 22 -> 80 with rules for both ports.
    p = packets_df(spark, [packet(1, src_port=22, dst_port=80)])
    rules = spark.createDataFrame([(6, 1, 80, "all"), (6, 3, 22, "all")],
                                  "protocolid int, tagids int, appport int, tenantids string")
    assert sorted(r.tagids for r in tg.tag_app(p, rules).collect()) == [1, 3]
    first = tg.tag_app(p, rules, match="first").collect()
    assert [r.tagids for r in first] == [1]


def test_control_app_needs_owner(spark):
    # An unowned packet on a port with a rule gets no application.
    pk = spark.createDataFrame(
        [(1, "1", "box-1", "172.16.0.1", 4, "10.0.0.9", "10.0.0.8", 40000, 22, 6, 100, 60, "f")],
        TABLES["control_packets"])
    owners = spark.createDataFrame([], "control_address string, ostenantid string, tenantname string, name string")
    rules = spark.createDataFrame([(6, 3, 22, "all")], "protocolid int, tagids int, appport int, tenantids string")
    out = tg.tag_control_app(tg.tag_control_owner(pk, owners), rules).collect()
    assert len(out) == 1 and out[0].tagids is None


def _flow_rows(spark):
    base = dict(window_start=dt.datetime(2026, 3, 2), measurementboxname="b", src_host="h1", dest_host="h2",
                src_host_port=1, dest_host_port=4789, src_vm_port=1, dest_vm_port=80, vlan=101, subnet="s",
                protocol=6, vmid=None, appclassname="web", packets=1, totaldatabytes=10)
    rows = [
        dict(base, src_vm_ip="10.0.0.3", dest_vm_ip="10.0.0.4", tenantname="t", appname="http"),  # both listed
        dict(base, src_vm_ip="10.0.0.1", dest_vm_ip="10.0.0.2", tenantname="t", appname="http"),  # identified
        dict(base, src_vm_ip="10.0.0.1", dest_vm_ip="10.0.0.2", tenantname="t", appname=None),  # known
        dict(base, src_vm_ip="10.0.0.1", dest_vm_ip="10.0.0.2", tenantname=None, appname="http"),  # in no set
        dict(base, src_vm_ip="10.0.0.1", dest_vm_ip="10.0.0.2", tenantname=None, appname=None),  # unknown
    ]
    cols = ["window_start", "measurementboxname", "src_host", "dest_host", "src_host_port", "dest_host_port",
            "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "vlan", "subnet", "protocol", "tenantname",
            "vmid", "appclassname", "appname", "packets", "totaldatabytes"]
    schema = ("window_start timestamp, measurementboxname string, src_host string, dest_host string, "
              "src_host_port int, dest_host_port int, src_vm_ip string, dest_vm_ip string, src_vm_port int, "
              "dest_vm_port int, vlan int, subnet string, protocol int, tenantname string, vmid string, "
              "appclassname string, appname string, packets bigint, totaldatabytes bigint")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _frame_vxlan(vni=258, vlan_bytes=b"\x01\x2c", inner_sport=8080, tagged=True) -> bytes:
    eth = b"\x02" * 6 + b"\x04" * 6 + b"\x08\x00"
    inner_tcp = struct.pack("!HHIIBBHHH", inner_sport, 80, 0, 0, 0x50, 0x18, 4096, 0, 0) + b"x" * 10
    inner_ip = struct.pack("!BBHHHBBH4s4s", 0x45, 0, 20 + len(inner_tcp), 0, 0, 64, 6, 0,
                           bytes([10, 0, 0, 1]), bytes([10, 0, 0, 2])) + inner_tcp
    inner_eth = b"\x0a" * 6 + b"\x0b" * 6 + ((b"\x81\x00" + vlan_bytes + b"\x08\x00") if tagged else b"\x08\x00")
    vx = b"\x08\x00\x00\x00" + vni.to_bytes(3, "big") + b"\x00"
    udp_payload = vx + inner_eth + inner_ip
    udp = struct.pack("!HHHH", 50000, 4789, 8 + len(udp_payload), 0) + udp_payload
    ip = struct.pack("!BBHHHBBH4s4s", 0x45, 0, 20 + len(udp), 0, 0, 64, 17, 0,
                     bytes([172, 18, 0, 1]), bytes([172, 18, 0, 2])) + udp
    return eth + ip


def _frames(spark, frames):
    return spark.createDataFrame([(1, "box-1", "172.16.0.1", bytearray(f)) for f in frames],
                                 TABLES["captured_frames"])


def test_vxlan_decoding_worked_example(spark):
    # VNI bytes 00 01 02, VLAN bytes 01 2C, inner source port 1F 90.
    f = _frames(spark, [_frame_vxlan(), _frame_vxlan(tagged=False)])
    kept = fr.filter_vxlan_frames(f)
    rows = sorted(fr.decode_vxlan_frames(kept).collect(), key=lambda r: r.vlan is None)
    assert (rows[0].vni, rows[0].vlan, rows[0].src_vm_port, rows[0].dest_vm_port) == (258, 300, 8080, 80)
    assert (rows[0].src_host, rows[0].dest_vm_ip, rows[0].tcp_window_size, rows[0].protocol) == (
        "172.18.0.1", "10.0.0.2", 4096, 6)
    assert rows[1].vlan is None and rows[1].src_vm_port == 8080
    both = fr.frames_to_packets(f).collect()
    assert {r.kind for r in both} == {"vxlan"}


def test_ip_frame_filter_and_decode(spark):
    eth = b"\x02" * 6 + b"\x04" * 6 + b"\x08\x00"
    icmp = b"\x08\x00\x00\x00\x00\x01\x00\x01" + b"p" * 10
    ip_icmp = struct.pack("!BBHHHBBH4s4s", 0x45, 0, 20 + len(icmp), 0, 0, 64, 1, 0, bytes([1, 2, 3, 4]),
                          bytes([5, 6, 7, 8])) + icmp
    short = struct.pack("!BBHHHBBH4s4s", 0x45, 0, 20 + 10, 0, 0, 64, 1, 0, bytes([1, 2, 3, 4]),
                        bytes([5, 6, 7, 8])) + b"\x08\x00\x00\x00\x00\x01\x00\x01" + b"p" * 2
    arp = b"\x02" * 6 + b"\x04" * 6 + b"\x08\x06" + b"\x00" * 28
    f = _frames(spark, [eth + ip_icmp, eth + short, arp, eth[:10]])
    kept = fr.filter_ip_frames(f)
    out = fr.decode_ip_frames(kept, "0").collect()
    assert len(out) == 1
    assert (out[0].src_host, out[0].dest_host, out[0].src_host_port, out[0].tcp_window_size, out[0].databytes) == (
        "1.2.3.4", "5.6.7.8", -1, 0, 38)


def test_capture_lines_rejects(spark):
    # Capture lines made up for the test, some deliberately broken.
    good = "1772410317021403,box-1,172.16.0.1,4,172.18.0.1,172.18.0.2,54948,4789,10.1.0.35,10.1.0.25,43999,3306,4101,101,17,0,886"
    lines = spark.createDataFrame([
        ("data-plane/b/20260302-0010.csv", 1, good + "\r"),
        ("data-plane/b/20260302-0010.csv", 2, " " + good.replace(",", " , ")),
        ("data-plane/b/20260302-0010.csv", 3, good.rsplit(",", 1)[0]),  # short row
        ("data-plane/b/20260302-0010.csv", 4, good.replace("54948", "port")),  # text port
        ("data-plane/b/20260302-0010.csv", 5, good.rsplit(",", 1)[0] + ","),  # empty size
        ("data-plane/b/20260302-0010.csv", 6, ""),
        ("data-plane/b/20260302-0010.csv", 1, good + "\r"),  # a copy of line 1
    ], TABLES["capture_lines"])
    accepted, rejects = cp.parse_capture_lines(lines)
    assert accepted.count() == 2 and rejects.count() == 4
    empty_acc, empty_rej = cp.parse_capture_lines(spark.createDataFrame([], TABLES["capture_lines"]))
    assert empty_acc.count() == 0 and empty_rej.count() == 0


def test_rfc3339_nanoseconds_worked_example(spark):
    df = spark.createDataFrame([("2016-07-21T16:41:50.679207324+09:00",), ("2016-07-21T07:41:50Z",), ("bad",)],
                               "t string")
    got = [r.ns for r in df.select(rfc3339_ns(F.col("t")).alias("ns")).collect()]
    assert got == [1469086910679207324, 1469086910000000000, None]


def test_current_snapshot_drops_missing_entities(spark):
    t1, t2 = dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 30)
    rows = spark.createDataFrame([(t1, "a"), (t1, "b"), (t2, "a")], "poll_ts timestamp, uuid string")
    assert [r.uuid for r in inv.latest_listing(rows).collect()] == ["a"]


def test_traffic_counts_for_the_owner_at_the_time(spark):
    hour = 3_600_000_000
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    t0 = int(noon.timestamp()) * 1_000_000

    def listing(minutes, uuid, tenant, address, created=0):
        at = noon + dt.timedelta(minutes=minutes)
        return (at, uuid, uuid, "t", tenant, "100", "box", "ACTIVE", "Running", address, "c",
                noon + dt.timedelta(days=created - 9), None, "k")

    # "hot" goes from vm-1 to vm-2 at 12:30; at 13:00 two VMs are listed with it, and vm-0 is the later one.
    vms = [listing(0, "vm-1", "red", "hot"), listing(30, "vm-2", "red", "hot"), listing(30, "vm-2", "red", "hot"),
           listing(60, "vm-2", "red", "hot"), listing(60, "vm-0", "blue", "hot", 1), listing(60, "vm-3", "blue", "hot", 1),
           listing(30, "vm-9", "red", None)]
    packets = [packet(t0 - 1, 1, src="hot", dst="x"), packet(t0, 2, src="hot", dst="x"), packet(t0, 2, src="hot", dst="x"),
               packet(t0 + hour // 2 - 1, 4, src="hot", dst="x"), packet(t0 + hour // 2, 8, src="x", dst="hot"),
               packet(t0 + hour, 16, src="hot", dst="hot"), packet(t0 + 9 * hour, 32, src="hot", dst="x")]
    table = spark.createDataFrame(vms, TABLES["instances"])
    got = {((r.hour.replace(tzinfo=dt.timezone.utc) - noon).total_seconds() // 3600, r.uuid): tuple(r)[3:]
           for r in account_traffic(packets_df(spark, packets), table).collect()}
    assert got == {
        (-1, None): (1, 1, 1, 1), (0, "vm-1"): (2, 6, 0, 0), (0, "vm-2"): (0, 0, 1, 8), (0, None): (1, 8, 2, 6),
        (1, "vm-0"): (1, 16, 1, 16), (9, "vm-0"): (1, 32, 0, 0), (9, None): (0, 0, 1, 32)}
