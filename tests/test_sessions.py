"""Conversations, the spread of attacks, incidents and inventory drift, on small made-up rows and the landed tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from netlens.operators.reports import inventory_drift
from netlens.operators.sessions import flow_sessions, incidents
from netlens.operators.spread import CLOCKS_SET, blacklist_reach
from netlens.plans import reports as jobs
from netlens.sources import config as cfg
from netlens.sources.tables import read_table

SECOND = 1_000_000
PACKET = "protocol int, src_vm_ip string, src_vm_port int, dest_vm_ip string, dest_vm_port int, collectiontime long, databytes int, vlan int"


def test_sessions_cross_windows_and_directions(spark):
    a, b = ("a", 9), ("b", 1)
    rows = [(6, *b, *a, 290 * SECOND, 10, 1), (6, *a, *b, 590 * SECOND, 5, 2), (6, *a, *b, 590 * SECOND, 5, 2),  # a copy
            (6, *a, *b, 890 * SECOND + 1, 7, 1), (6, *b, *a, 890 * SECOND + 1, 8, 1),  # a microsecond too late; both at once
            (17, *a, *a, 0, 3, None)]
    found = flow_sessions(spark.createDataFrame(rows, PACKET)).orderBy("protocol", "start_ts").collect()
    assert [tuple(r)[:5] + tuple(r)[7:] for r in found] == [
        (6, "b", 1, "a", 9, 1, 10, 1, 5), (6, "a", 9, "b", 1, 1, 7, 1, 8), (17, "a", 9, "a", 9, 1, 3, 0, 0)]
    assert (found[0].end_ts - found[0].start_ts).total_seconds() == 300


def test_sessions_hold_every_packet(spark, root):
    whole = read_table(spark, root, "data_packets").distinct().agg(F.count(F.lit(1)), F.sum("databytes")).first()
    sums = jobs.flow_sessions(spark, root).agg(F.sum(F.expr("client_packets + server_packets")), F.sum(F.expr("client_bytes + server_bytes")))
    assert tuple(sums.first()) == tuple(whole)


def reach(packets, listed):
    """One pass over the packets in the order of time; those of one moment do not build on each other."""
    found, moments = {}, {}
    for sender, address, t in packets:
        if t >= CLOCKS_SET:
            moments.setdefault(t, set()).add((sender, address))
    for t in sorted(moments):
        carrying = [(s, a) for s, a in moments[t] if (s in listed or s in found) and a not in listed and a not in found]
        for address in {a for _, a in carrying}:
            sender = min(s for s, a in carrying if a == address)
            found[address] = t, sender, sender if sender in listed else found[sender][2]
    return {(a, *rest) for a, rest in found.items()}


def spread_rows(df):
    return {tuple(r) for r in df.select("address", F.unix_micros("reached_ts"), "from_ip", "origin_ip").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_reach_equals_a_walk_through_time(spark, seed):
    draw = random.Random(seed)
    names = [f"v{i}" for i in range(40)]
    packets = [(draw.choice(names), draw.choice(names), CLOCKS_SET + draw.randrange(-5, 60)) for _ in range(150)]
    packets += [(f"c{i}", f"c{i + 1}", CLOCKS_SET + i) for i in range(12)] + [("v0", "c0", CLOCKS_SET - 1), ("v1", "c1", CLOCKS_SET)]
    df = spark.createDataFrame(packets, "src_vm_ip string, dest_vm_ip string, collectiontime long")
    listed = spark.createDataFrame([("v0",), ("v1",), ("v1",)], "ipaddress string")
    assert spread_rows(blacklist_reach(df, listed)) == reach(packets, {"v0", "v1"})


def test_reach_over_the_landed_packets(spark, root):
    packets = read_table(spark, root, "data_packets").select("src_vm_ip", "dest_vm_ip", "collectiontime").collect()
    listed = {r.ipaddress for r in cfg.blacklist(read_table(spark, root, "config_files")).collect()}
    assert spread_rows(jobs.blacklist_reach(spark, root)) == reach(packets, listed)


def at(minutes):
    return dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minutes)


def test_incidents(spark):
    ddl = "box string, start_ts timestamp, end_ts timestamp"
    outages = spark.createDataFrame([("a", at(0), at(30)), ("a", at(40), None), ("b", at(1), at(2))], ddl)
    loads = spark.createDataFrame([("a", at(m), at(m)) for m in (10, 35, 35, 60)] + [("b", at(7.1), at(7.1))], ddl)
    found = incidents({"outages": outages, "overloads": loads}).orderBy("box", "start_ts").collect()
    assert [tuple(r) for r in found] == [("a", at(0), None, 2, 4), ("b", at(1), at(2), 1, 0), ("b", at(7.1), at(7.1), 0, 1)]


def test_each_problem_lies_in_one_incident(spark, root):
    found = jobs.incident_timeline(spark, root).agg(*map(F.sum, ("outages", "degradations", "silences"))).first()
    silences = jobs.collector_silence_report(spark, root).filter("silent_from is not null").count()
    assert tuple(found) == (jobs.host_outage_impact(spark, root).count(), jobs.latency_degradation(spark, root).count(), silences)


def test_incident_of_a_long_slow_path(spark, root, tmp_path):
    for table in os.listdir(root):
        if table != "latency_probes.parquet":
            os.symlink(f"{root}/{table}", tmp_path / table)
    # Made-up probes: four quiet hours, then three slow ones.
    probes = [(f"{at(5 * i):%Y/%m/%d %H:%M:%S}", "slow-box", "other-box", 9.0 if i >= 48 else 1.0) for i in range(84)]
    spark.createDataFrame(probes, "probe_time string, source string, destination string, latency double").write.parquet(
        str(tmp_path / "latency_probes.parquet"))
    found = jobs.incident_timeline(spark, str(tmp_path)).filter("box = 'slow-box'").drop("box").collect()
    assert [tuple(r) for r in found] == [(at(235), at(425), 0, 1, 0, 0)]


def test_drift(spark):
    def names(*values):
        return spark.createDataFrame([(v,) for v in values], "n string")

    found = inventory_drift({"vm": [names(" a", "b", None), names("B", "")], "box": [names("c")]}, {"vm": names("a", "b", "d", " "), "box": names("c")})
    assert {tuple(r) for r in found.collect()} == {("vm", "B", "unregistered"), ("vm", "d", "unseen")}
