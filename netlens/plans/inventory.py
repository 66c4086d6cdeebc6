"""Inventory and health jobs over VM listings, host inventory and recorded polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.timefn import utc_date
from netlens.operators import bridges as br
from netlens.operators import health as hl
from netlens.operators import inventory as inv
from netlens.operators.ranking import global_rank
from netlens.sources import config as cfg
from netlens.sources.tables import read_table


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_polls")


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of each (box, kind)'s latest poll."""
    polls = _polls(spark, root)
    return inv.latest_by(polls, "poll_ts", ["box", "kind"]).distinct()


def path_status(spark: SparkSession, root: str) -> DataFrame:
    return hl.path_status(_polls(spark, root))


def host_health_update(spark: SparkSession, root: str) -> DataFrame:
    return hl.host_health(_polls(spark, root), read_table(spark, root, "boxes"))


def bridge_health_update(spark: SparkSession, root: str) -> DataFrame:
    expected = cfg.jsonl(read_table(spark, root, "config_files"), "expected_bridges")
    return hl.bridge_health(_polls(spark, root), read_table(spark, root, "boxes"), expected)


def controller_health(spark: SparkSession, root: str) -> DataFrame:
    controllers = cfg.jsonl(read_table(spark, root, "config_files"), "controllers")
    return hl.controller_health(_polls(spark, root), controllers)


def bridge_vlan_map(spark: SparkSession, root: str, lo: int = 100, hi: int = 140) -> DataFrame:
    return br.bridge_vlans(_polls(spark, root), read_table(spark, root, "boxes"), lo, hi)


def bridge_flow_counters(spark: SparkSession, root: str) -> DataFrame:
    return br.bridge_flow_counters(_polls(spark, root))


def _label(report, label: str):
    v = F.regexp_extract(report, r"(?m)^" + label + r":[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.trim(v), F.lit(""))


def guest_report_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Guest monitoring reports as one row per report with addresses, loads, memory and disk."""
    g = hl.kind(_polls(spark, root), "guest")
    out = F.col("output")
    ips = F.split(F.coalesce(_label(out, "Internal IP"), F.lit("")), r"\s+")
    ext = _label(out, "External IP")
    loads = F.split(F.coalesce(_label(out, "Load Average"), F.lit("")), r"\s+")
    mem = F.split(F.coalesce(_label(out, "Mem"), F.lit("")), r"\s+")
    disk = F.split(F.coalesce(_label(out, "Disk"), F.lit("")), r"\s+")
    html = F.coalesce(ext.startswith("<!DOCTYPE"), F.lit(False))

    def load(i: int):
        return F.when(html, F.lit(0.0)).otherwise(F.try_element_at(loads, F.lit(i)).try_cast("double"))

    return g.select(
        "poll_ts",
        F.col("box").alias("vm"),
        _label(out, "Hostname").alias("hostname"),
        F.nullif(F.try_element_at(ips, F.lit(1)), F.lit("")).alias("control_ip"),
        F.nullif(F.try_element_at(ips, F.lit(2)), F.lit("")).alias("data_ip"),
        ext.alias("external_ip"),
        load(1).alias("load1"),
        load(2).alias("load5"),
        load(3).alias("load15"),
        F.try_element_at(mem, F.lit(1)).try_cast("bigint").alias("mem_total_mb"),
        F.try_element_at(mem, F.lit(2)).try_cast("bigint").alias("mem_used_mb"),
        F.nullif(F.try_element_at(disk, F.lit(1)), F.lit("")).alias("disk_device"),
        F.nullif(F.regexp_extract(F.coalesce(F.try_element_at(disk, F.lit(2)), F.lit("")), r"^([0-9]+)%", 1),
                 F.lit("")).try_cast("int").alias("disk_used_percent"),
    )


def _score_length(score):
    return (F.when(score <= 20, F.lit(80)).when(score <= 40, F.lit(120)).when(score <= 60, F.lit(160))
            .when(score <= 80, F.lit(200)).otherwise(F.lit(240)))


def throughput_graph(spark: SparkSession, root: str) -> DataFrame:
    """Latest measured link per (source, destination) with the edge length of its score."""
    t = hl.kind(_polls(spark, root), "throughput").select(
        F.col("box").alias("source"), F.col("subject").alias("destination"), "poll_ts",
        F.col("reading").alias("value"), F.col("count").alias("score"),
    )
    latest = t.groupBy("source", "destination").agg(
        F.max(F.struct("poll_ts", "value", "score")).alias("_l")
    )
    ids = read_table(spark, root, "boxes").groupBy("boxname").agg(F.min("boxid").alias("_id"))
    s = ids.select(F.col("boxname").alias("_sname"), F.col("_id").alias("source_id"))
    d = ids.select(F.col("boxname").alias("_dname"), F.col("_id").alias("destination_id"))
    out = latest.join(s, latest["source"] == s["_sname"], "left").join(d, F.col("destination") == d["_dname"], "left")
    return out.select(
        "source", "destination", "source_id", "destination_id",
        F.col("_l.poll_ts").alias("poll_ts"), F.col("_l.value").alias("value"),
        F.col("_l.score").cast("int").alias("score"), _score_length(F.col("_l.score")).cast("int").alias("length"),
    )


def throughput_test_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Distinct throughput measurements per source box and UTC day."""
    t = hl.kind(_polls(spark, root), "throughput").distinct().withColumn("day", utc_date(F.col("poll_ts")))
    if start is not None:
        t = t.filter(F.col("day") >= F.lit(str(start)).cast("date"))
    if end is not None:
        t = t.filter(F.col("day") <= F.lit(str(end)).cast("date"))
    return t.groupBy(F.col("box"), "day").agg(F.count(F.lit(1)).alias("tests"))


def instance_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The current VM table: the latest listing, normalised."""
    return inv.current_instances(read_table(spark, root, "instances"))


def instance_state_changes(spark: SparkSession, root: str) -> DataFrame:
    return inv.instance_state_changes(read_table(spark, root, "instances"))


def vm_tag_build(spark: SparkSession, root: str) -> DataFrame:
    return inv.vm_tags(read_table(spark, root, "instances"))


def tenant_vlan_map(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-to-VLAN triples seen in VM listings, checked against the tenant tags."""
    i = read_table(spark, root, "instances").withColumn("_vlan", F.trim("vlanid").try_cast("int")).filter(
        F.col("_vlan").isNotNull()
    )
    triples = i.groupBy(F.col("_vlan").alias("vlanid"), F.col("ostenantid").alias("tenantid"), "tenantname").agg(
        F.count_distinct("uuid").alias("vms")
    )
    tags = cfg.tenant_tags(read_table(spark, root, "config_files")).select(
        F.col("vlanid").alias("_tv"), F.col("tenantname").alias("_tn"), F.lit(True).alias("_in")
    ).distinct()
    out = triples.join(F.broadcast(tags), (F.col("vlanid") == F.col("_tv")) & (F.col("tenantname") == F.col("_tn")),
                       "left")
    return out.select("vlanid", "tenantid", "tenantname", F.coalesce("_in", F.lit(False)).alias("in_tags"), "vms")


def tenant_vm_listing(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """A tenant's current VMs ordered by host descending then uuid, with a rank
    (every tenant's VMs when no tenant is given)."""
    cur = inv.latest_listing(read_table(spark, root, "instances"))
    if tenant is not None:
        cur = cur.filter(F.col("tenantname") == tenant)
    vms = cur.groupBy("uuid").agg(
        F.min(F.trim("name")).alias("name"), F.min("host").alias("host"), F.min("state").alias("state"),
        F.min("data_address").alias("data_address"),
    )
    ranked = global_rank(vms, [F.col("host").desc_nulls_last(), F.col("uuid").asc()])
    return ranked.select("rank", "uuid", "name", "host", "state", "data_address")
