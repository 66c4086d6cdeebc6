"""Operations reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import reports as rp
from netlens.operators import sessions, spread
from netlens.operators.metrics import parse_metric_messages
from netlens.operators.ownership import account_traffic
from netlens.operators.resources import parse_probe_time
from netlens.plans.inventory import host_health_update
from netlens.plans.messages import host_threshold_events, resolve_switches
from netlens.plans.resources import underlay_latency_summary
from netlens.sources import config as cfg
from netlens.sources.messages import topic
from netlens.sources.tables import read_table


def tenant_traffic_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Packets and bytes between each pair of VM addresses per hour and tenant."""
    return rp.tenant_traffic_matrix(read_table(spark, root, "data_packets"),
                                    cfg.tenant_tags(read_table(spark, root, "config_files")))


def latency_degradation(spark: SparkSession, root: str, multiple: float = 2) -> DataFrame:
    """Periods in which the latency between two boxes exceeded a multiple of the day's median."""
    return rp.latency_degradation(underlay_latency_summary(spark, root), multiple)


def capture_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each box's data-plane traffic was captured, per five-minute window."""
    return rp.capture_loss(read_table(spark, root, "data_packets"), read_table(spark, root, "host_samples"))


def collector_silence_report(spark: SparkSession, root: str, limit_seconds: int = 3600) -> DataFrame:
    """Boxes whose collectors sent nothing for longer than the limit, per telemetry layer."""

    def seen(table, box, ts):
        return read_table(spark, root, table).select(F.col(box).alias("box"), ts.alias("ts"))

    captured = F.timestamp_micros("collectiontime")
    layers = {
        "data": seen("data_packets", "measurementboxname", captured),
        "control": seen("control_packets", "measurementboxname", captured),
        "resource": seen("host_samples", "box", F.col("ts")),
        "latency": seen("latency_probes", "source", parse_probe_time(F.col("probe_time"))),
        "health": seen("device_polls", "box", F.col("poll_ts")),
    }
    return rp.collector_silence(read_table(spark, root, "boxes"), layers, limit_seconds)


def host_outage_impact(spark: SparkSession, root: str, lookback_seconds: int = 3600) -> DataFrame:
    """Data-plane outages of each box, with the VMs and tenants they hit."""
    return rp.host_outages(host_health_update(spark, root), read_table(spark, root, "instances"), lookback_seconds)


def vm_traffic_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Traffic of each VM per hour, by who owned an address when the packet passed."""
    return account_traffic(read_table(spark, root, "data_packets"), read_table(spark, root, "instances"))


def flow_sessions(spark: SparkSession, root: str, idle_seconds: int = 300) -> DataFrame:
    """Whole conversations between VM endpoints: who began them, and what each side sent."""
    return sessions.flow_sessions(read_table(spark, root, "data_packets"), idle_seconds)


def blacklist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that an attack from a blacklisted address could have reached, when and through whom."""
    return spread.blacklist_reach(read_table(spark, root, "data_packets"), cfg.blacklist(read_table(spark, root, "config_files")))


def incident_timeline(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    """Outages, slow paths, silent collectors and exceeded thresholds of each box, merged into incidents."""
    silences = collector_silence_report(spark, root).filter("silent_from is not null")
    overloads = host_threshold_events(spark, root).select(F.col("agent").alias("box"), "ts", "metric").distinct()
    return sessions.incidents({
        "outages": host_outage_impact(spark, root).withColumnRenamed("boxname", "box"),
        "degradations": latency_degradation(spark, root).withColumnRenamed("source", "box"),
        "silences": silences.select(F.col("boxname").alias("box"), F.col("silent_from").alias("start_ts"),
                                    F.col("silent_to").alias("end_ts")),
        "overloads": overloads.select("box", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts")),
    }, gap_seconds)


def inventory_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Boxes, VMs, addresses, VLANs and switches that are seen but not registered, or registered but never seen."""

    def column(table, name):
        return read_table(spark, root, table).select(name)

    metrics, _ = parse_metric_messages(topic(read_table(spark, root, "telemetry_messages"), "box-metrics"))
    seen = {
        "box": [column("data_packets", "measurementboxname"), column("control_packets", "measurementboxname"),
                column("host_samples", "box"), column("latency_probes", "source"), column("latency_probes", "destination"),
                metrics.select("entity")],
        "vm": [column("vm_samples", "vmid")],
        "address": [column("data_packets", "src_vm_ip"), column("data_packets", "dest_vm_ip")],
        "vlan": [column("data_packets", "vlan")],
        "switch": [resolve_switches(spark, root).select("node")],
    }
    return rp.inventory_drift(seen, {
        "box": column("boxes", "boxname"), "vm": column("instances", "name"), "address": column("instances", "data_address"),
        "vlan": cfg.tenant_tags(read_table(spark, root, "config_files")).select("vlanid"), "switch": column("boxes", "datapath_id")})
