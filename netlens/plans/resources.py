"""Resource-layer jobs, integration and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import classify as cl
from netlens.operators import integrate as ig
from netlens.operators import resources as rs
from netlens.plans import flowcentric as fc
from netlens.sources import config as cfg
from netlens.sources.tables import read_table

HOST_SUMMARY_COLUMNS = ["window_start", "box", *rs.HOST_METRICS, "boxtype", "site", "nic_management",
                        "nic_control", "nic_data", "RENID", "intID"]


def host_resource_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each box's rounded resource averages per five-minute window, with its
    type, site, NIC names and research/international network."""
    config = read_table(spark, root, "config_files")
    summary = rs.summarize_hosts(read_table(spark, root, "host_samples"))
    out = rs.enrich_hosts(summary, read_table(spark, root, "boxes"), cfg.jsonl(config, "sites"),
                          cfg.jsonl(config, "rens"))
    return out.select(*HOST_SUMMARY_COLUMNS)


def vm_resource_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each VM's rounded resource averages per five-minute window."""
    return rs.summarize_vms(read_table(spark, root, "vm_samples"))


def underlay_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean round-trip latency per source and destination box over ten-minute
    windows sliding every five minutes."""
    return rs.summarize_latency(read_table(spark, root, "latency_probes"))


def enrich_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Every box with its type, site, NIC roles and the networks of its site."""
    config = read_table(spark, root, "config_files")
    boxes = read_table(spark, root, "boxes")
    nets = rs.site_networks(cfg.jsonl(config, "sites"), cfg.jsonl(config, "rens"))
    out = boxes.join(F.broadcast(nets), boxes["site"] == nets["_site"], "left")
    return out.select("boxname", "boxtype", "type", "site", "nic_management", "nic_control", "nic_data",
                      "RENID", "intID")


def layer_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The host summary in the integrated layout: ``Box_ID`` and ``p``-prefixed metrics."""
    return ig.host_layer(host_resource_summary(spark, root))


def time_range_filter(spark: SparkSession, root: str, as_of=None, lookback_minutes: int = 6,
                      delay_minutes: int = 1) -> DataFrame:
    """Host samples with ``as_of - lookback <= ts <= as_of - delay``.

    Without ``as_of`` the run time is taken as one delay after the newest
    sample, i.e. the latest run that would see it; the bound is a scalar
    subquery, so nothing is collected to the driver.
    """
    samples = read_table(spark, root, "host_samples")
    if as_of is not None:
        return rs.run_range(samples, "ts", as_of, lookback_minutes, delay_minutes)
    newest = samples.agg(F.max("ts")).scalar()
    lo = newest + F.make_interval(mins=F.lit(delay_minutes)) - F.make_interval(mins=F.lit(lookback_minutes))
    return samples.filter(F.col("ts").between(lo, newest))


def processing_stamp(spark: SparkSession, root: str, as_of="2026-03-03 00:00:00") -> DataFrame:
    """Latency summary rows stamped with the run's processing time (a parameter)."""
    return rs.stamp(underlay_latency_summary(spark, root), as_of)


def integrate_control_flows(spark: SparkSession, root: str) -> DataFrame:
    """Control-plane flows with their capture box's host layer of the same window."""
    return ig.integrate_control_flows(fc.control_plane_flow_summary(spark, root), host_resource_summary(spark, root))


def integrate_data_flows(spark: SparkSession, root: str) -> DataFrame:
    """Data-plane flows with host, VM and underlay latency layers of the same window."""
    return ig.integrate_data_flows(
        fc.data_plane_flow_summary(spark, root),
        host_resource_summary(spark, root),
        vm_resource_summary(spark, root),
        underlay_latency_summary(spark, root),
        read_table(spark, root, "boxes"),
    )


CLASSIFIED_COLUMNS = [*cl.CLASS_KEY, "totaldatabytes", "src_listed", "dest_listed", "class"]


def classify_flows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one class per integrated data-plane flow.

    The class needs flow columns only, and integration keeps one row per flow, so the summary is classified.
    """
    config = read_table(spark, root, "config_files")
    return cl.classify_flows(fc.data_plane_flow_summary(spark, root), cfg.blacklist(config)).select(*CLASSIFIED_COLUMNS)


def classify_flow_sets(spark: SparkSession, root: str) -> DataFrame:
    """The four overlapping sets attack, identified, known and unknown, stacked."""
    config = read_table(spark, root, "config_files")
    return cl.class_sets(fc.data_plane_flow_summary(spark, root), cfg.blacklist(config))
