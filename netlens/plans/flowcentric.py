"""Flow-centric jobs: tagging, flow statistics, blacklist matching and reports
over the captured packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import hour_of_micros
from netlens.operators import flows as fl
from netlens.operators import inventory as inv
from netlens.operators import tagging as tg
from netlens.sources import config as cfg
from netlens.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    config = read_table(spark, root, "config_files")
    instances = read_table(spark, root, "instances")
    return config, instances


def data_plane_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tunnelled tenant packets tagged with tenant, VM and application and
    summarised into per-flow statistics per five-minute window."""
    config, instances = _inputs(spark, root)
    return fl.summarize_data_flows(
        read_table(spark, root, "data_packets"),
        cfg.tenant_tags(config),
        inv.vm_tags(instances),
        cfg.app_rules(config),
        cfg.app_names(config),
    )


def control_plane_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    """Management and control plane packets tagged with the owning tenant, VM
    and application and summarised per flow and five-minute window."""
    config, instances = _inputs(spark, root)
    return fl.summarize_control_flows(
        read_table(spark, root, "control_packets"),
        inv.owner_tags(instances),
        cfg.app_rules(config),
        cfg.app_names(config),
    )


def packet_projection(spark: SparkSession, root: str) -> DataFrame:
    return fl.project_packets(read_table(spark, root, "data_packets"))


def inter_arrival(spark: SparkSession, root: str) -> DataFrame:
    return fl.inter_arrival(read_table(spark, root, "data_packets"))


def tag_tenant(spark: SparkSession, root: str) -> DataFrame:
    config, _ = _inputs(spark, root)
    return tg.tag_tenant(read_table(spark, root, "data_packets"), cfg.tenant_tags(config))


def tag_vm(spark: SparkSession, root: str) -> DataFrame:
    _, instances = _inputs(spark, root)
    return tg.tag_vm(read_table(spark, root, "data_packets"), inv.vm_tags(instances))


def tag_app(spark: SparkSession, root: str, match: str = "all") -> DataFrame:
    config, _ = _inputs(spark, root)
    return tg.tag_app(read_table(spark, root, "data_packets"), cfg.app_rules(config), match=match)


def name_apps(spark: SparkSession, root: str) -> DataFrame:
    config, _ = _inputs(spark, root)
    tagged = tg.tag_app(read_table(spark, root, "data_packets"), cfg.app_rules(config)).drop("appport")
    return tg.name_apps(tagged, cfg.app_names(config))


def tag_control_owner(spark: SparkSession, root: str) -> DataFrame:
    _, instances = _inputs(spark, root)
    return tg.tag_control_owner(read_table(spark, root, "control_packets"), inv.owner_tags(instances))


def tag_control_app(spark: SparkSession, root: str) -> DataFrame:
    config, instances = _inputs(spark, root)
    owned = tg.tag_control_owner(read_table(spark, root, "control_packets"), inv.owner_tags(instances))
    return tg.tag_control_app(owned, cfg.app_rules(config))


def distinct_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tenant, blacklist and owner tag lines, de-duplicated whole-row, with copy counts."""
    config, instances = _inputs(spark, root)
    files = cfg.config_lines(config, "tenant_tags.csv").unionByName(cfg.config_lines(config, "blacklist.csv"))
    lines = files.select(
        F.col("file").alias("source"),
        F.array_join(F.transform(F.split("line", ",", -1), lambda f: F.trim(f)), ",").alias("line"),
    )
    owners = inv.latest_listing(instances).select(
        F.lit("owner").alias("source"),
        F.concat_ws(",", "control_address", "ostenantid", "tenantname", F.trim("name")).alias("line"),
    )
    return lines.unionByName(owners).groupBy("source", "line").agg(F.count(F.lit(1)).alias("copies"))


def blacklist_match(spark: SparkSession, root: str) -> DataFrame:
    """Flows with a listed source or destination VM address, once per flow."""
    from netlens.operators.classify import match_blacklist

    config, _ = _inputs(spark, root)
    flows = data_plane_flow_summary(spark, root)
    m = match_blacklist(flows, cfg.blacklist(config))
    return m.select(
        "window_start", *fl.DATA_SUMMARY_KEYS, "packets", "totaldatabytes", "src_listed", "dest_listed"
    )


def tenant_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, tenant and application: packets, bytes, flows and the bytes
    touching a listed address.

    Packets are first reduced to one row per hour and flow (with bytes split by
    whether an end is listed), tags are joined to those rows, and the report
    groups the tagged rows; distinct flows per group are exact because each
    tagged row is one flow.
    """
    config, instances = _inputs(spark, root)
    packets = read_table(spark, root, "data_packets")
    listed = cfg.blacklist(config)
    flow_cols = ["measurementboxname", "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "protocol"]
    tag_cols = ["vlan"]  # tenant key; VM and app keys are inside flow_cols
    p = packets.select("collectiontime", "databytes", *flow_cols, *tag_cols).withColumn(
        "hour", hour_of_micros("collectiontime")
    )
    src_l = listed.select(F.col("ipaddress").alias("_sl"), F.lit(True).alias("_src_listed"))
    dst_l = listed.select(F.col("ipaddress").alias("_dl"), F.lit(True).alias("_dest_listed"))
    p = p.join(F.broadcast(src_l), p.src_vm_ip == src_l._sl, "left").join(
        F.broadcast(dst_l), p.dest_vm_ip == dst_l._dl, "left"
    )
    is_listed = F.coalesce(F.col("_src_listed"), F.lit(False)) | F.coalesce(F.col("_dest_listed"), F.lit(False))
    per_flow = p.groupBy("hour", *flow_cols, *tag_cols).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("databytes").alias("bytes"),
        F.sum(F.when(is_listed, F.col("databytes")).otherwise(F.lit(0))).alias("listed_bytes"),
    )
    tagged = tg.name_apps(
        tg.tag_app(tg.tag_vm(tg.tag_tenant(per_flow, cfg.tenant_tags(config)), inv.vm_tags(instances)),
                   cfg.app_rules(config)),
        cfg.app_names(config),
    )
    return tagged.groupBy("hour", "tenantname", "appname").agg(
        F.sum("packets").cast("bigint").alias("packets"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct(*[F.col(c) for c in flow_cols]).alias("flows"),
        F.sum("listed_bytes").cast("bigint").alias("listed_bytes"),
    )
