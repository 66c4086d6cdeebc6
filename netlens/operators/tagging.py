"""Tagging joins: tenant, VM, application and owner tags on packets or flows.

Tag tables parsed from the configuration files are small and of fixed size,
so they are broadcast.  Tables derived from the VM listings grow with the
deployment; they are left to the planner, which broadcasts them when the
adaptive planner measures them small and sort-merge joins them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Whole-row de-duplication of a tag table."""
    return tags.distinct()


def tag_tenant(packets: DataFrame, tenants: DataFrame) -> DataFrame:
    """Left join ``vlan = vlanid``: adds subnet, tenantid, tenantname.  A VLAN
    with two subnets gives two rows; a null VLAN never matches."""
    t = tenants.select(
        F.col("vlanid").alias("_vlanid"), "subnet", "tenantid", "tenantname"
    )
    return packets.join(F.broadcast(t), packets["vlan"] == t["_vlanid"], "left").drop("_vlanid")


def vm_address_tags(vms: DataFrame) -> DataFrame:
    """(dataip, vmid) pairs of a VM tag table."""
    return vms.select("dataip", "vmid").filter(F.col("dataip").isNotNull()).distinct()


def tag_vm(packets: DataFrame, vms: DataFrame) -> DataFrame:
    """Left join ``src_vm_ip = dataip``: adds ``vmid`` (the VM's name)."""
    v = vm_address_tags(vms).select(F.col("dataip").alias("_dataip"), "vmid")
    return packets.join(v, packets["src_vm_ip"] == v["_dataip"], "left").drop("_dataip")


def _rules_of_ports(packets: DataFrame, rules: DataFrame, src_port: str, dest_port: str) -> DataFrame:
    """``packets`` with ``_rules``, the rules of their protocol and either port, each once.

    The rules of a protocol and port lie together, so each port is one lookup in the broadcast
    configuration, however many rules the protocol has.
    """
    together = rules.groupBy("protocolid", "appport").agg(
        F.collect_list(F.struct("tagids", "appport", "tenantids")).alias("_found"))
    for port, name in ((src_port, "_src"), (dest_port, "_dest")):
        side = together.select(F.col("protocolid").alias(f"{name}_p"), F.col("appport").alias(f"{name}_port"),
                               F.col("_found").alias(name))
        same = (packets["protocol"] == side[f"{name}_p"]) & (packets[port] == side[f"{name}_port"])
        packets = packets.join(F.broadcast(side), same, "left").drop(f"{name}_p", f"{name}_port")
    none = F.array().cast("array<struct<tagids: int, appport: int, tenantids: string>>")
    other = F.when(F.col(src_port) != F.col(dest_port), F.col("_src"))
    return packets.withColumn("_rules", F.concat(F.coalesce("_dest", none), F.coalesce(other, none))).drop("_src", "_dest")


def tag_app(packets: DataFrame, rules: DataFrame, match: str = "all", src_port: str = "src_vm_port",
            dest_port: str = "dest_vm_port") -> DataFrame:
    """Application rule on equal protocol and either port; the rule's tenant is ignored.

    ``match='all'``: one row per matching rule (a packet matching rules on both
    ports is repeated).  ``match='first'``: one row per packet, the rule on the
    destination port if any, else on the source port, lowest ``tagids`` among
    equals; built from two broadcast equi-joins, so totals are preserved.
    """
    if match == "all":
        # Every distinct rule line counts, also two lines differing only in tenant.
        rules = rules.select("protocolid", "appport", "tagids", "tenantids")
        found = _rules_of_ports(packets, rules, src_port, dest_port)
        return found.select("*", F.explode_outer("_rules").alias("_rule")).select(
            *packets.columns, F.col("_rule.tagids").alias("tagids"), F.col("_rule.appport").alias("appport"))
    if match != "first":
        raise ValueError("match must be 'all' or 'first'")
    best = rules.groupBy("protocolid", "appport").agg(F.min("tagids").alias("tagids"))
    d = best.select(F.col("protocolid").alias("_dp"), F.col("appport").alias("_dport"), F.col("tagids").alias("_dtag"))
    s = best.select(F.col("protocolid").alias("_sp"), F.col("appport").alias("_sport"), F.col("tagids").alias("_stag"))
    out = packets.join(F.broadcast(d), (packets["protocol"] == d["_dp"]) & (packets[dest_port] == d["_dport"]), "left")
    out = out.join(F.broadcast(s), (out["protocol"] == s["_sp"]) & (out[src_port] == s["_sport"]), "left")
    return (
        out.withColumn("tagids", F.coalesce("_dtag", "_stag"))
        .withColumn("appport", F.when(F.col("_dtag").isNotNull(), F.col("_dport")).otherwise(F.col("_sport")))
        .drop("_dp", "_dport", "_dtag", "_sp", "_sport", "_stag")
    )


def name_apps(tagged: DataFrame, names: DataFrame) -> DataFrame:
    """Left join ``tagids = tagid``: adds appclassname, appname."""
    n = names.select(F.col("tagid").alias("_tagid"), "appclassname", "appname")
    return tagged.join(F.broadcast(n), tagged["tagids"] == n["_tagid"], "left").drop("_tagid")


def tag_control_owner(packets: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join ``src_host = control_address``: adds tenantid, tenantname, vmid."""
    o = owners.select(
        F.col("control_address").alias("_caddr"),
        F.col("ostenantid").alias("tenantid"),
        "tenantname",
        F.col("name").alias("vmid"),
    )
    return packets.join(o, packets["src_host"] == o["_caddr"], "left").drop("_caddr")


def tag_control_app(tagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule on equal protocol, either host port, and the rule's tenant equal to
    the row's tenant or ``all``; rows without a tenant never match."""
    found = _rules_of_ports(tagged, rules.select("protocolid", "appport", "tagids", "tenantids").distinct(),
                            "src_host_port", "dest_host_port")
    own = F.filter("_rules", lambda r: (r["tenantids"] == F.col("tenantname")) | (
        F.col("tenantname").isNotNull() & (r["tenantids"] == "all")))
    return found.select("*", F.explode_outer(own).alias("_rule")).select(
        *tagged.columns, F.col("_rule.tagids").alias("tagids"))
