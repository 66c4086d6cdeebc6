"""Resource and slice hierarchies, their roll-up and nesting, the resource
graph and VLAN traces.

A hierarchy is a flat node table ``(path, parent_path, level, label, state)``
built with one join per level; that is the form that scales.  The nested
drill-down document is folded from it bottom-up, one level per grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_RANK = {"ok": 1, "degraded": 2, "down": 3}


def host_state(data_status: Column) -> Column:
    return F.when(data_status == "GREEN", F.lit("ok")).when(data_status == "ORANGE", F.lit("degraded")) \
        .otherwise(F.lit("down"))


def _level(children: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    """Attach ``children (id, parent_id, label, state)`` under ``parents (path, id)``;
    children whose parent is not listed are left out."""
    p = parents.select(F.col("path").alias("parent_path"), F.col("id").alias("_pid"))
    c = children.join(p, children["parent_id"] == p["_pid"], "inner")
    return c.select(
        F.concat_ws("/", "parent_path", "id").alias("path"), "parent_path", F.lit(level).alias("level"),
        "label", "state", "id",
    )


def network_levels(backbones: DataFrame, nets: DataFrame, rens: DataFrame, sites: DataFrame,
                   hosts: DataFrame) -> list[DataFrame]:
    """Levels 1-5: backbone, international network, REN, site, B** host."""
    none = F.lit(None).cast("string")
    l1 = backbones.select(F.col("mainID").alias("id"), F.col("name").alias("label")).distinct().select(
        F.col("id").alias("path"), none.alias("parent_path"), F.lit(1).alias("level"), "label",
        none.alias("state"), "id")
    l2 = _level(nets.select(F.col("intID").alias("id"), F.col("mainID").alias("parent_id"),
                            F.col("name").alias("label"), none.alias("state")).distinct(), l1, 2)
    l3 = _level(rens.select(F.col("RENID").alias("id"), F.col("intID").alias("parent_id"),
                            F.col("name").alias("label"), none.alias("state")).distinct(), l2, 3)
    l4 = _level(sites.select(F.col("siteID").alias("id"), F.col("RENID").alias("parent_id"),
                             F.col("name").alias("label"), none.alias("state")).distinct(), l3, 4)
    h = hosts.filter(F.col("type") == "B**").select(
        F.col("boxname").alias("id"), F.col("site").alias("parent_id"), F.col("boxname").alias("label"),
        host_state(F.col("data_ip_status")).alias("state"),
    ).distinct()
    l5 = _level(h, l4, 5)
    return [l1, l2, l3, l4, l5]


def resource_hierarchy(levels: list[DataFrame], vms: DataFrame, depth: int | None = None) -> DataFrame:
    """Levels 1-6 (VMs of the latest listing under their host)."""
    v = vms.groupBy(F.trim("name").alias("id"), F.col("host").alias("parent_id")).agg(
        F.max(F.col("state") == "ACTIVE").alias("_active")
    ).select("id", "parent_id", F.col("id").alias("label"),
             F.when(F.col("_active"), F.lit("ok")).otherwise(F.lit("down")).alias("state"))
    all_levels = levels + [_level(v, levels[4], 6)]
    return _stack(all_levels, depth)


def slice_hierarchy(levels: list[DataFrame], vms: DataFrame, tenant: str | None = None,
                    depth: int | None = None) -> DataFrame:
    """Levels 1-7: hosts, then one slice per VLAN of the host's VMs, then the VMs."""
    v = vms.withColumn("_vlan", F.trim("vlanid").try_cast("int")).filter(F.col("_vlan").isNotNull())
    if tenant is not None:
        v = v.filter(F.col("tenantname") == tenant)
    none = F.lit(None).cast("string")
    slices = v.select(
        F.concat(F.lit("vlan-"), F.col("_vlan").cast("string")).alias("id"), F.col("host").alias("parent_id"),
    ).distinct().select("id", "parent_id", F.col("id").alias("label"), none.alias("state"))
    l6 = _level(slices, levels[4], 6).withColumn("_host", F.element_at(F.split("parent_path", "/"), -1))
    vm_rows = v.groupBy(F.trim("name").alias("id"), "host", "_vlan").agg(
        F.max(F.col("state") == "ACTIVE").alias("_active"))
    vm_rows = vm_rows.select(
        "id", F.concat(F.col("host"), F.lit("\u0000"), F.lit("vlan-"), F.col("_vlan").cast("string")).alias("parent_id"),
        F.col("id").alias("label"), F.when(F.col("_active"), F.lit("ok")).otherwise(F.lit("down")).alias("state"),
    )
    parents6 = l6.select("path", F.concat(F.col("_host"), F.lit("\u0000"), F.col("id")).alias("id"))
    l7 = _level(vm_rows, parents6, 7)
    return _stack(levels + [l6.drop("_host"), l7], depth)


def _stack(levels: list[DataFrame], depth: int | None) -> DataFrame:
    keep = levels if depth is None else levels[:depth]
    return reduce(DataFrame.unionByName, [l.select("path", "parent_path", "level", "label", "state") for l in keep])


def rollup_states(nodes: DataFrame) -> DataFrame:
    """Worst state of each node and all its descendants, descendant count and
    down hosts at or below it.  Every node emits one row per ancestor (at most
    the tree depth), so no group ever holds pairs of nodes."""
    parts = F.split("path", "/")
    rank = F.when(F.col("state") == "down", F.lit(3)).when(F.col("state") == "degraded", F.lit(2)) \
        .when(F.col("state") == "ok", F.lit(1))
    n = nodes.select("path", "level", rank.alias("_rank"),
                     ((F.col("level") == 5) & (F.col("state") == "down")).alias("_down_host"),
                     F.sequence(F.lit(1), F.size(parts)).alias("_lens"), parts.alias("_parts"))
    anc = n.select(
        F.explode("_lens").alias("_k"), "_parts", "_rank", "_down_host", "level",
    ).select(
        F.array_join(F.slice("_parts", 1, F.col("_k")), "/").alias("path"),
        (F.col("_k") == F.col("level")).alias("_self"), "_rank", "_down_host", "level",
    )
    agg = anc.groupBy("path").agg(
        F.max(F.when(F.col("_self"), F.col("level"))).alias("level"),
        F.max("_rank").alias("_worst"),
        F.count(F.when(~F.col("_self"), F.lit(1))).alias("descendants"),
        F.count(F.when(F.col("_down_host"), F.lit(1))).alias("down_hosts"),
    )
    worst = F.when(F.col("_worst") == 3, F.lit("down")).when(F.col("_worst") == 2, F.lit("degraded")) \
        .when(F.col("_worst") == 1, F.lit("ok"))
    return agg.filter(F.col("level").isNotNull()).select(
        "path", "level", worst.alias("rollup_state"), "descendants", "down_hosts"
    )


def nest(nodes: DataFrame, max_level: int = 7) -> DataFrame:
    """One nested drill-down JSON document per root, children sorted by label.

    Built bottom-up: each level's documents are grouped by their parent path
    and spliced into the parent's document text.
    """
    docs = None
    for level in range(max_level, 0, -1):
        lvl = nodes.filter(F.col("level") == level)
        head = F.expr("substring(to_json(named_struct('label', label, 'path', path, 'state', state)), 1, "
                      "length(to_json(named_struct('label', label, 'path', path, 'state', state))) - 1)")
        if docs is not None:
            kids = docs.groupBy(F.col("parent_path").alias("_pp")).agg(
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("label", "path", "doc"))),
                                         lambda x: x["doc"]), ",").alias("_kids")
            )
            lvl = lvl.join(kids, lvl["path"] == kids["_pp"], "left")
            body = F.coalesce(F.col("_kids"), F.lit(""))
        else:
            body = F.lit("")
        lvl = lvl.select("path", "parent_path", "label",
                         F.concat(head, F.lit(',"drilldown":['), body, F.lit("]}")).alias("doc"))
        docs = lvl
    return docs.select(F.col("path").alias("root"), "label", F.col("doc").alias("document"))


def bridge_chain_edges(hosts: DataFrame, bridges: DataFrame) -> DataFrame:
    """Bridges of each host chained by topology order (``br-ex`` excluded):
    host -> first bridge -> next bridge ..."""
    from pyspark.sql import Window

    b = bridges.filter(F.col("bridge") != "br-ex")
    w = Window.partitionBy("boxname").orderBy("topologyorder", "bridge")
    b = b.withColumn("_prev", F.lag("bridge").over(w)).withColumn("_last", F.lead("bridge").over(w).isNull())
    src = F.when(F.col("_prev").isNull(), F.col("boxname")).otherwise(F.concat_ws("/", "boxname", "_prev"))
    return b.select(src.alias("src"), F.concat_ws("/", "boxname", "bridge").alias("dst"),
                    F.lit("bridge").alias("edge_type"), F.col("status"), "boxname", "bridge", "_last")
