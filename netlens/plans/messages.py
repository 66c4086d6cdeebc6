"""Message-bus jobs: metric points, wide samples, agent points, sampled
flows, flow rates and SDN controller responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.operators.components import connected_components
from netlens.operators import metrics as mt
from netlens.operators import sampled as sp
from netlens.operators import sdn
from netlens.sources import config as cfg
from netlens.sources.messages import flow_rate_records, topic
from netlens.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_messages")


def metric_points(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(typed points, rejects) of the metric message topic."""
    points, rejects = mt.explode_points(topic(_messages(spark, root), "snap"))
    registry = cfg.metric_registry(read_table(spark, root, "config_files"))
    typed, type_rejects = mt.type_points(points, registry)
    return typed, rejects.unionByName(type_rejects)


def metric_point_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Metric messages exploded into typed time-series points."""
    return metric_points(spark, root)[0]


def metric_point_rejects(spark: SparkSession, root: str) -> DataFrame:
    return metric_points(spark, root)[1]


def type_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each metric name seen with its registry type, the rule that gave it and its point count."""
    arr = topic(_messages(spark, root), "snap").select(F.from_json("value", "array<string>").alias("_e"))
    names = arr.filter(F.col("_e").isNotNull()).select(F.explode("_e").alias("_raw")).select(
        F.get_json_object("_raw", "$.namespace").alias("namespace")
    ).filter(F.col("namespace").isNotNull())
    counts = names.groupBy("namespace").agg(F.count(F.lit(1)).alias("points"))
    registry = cfg.metric_registry(read_table(spark, root, "config_files"))
    types = mt.with_types(counts.select("namespace"), registry)
    return counts.join(types, "namespace").select("namespace", "value_type", "rule", "points")


def host_metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide host sample per box metric message."""
    parsed, _ = mt.parse_metric_messages(topic(_messages(spark, root), "box-metrics"))
    return mt.pivot_host_metrics(parsed, read_table(spark, root, "boxes"))


def vm_metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide VM sample per VM metric message."""
    parsed, _ = mt.parse_metric_messages(topic(_messages(spark, root), "vm-metrics"))
    return mt.pivot_vm_metrics(parsed)


def agent_point_routing(spark: SparkSession, root: str) -> DataFrame:
    """Agent messages split into database and one row per point."""
    return mt.route_agent_points(topic(_messages(spark, root), "agent"))[0]


def _tenants_with_line(spark: SparkSession, root: str) -> DataFrame:
    t = cfg.tenant_tags(read_table(spark, root, "config_files"), keep_line_no=True)
    return t.select("line_no", "vlanid", "tenantid", "tenantname", "subnet")


def sampled_flow_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Sampled flows with protocol, VLAN, endpoints, bytes, frame size and tenant."""
    flows = sp.explode_sampled_flows(topic(_messages(spark, root), "sflow"))
    return sp.tag_sampled_tenant(flows, _tenants_with_line(spark, root))


def tag_sampled_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Each sampled-flow VLAN with its tenant (last tag line wins, OpenFlow by default)."""
    flows = sp.explode_sampled_flows(topic(_messages(spark, root), "sflow")).filter(F.col("vlan").isNotNull())
    per_vlan = flows.groupBy("vlan").agg(F.count(F.lit(1)).alias("flows"))
    return sp.tag_sampled_tenant(per_vlan, _tenants_with_line(spark, root)).select("vlan", "tenantname", "flows")


RATE_KEYS = ["vlan", "ipdestination", "ipsource", "ipprotocol", "dport"]
PAIR_KEYS = ["vlan", "ipsource", "ipdestination", "ipprotocol", "dport"]


def flow_rates(spark: SparkSession, root: str, keys: list[str] | None = None, value: str = "bytes",
               where=None, window_seconds: int = 60) -> DataFrame:
    """Per-agent byte (or frame) rates per minute for the chosen flow keys."""
    keys = keys or RATE_KEYS
    out = sp.flow_rates(flow_rate_records(_messages(spark, root)), keys, value, where, window_seconds)
    return out.select("window_start", "agent", *keys, "rate")


def sampled_frame_size(spark: SparkSession, root: str) -> DataFrame:
    """Byte and frame rates paired by agent and flow key per ten-second tick."""
    out = sp.paired_frame_size(flow_rate_records(_messages(spark, root)), PAIR_KEYS)
    return out.select("tick_start", "agent", *PAIR_KEYS, "bytes", "frames", "frame_size")


def sampled_flow_publish(spark: SparkSession, root: str) -> DataFrame:
    """Paired rates per tick, agent and flow key, named agent and envelope per protocol."""
    paired = sp.paired_frame_size(flow_rate_records(_messages(spark, root)), PAIR_KEYS)
    paired = sp.resolve_agents(paired, read_table(spark, root, "boxes"))
    key = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in PAIR_KEYS])
    env = (F.when(F.col("ipprotocol") == 6, F.lit("TCPFlowDetail"))
           .when(F.col("ipprotocol") == 17, F.lit("UDPFlowDetail"))
           .when(F.col("ipprotocol") == 1, F.lit("ICMPFlowDetail")))
    return paired.select("tick_start", env.alias("envelope"), "agent", "agent_name", key.alias("flow_key"),
                         "bytes", "frames", "frame_size")


def resolve_agents(spark: SparkSession, root: str) -> DataFrame:
    """Every sampling agent address with the name of its box, or the address itself."""
    m = _messages(spark, root)
    a1 = flow_rate_records(m).select("agent")
    a2 = sp.explode_sampled_flows(topic(m, "sflow")).select("agent")
    agents = a1.unionByName(a2).filter(F.col("agent").isNotNull()).distinct()
    return sp.resolve_agents(agents, read_table(spark, root, "boxes")).select("agent", "agent_name", "known")


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    return sp.traffic_totals(flow_rate_records(_messages(spark, root)))


def top_flows(spark: SparkSession, root: str, n: int = 20, min_value: float = 0.01, window_seconds: int = 60,
              keys: list[str] | None = None, value: str = "bytes", where: Column | None = None) -> DataFrame:
    """Per minute, the largest flows by bits (or, for ``value`` "frames", frames) per second."""
    keys = keys or ["ipsource", "ipdestination", "stack"]
    return sp.top_flows(flow_rate_records(_messages(spark, root)), keys, n, min_value, window_seconds, value, where)


def top_protocols_with_other(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return sp.top_with_other(flow_rate_records(_messages(spark, root)), n)


def traffic_trend(spark: SparkSession, root: str, points: int = 300, after=None) -> DataFrame:
    return sp.trend(traffic_totals(spark, root), points, 1, after)


def _exceeded(values: DataFrame, limits: DataFrame) -> DataFrame:
    """Values (ts, metric, value, agent, datasource) strictly above the limit of their metric."""
    limits = limits.select(F.col("metric").alias("_metric"), F.col("limit").alias("threshold"))
    found = values.join(F.broadcast(limits), values["metric"] == limits["_metric"]).filter(F.col("value") > F.col("threshold"))
    return found.select("ts", "metric", "threshold", "value", "agent", "datasource")


def host_threshold_events(spark: SparkSession, root: str) -> DataFrame:
    """Host samples with a metric above its threshold, one row per metric."""
    samples = read_table(spark, root, "host_samples")
    numeric = [f.name for f in samples.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer")]
    host = samples.select(
        "ts", F.col("box").alias("agent"), F.lit("host").alias("datasource"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                            for c in numeric])).alias("_m"),
    ).select("ts", "agent", "datasource", "_m.metric", "_m.value")
    return _exceeded(host, cfg.thresholds(read_table(spark, root, "config_files")))


def threshold_events(spark: SparkSession, root: str) -> DataFrame:
    """Samples and flow-rate records whose metric exceeds its threshold (strictly)."""
    recs = flow_rate_records(_messages(spark, root))
    rates = recs.select(
        "ts", "agent", "datasource",
        F.explode(F.array(
            F.struct(F.lit("bps").alias("metric"), (F.col("bytes") * 8).alias("value")),
            F.struct(F.lit("frames").alias("metric"), F.col("frames").alias("value")),
        )).alias("_m"),
    ).select("ts", "agent", "datasource", "_m.metric", "_m.value")
    limits = cfg.thresholds(read_table(spark, root, "config_files"))
    return host_threshold_events(spark, root).unionByName(_exceeded(rates, limits))


def controller_rule_flatten(spark: SparkSession, root: str) -> DataFrame:
    rules = sdn.flatten_flow_rules(topic(_messages(spark, root), "sdn-flows"))
    out = sdn.resolve_switch(rules, "node", "box", read_table(spark, root, "boxes"))
    return out.select("msg_id", "position", "poll_ts", "controller", "node", "box", "name", "install_in_hw",
                      "ingress_port", "actions")


def controller_stats_flatten(spark: SparkSession, root: str) -> DataFrame:
    stats = sdn.flatten_flow_stats(topic(_messages(spark, root), "sdn-stats"))
    out = sdn.resolve_switch(stats, "node", "box", read_table(spark, root, "boxes"))
    return out.select("msg_id", "node_pos", "stat_pos", "poll_ts", "controller", "node", "box", "in_port",
                      "action_types", "packet_count", "byte_count", "duration_seconds")


def switch_link_flatten(spark: SparkSession, root: str) -> DataFrame:
    links = sdn.flatten_switch_links(topic(_messages(spark, root), "sdn-links"))
    boxes = read_table(spark, root, "boxes")
    out = sdn.resolve_switch(sdn.resolve_switch(links, "head_node", "head_box", boxes), "tail_node", "tail_box", boxes)
    return out.select("msg_id", "position", "poll_ts", "controller", "port_name", "head_node", "tail_node",
                      "head_box", "tail_box")


def resolve_switches(spark: SparkSession, root: str) -> DataFrame:
    """Every switch datapath id seen in controller responses, with its box."""
    m = _messages(spark, root)
    r = sdn.flatten_flow_rules(topic(m, "sdn-flows")).select("msg_id", "node")
    s = sdn.stats_nodes(topic(m, "sdn-stats"))
    links = sdn.flatten_switch_links(topic(m, "sdn-links"))
    h = links.select("msg_id", F.col("head_node").alias("node"))
    t = links.select("msg_id", F.col("tail_node").alias("node"))
    nodes = r.unionByName(s).unionByName(h).unionByName(t).filter(F.col("node").isNotNull())
    per_node = nodes.groupBy("node").agg(F.count_distinct("msg_id").alias("responses"))
    return sdn.resolve_switch(per_node, "node", "box", read_table(spark, root, "boxes")).select(
        "node", "box", "responses"
    )


def switch_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the controller-reported switch link graph."""
    links = sdn.flatten_switch_links(topic(_messages(spark, root), "sdn-links"))
    comp = connected_components(links, "head_node", "tail_node")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")


def tail_flow_log(spark: SparkSession, root: str, topic_name: str = "flow-rates", after: int | None = None,
                  limit: int = 10) -> DataFrame:
    """The newest ``limit`` messages of a topic after an id cursor, oldest first."""
    m = topic(_messages(spark, root), topic_name)
    if after is not None:
        m = m.filter(F.col("msg_id") > F.lit(after))
    newest = m.orderBy(F.col("msg_id").desc()).limit(limit)
    return newest.select(
        F.row_number().over(Window.orderBy("msg_id")).cast("int").alias("seq"), "msg_id", "arrival_ts", "value"
    )
