"""Publishing jobs: run a query and store its result the way the periodic
pipeline does (stage tables by window, document indexes, current tables with
history, time-series points, rejects).

Each function takes the landed-table folder ``root`` and an output folder
``out``; document targets default to Parquet folders under ``out`` and take a
Spark data-source format and options for a live store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.functions.columns import bucket_start_us
from netlens.functions.timefn import utc_date
from netlens.operators import captures as cp
from netlens.operators import health as hl
from netlens.operators import inventory as inv
from netlens.operators import metrics as mt
from netlens.operators.flows import CONTROL_SUMMARY_KEYS, DATA_SUMMARY_KEYS
from netlens.plans import captures as pcap
from netlens.plans import flowcentric as fc
from netlens.plans import inventory as pinv
from netlens.plans import messages as pmsg
from netlens.plans import resources as prs
from netlens.sources import sinks
from netlens.sources.messages import topic
from netlens.sources.tables import read_table
from netlens.streaming.runs import replace_partitions


def publish_flow_summaries(spark: SparkSession, root: str, out: str, as_of, index_format: str = "parquet",
                           index_options: dict | None = None) -> None:
    """Data- and control-plane flows: stage tables by window (only recomputed
    windows replaced), stamped with the run's processing time, and appended to
    the flow document index."""
    for name, job, key in (("data_plane_flows", fc.data_plane_flow_summary, DATA_SUMMARY_KEYS),
                           ("control_plane_flows", fc.control_plane_flow_summary, CONTROL_SUMMARY_KEYS)):
        flows = job(spark, root)
        sinks.write_stage(flows, f"{out}/{name}", "window_start", as_of)
        stamped = flows.withColumn("processing_time", F.lit(as_of).cast("timestamp"))
        sinks.write_documents(stamped, f"{out}/index/{name}", ["window_start", *key], "window_start", index_format,
                              index_options)


def publish_resource_summaries(spark: SparkSession, root: str, out: str, as_of) -> None:
    """Host, VM and latency summaries by window, stamped, and appended to their indexes."""
    for name, job, key in (("host_summary", prs.host_resource_summary, ["window_start", "box"]),
                           ("vm_summary", prs.vm_resource_summary, ["window_start", "vmid"]),
                           ("latency_summary", prs.underlay_latency_summary,
                            ["window_start", "source", "destination"])):
        df = job(spark, root)
        sinks.write_stage(df, f"{out}/{name}", "window_start", as_of)
        sinks.write_documents(df.withColumn("processing_time", F.lit(as_of).cast("timestamp")),
                              f"{out}/index/{name}", key, "window_start")


def publish_integrated(spark: SparkSession, root: str, out: str, as_of) -> None:
    """Integrated flows by window, stamped ``processingTime``."""
    sinks.write_stage(prs.integrate_data_flows(spark, root), f"{out}/integrated_data_flows", "window_start", as_of,
                      "processingTime")
    sinks.write_stage(prs.integrate_control_flows(spark, root), f"{out}/integrated_control_flows", "window_start",
                      as_of, "processingTime")


def publish_classified(spark: SparkSession, root: str, out: str) -> None:
    """Classified flows by window and class; each overlapping set as its own
    table and appended to its own index."""
    prs.classify_flows(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("window_start", "class").parquet(f"{out}/classified_flows")
    sets = prs.classify_flow_sets(spark, root)
    for c in ("attack", "identified", "known", "unknown"):
        s = sets.filter(F.col("class") == c)
        sinks.write_stage(s, f"{out}/flow_sets/{c}", "window_start")
        sinks.append_history(s, f"{out}/index/flow_sets_{c}", ["window_start"])


def publish_capture_ingest(spark: SparkSession, root: str, out: str, run_id: str) -> dict:
    """Typed packets and rejects of the capture files, with line counts
    gathered while writing (``observe``, no extra pass)."""
    from pyspark.sql import Observation

    accepted, rejects = cp.parse_capture_lines(read_table(spark, root, "capture_lines"), repeated=False)
    ok_obs, bad_obs = Observation("accepted"), Observation("rejected")
    accepted = accepted.observe(ok_obs, F.count(F.lit(1)).alias("lines"))
    rejects = rejects.observe(bad_obs, F.count(F.lit(1)).alias("lines"))
    sinks.write_stage(accepted.withColumn("run_id", F.lit(run_id)), f"{out}/capture_packets", ["run_id", "plane"])
    sinks.write_rejects(rejects, f"{out}/capture_rejects", run_id)
    return {"accepted": ok_obs.get.get("lines", 0), "rejected": bad_obs.get.get("lines", 0)}


def publish_metric_points(spark: SparkSession, root: str, out: str, run_id: str) -> None:
    """Typed points by measurement family and date, and rejects."""
    points, rejects = pmsg.metric_points(spark, root)
    sinks.write_points(mt.with_family_and_date(points), f"{out}/points", ["family", "date"], run_id)
    sinks.write_rejects(rejects, f"{out}/point_rejects", run_id)


def publish_wide_samples(spark: SparkSession, root: str, out: str, run_id: str) -> None:
    """Wide host and VM samples of the metric messages, added run by run, and the messages that do not parse."""
    messages = read_table(spark, root, "telemetry_messages")
    hosts, host_rejects = mt.parse_metric_messages(topic(messages, "box-metrics"))
    vms, vm_rejects = mt.parse_metric_messages(topic(messages, "vm-metrics"))
    for name, samples, rejects in (("host", mt.pivot_host_metrics(hosts, read_table(spark, root, "boxes")), host_rejects),
                                   ("vm", mt.pivot_vm_metrics(vms), vm_rejects)):
        sinks.write_stage(samples.withColumn("run_id", F.lit(run_id)), f"{out}/{name}_samples", "run_id")
        sinks.write_rejects(rejects, f"{out}/{name}_sample_rejects", run_id)


def publish_agent_points(spark: SparkSession, root: str, out: str, run_id: str) -> None:
    points, rejects = mt.route_agent_points(topic(read_table(spark, root, "telemetry_messages"), "agent"))
    sinks.write_points(points, f"{out}/agent_points", ["database", "measurement"], run_id)
    sinks.write_rejects(rejects, f"{out}/agent_rejects", run_id)


def publish_packet_points(spark: SparkSession, root: str, out: str, run_id: str = "all") -> None:
    pts = pcap.packets_to_points(spark, root)
    sinks.write_points(pts.withColumn("date", utc_date(F.col("time"))), f"{out}/packet_points", ["date"],
                       run_id)


def publish_packet_buckets(spark: SparkSession, root: str, out: str) -> None:
    """Packets of both planes filed by plane, capture box and five-minute bucket."""
    filed = cp.file_by_plane(read_table(spark, root, "data_packets"), read_table(spark, root, "control_packets"))
    sinks.write_stage(filed, f"{out}/packet_buckets", ["plane", "measurementboxname", "bucket_start"])


def publish_decoded_frames(spark: SparkSession, root: str, out: str) -> None:
    """Packets decoded from captured frames, filed by plane, capture box and five-minute bucket."""
    plane = F.when(F.col("kind") == "vxlan", F.lit("data")).otherwise(F.lit("control"))
    filed = pcap.frames_to_packets(spark, root).withColumns({
        "plane": plane, "bucket_start": F.timestamp_micros(bucket_start_us("collectiontime"))})
    sinks.write_stage(filed, f"{out}/decoded_frames", ["plane", "measurementboxname", "bucket_start"])


def publish_host_health(spark: SparkSession, root: str, out: str) -> None:
    """Apply host health to the host table in poll order; replaced rows go to history."""
    boxes = read_table(spark, root, "boxes")
    updates = pinv.host_health_update(spark, root).withColumnRenamed("boxname", "boxname")
    current, history = hl.apply_status(boxes.select("boxname", "management_ip_status", "data_ip_status"), updates,
                                       ["boxname"], "poll_ts", ["management_ip_status", "data_ip_status"])
    sinks.replace_current(current, f"{out}/hosts_current")
    sinks.append_history(history, f"{out}/hosts_history", ["replaced_at"])


def publish_bridge_health(spark: SparkSession, root: str, out: str) -> None:
    """Latest bridge status per (box, bridge) as the current table; earlier
    statuses to history."""
    h = pinv.bridge_health_update(spark, root)
    w = Window.partitionBy("boxname", "bridge").orderBy(F.col("poll_ts").desc())
    ranked = h.withColumn("_rn", F.row_number().over(w))
    sinks.replace_current(ranked.filter("_rn = 1").drop("_rn"), f"{out}/bridges_current")
    sinks.append_history(ranked.filter("_rn > 1").drop("_rn"), f"{out}/bridges_history", ["poll_ts"])


def publish_controller_health(spark: SparkSession, root: str, out: str) -> None:
    h = pinv.controller_health(spark, root)
    sinks.replace_current(inv.latest_by(h, "poll_ts", ["controllerIP"]), f"{out}/controllers_current")


def publish_instances(spark: SparkSession, root: str, out: str) -> None:
    """Every listing to the VM history; the current VM table replaced whole;
    the VM tag file written as CSV."""
    inst = read_table(spark, root, "instances")
    sinks.append_history(inst, f"{out}/vm_history", ["poll_ts"])
    sinks.replace_current(inv.current_instances(inst), f"{out}/vm_current")
    inv.vm_tags(inst).write.mode("overwrite").option("header", False).csv(f"{out}/vm_tags")


def publish_latest_polls(spark: SparkSession, root: str, out: str) -> None:
    """Current path status, bridge VLANs and controller rules and statistics
    as of their latest poll (per box or controller); all rows to history."""
    paths = pinv.path_status(spark, root)
    sinks.replace_current(inv.latest_by(paths, "poll_ts", ["source"]), f"{out}/path_status_current")
    vlans = pinv.bridge_vlan_map(spark, root)
    sinks.replace_current(inv.latest_by(vlans, "poll_ts", ["box"]), f"{out}/bridge_vlans_current")
    for name, job in (("controller_rules", pmsg.controller_rule_flatten),
                      ("controller_stats", pmsg.controller_stats_flatten)):
        rows = job(spark, root)
        sinks.replace_current(inv.latest_by(rows, "poll_ts", ["controller"]), f"{out}/{name}_current")
        sinks.append_history(rows, f"{out}/{name}_history", ["poll_ts"])


def publish_threshold_events(spark: SparkSession, root: str, out: str) -> None:
    """New threshold events to the event log, with increasing ids."""
    sinks.append_events(pmsg.threshold_events(spark, root), f"{out}/event_log", ["ts", "metric", "agent"])


def publish_throughput_nodes(spark: SparkSession, root: str, out: str) -> None:
    g = pinv.throughput_graph(spark, root)
    nodes = g.select(F.col("source").alias("box"), F.col("source_id").alias("boxid")).unionByName(
        g.select(F.col("destination").alias("box"), F.col("destination_id").alias("boxid"))).distinct()
    sinks.replace_current(g, f"{out}/throughput_edges")
    sinks.replace_current(nodes, f"{out}/throughput_nodes")


def publish_sampled_flows(spark: SparkSession, root: str, out: str) -> None:
    """Sampled flows indexed by tenant."""
    sinks.write_stage(pmsg.sampled_flow_ingest(spark, root), f"{out}/sampled_flows_by_tenant", "tenantname")


def sampled_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One JSON envelope per ten-second tick and protocol holding its flows
    (agent name, flow key, bytes, frame size), ready for a topic or folder."""
    p = pmsg.sampled_flow_publish(spark, root).filter(F.col("envelope").isNotNull())
    item = F.struct(F.col("agent_name").alias("AgentID"), F.col("flow_key").alias("FlowKey"),
                    F.col("bytes").cast("string").alias("Bytes"), F.col("frame_size").cast("string").alias("FrameSize"))
    g = p.groupBy("tick_start", "envelope").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return g.select("tick_start", "envelope",
                    F.to_json(F.map_from_arrays(F.array("envelope"), F.array("_items"))).alias("value"))


def publish_sampled_envelopes(spark: SparkSession, root: str, out: str, fmt: str = "json",
                              options: dict | None = None) -> None:
    """Envelopes to a folder, where a tick's envelopes are replaced as one, or to a topic or store."""
    envelopes = sampled_envelopes(spark, root)
    if fmt in ("json", "parquet"):
        replace_partitions(envelopes, f"{out}/sampled_envelopes", "tick_start", format=fmt)
    else:
        envelopes.write.mode("append").format(fmt).options(**(options or {})).save(out)


def publish_correlation(spark: SparkSession, root: str, out: str) -> None:
    """Replace the correlation result tables of the run."""
    from netlens.plans import analytics as an

    for name, job in (("flow_correlation", an.flow_correlation), ("correlate_instances", an.correlate_instances),
                      ("correlate_host_metrics", an.correlate_host_metrics)):
        sinks.replace_current(job(spark, root), f"{out}/{name}")
