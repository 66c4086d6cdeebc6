"""Publishing jobs write their tables, and a rerun replaces rather than duplicates stage data."""

from __future__ import annotations

import os
import tempfile

from netlens.plans import outputs as po
from netlens.plans import flowcentric as fc
from netlens.sources import sinks

from table_checks import data_dir

AS_OF = "2026-03-03 00:00:00"


def test_publish_jobs_write_and_rerun(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-pub-", dir="/tmp")
    po.publish_flow_summaries(spark, root, out, AS_OF)
    po.publish_flow_summaries(spark, root, out, AS_OF)
    stage = spark.read.parquet(f"{out}/data_plane_flows")
    assert stage.count() == fc.data_plane_flow_summary(spark, root).count()
    po.publish_resource_summaries(spark, root, out, AS_OF)
    po.publish_integrated(spark, root, out, AS_OF)
    po.publish_classified(spark, root, out)
    counts = po.publish_capture_ingest(spark, root, out, "r1")
    assert counts["accepted"] + counts["rejected"] > 0
    po.publish_metric_points(spark, root, out, "r1")
    po.publish_agent_points(spark, root, out, "r1")
    po.publish_packet_points(spark, root, out)
    po.publish_packet_buckets(spark, root, out)
    po.publish_host_health(spark, root, out)
    po.publish_bridge_health(spark, root, out)
    po.publish_controller_health(spark, root, out)
    po.publish_instances(spark, root, out)
    po.publish_latest_polls(spark, root, out)
    po.publish_threshold_events(spark, root, out)
    po.publish_throughput_nodes(spark, root, out)
    po.publish_sampled_flows(spark, root, out)
    po.publish_sampled_envelopes(spark, root, out)
    po.publish_correlation(spark, root, out)
    for name in ("hosts_current", "vm_current", "event_log", "sampled_envelopes", "flow_sets", "points"):
        assert os.path.isdir(os.path.join(out, name)), name
    ids = [r.event_id for r in spark.read.parquet(f"{out}/event_log").orderBy("ts", "metric", "agent").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_reruns_leave_the_same_rows(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-rerun-", dir="/tmp")
    counts = []
    for _ in range(2):
        po.publish_threshold_events(spark, root, out)
        po.publish_sampled_flows(spark, root, out)
        po.publish_instances(spark, root, out)
        po.publish_packet_points(spark, root, out)
        po.publish_packet_buckets(spark, root, out)
        po.publish_decoded_frames(spark, root, out)
        po.publish_wide_samples(spark, root, out, "r1")
        po.publish_resource_summaries(spark, root, out, AS_OF)
        po.publish_classified(spark, root, out)
        po.publish_host_health(spark, root, out)
        po.publish_bridge_health(spark, root, out)
        po.publish_latest_polls(spark, root, out)
        po.publish_sampled_envelopes(spark, root, out, "parquet")
        counts.append([spark.read.parquet(f"{out}/{t}").count() for t in (
            "event_log", "sampled_flows_by_tenant", "vm_history", "packet_points", "packet_buckets", "decoded_frames",
            "host_samples", "vm_samples", "index/host_summary", "index/latency_summary", "index/flow_sets_known", "hosts_history", "bridges_history",
            "controller_rules_history", "sampled_envelopes")])
    assert counts[0] == counts[1] and all(counts[0])
    assert {"vlan", "net_plane", "src_host", "capture_file"} <= set(spark.read.parquet(f"{out}/packet_buckets").columns)


def test_documents_replace_those_with_their_id(spark):
    target = tempfile.mkdtemp(prefix="run-docs-", dir="/tmp") + "/index"
    for rows in ([("a", 1), ("b", 2), ("b", 2)], [("b", 3), ("c", 4)], [("b", 3)]):
        sinks.write_documents(spark.createDataFrame(rows, "name string, n int"), target, ["name"])
    assert sorted((r.name, r.n) for r in spark.read.parquet(target).collect()) == [("a", 1), ("b", 3), ("c", 4)]
