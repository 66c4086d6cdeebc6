"""Streaming jobs run over the landed tables: each reads its table as a file
stream (every file once, offsets checkpointed), runs until the input is
drained, and returns the result table it wrote.

Run folders are fresh sub-folders of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators import inventory as inv
from netlens.operators import flows as fl
from netlens.plans.messages import metric_point_ingest, sampled_flow_ingest
from netlens.plans.resources import HOST_SUMMARY_COLUMNS
from netlens.sources import config as cfg
from netlens.sources.tables import read_table
from netlens.streaming import jobs as sj
from netlens.streaming.runs import new_run_folder, read_or_empty, table_stream
from netlens.streaming.windows import WindowStream


def run_windows(job: WindowStream, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Run a window stream over all that has come, with its open windows, and return the result table."""
    job.start(rows).awaitTermination()
    job.drain()
    result = job.summarize(job.spark.createDataFrame([], job.schema)).select(*columns)
    return read_or_empty(job.spark, job.out.result, result.schema).select(*columns)


def stream_flow_summary(spark: SparkSession, root: str, delay_minutes: int = 20,
                        folder: str | None = None) -> DataFrame:
    """Data-plane flow statistics, each five-minute window emitted once closed."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_flow_summary"))

    def tag_tables():
        config = read_table(spark, root, "config_files")
        instances = read_table(spark, root, "instances")
        return cfg.tenant_tags(config), inv.vm_tags(instances), cfg.app_rules(config), cfg.app_names(config)

    job = sj.flow_summary_stream(spark, out, tag_tables, delay_minutes)
    return run_windows(job, table_stream(spark, root, "data_packets"),
                       ["window_start", *fl.DATA_SUMMARY_KEYS, *fl.STAT_COLUMNS])


def stream_resource_summary(spark: SparkSession, root: str, delay_minutes: int = 20,
                            folder: str | None = None) -> DataFrame:
    """Five-minute per-box averages, each window emitted once closed."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_resource_summary"))
    config = read_table(spark, root, "config_files")
    job = sj.resource_summary_stream(spark, out, read_table(spark, root, "boxes"), cfg.jsonl(config, "sites"),
                                     cfg.jsonl(config, "rens"), delay_minutes)
    return run_windows(job, table_stream(spark, root, "host_samples"), HOST_SUMMARY_COLUMNS)


def stream_latency(spark: SparkSession, root: str, delay_minutes: int = 20, folder: str | None = None) -> DataFrame:
    """Ten-minute latency windows sliding every five minutes, emitted once closed."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_latency"))
    return run_windows(sj.latency_stream(spark, out, delay_minutes), table_stream(spark, root, "latency_probes"),
                       ["window_start", "window_end", "source", "destination", "latency", "probes"])


def stream_blacklist_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One alert per hour, blacklisted address and address that exchanged packets with it."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_blacklist_alerts"))
    listed = cfg.blacklist(read_table(spark, root, "config_files"))
    sj.blacklist_alert_stream(table_stream(spark, root, "data_packets"), listed, out).awaitTermination()
    return read_or_empty(spark, out.result, "hour timestamp, listed_ip string, peer_ip string, batch_id long").drop("batch_id")


def stream_metric_points(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed metric points from the message stream, each message once."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_metric_points"))
    registry = cfg.metric_registry(read_table(spark, root, "config_files"))
    q = sj.metric_points_stream(table_stream(spark, root, "telemetry_messages"), registry, out)
    q.awaitTermination()
    points = metric_point_ingest(spark, root)
    return read_or_empty(spark, out.result, points.schema).select(*points.columns)


def stream_sampled_flows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sampled flows tagged with the tenant map re-read every micro-batch."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "stream_sampled_flows"))

    def load_tenants():
        return cfg.tenant_tags(read_table(spark, root, "config_files"), keep_line_no=True)

    q = sj.sampled_flows_stream(table_stream(spark, root, "telemetry_messages"), load_tenants, out)
    q.awaitTermination()
    flows = sampled_flow_ingest(spark, root)
    return read_or_empty(spark, out.result, flows.schema).select(*flows.columns)


def raw_message_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every raw message once, archived by topic and arrival date from the message stream."""
    out = sj.StreamOutput(folder or new_run_folder(spark, "raw_message_archive"))
    q = sj.archive_stream(table_stream(spark, root, "telemetry_messages"), out)
    q.awaitTermination()
    return read_or_empty(spark, out.result, sj.ARCHIVE_SCHEMA).drop("batch_id")
