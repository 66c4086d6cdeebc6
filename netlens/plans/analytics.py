"""Correlation and approximate-aggregate jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import hour_of_micros, window_start_of_ts
from netlens.operators import correlate as co
from netlens.operators import inventory as inv
from netlens.operators import resources as rs
from netlens.operators.sampled import top_n_per_group
from netlens.sources.tables import read_table


def _end_boxes(instances: DataFrame) -> DataFrame:
    """Address -> host of the VM with that data address in the latest listing (smallest host)."""
    return inv.latest_listing(instances).filter(F.col("data_address").isNotNull()).groupBy(
        F.col("data_address").alias("_addr")).agg(F.min("host").alias("box"))


def flow_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of each requested flow at the box of each end, per hour range."""
    packets = read_table(spark, root, "data_packets")
    instances = read_table(spark, root, "instances")
    return co.correlate_flow(co.hour_requests(packets), packets, _end_boxes(instances))


def correlate_instances(spark: SparkSession, root: str) -> DataFrame:
    packets = read_table(spark, root, "data_packets")
    return co.correlate_instances(co.hour_requests(packets), read_table(spark, root, "instances"))


def correlate_host_metrics(spark: SparkSession, root: str) -> DataFrame:
    packets = read_table(spark, root, "data_packets")
    return co.correlate_host_metrics(co.hour_requests(packets), read_table(spark, root, "instances"),
                                     read_table(spark, root, "host_samples"))


def approx_distinct_peers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct destination addresses per source VM address and hour
    (HyperLogLog, mergeable partial sketches; relative error ``rsd``).

    A sketch grows with the addresses it has seen, and repeated pairs are dropped first, so many quiet
    sources cost little memory.  Addresses enter as hashes: a sketch ignores empty text.
    """
    pairs = read_table(spark, root, "data_packets").select(
        hour_of_micros("collectiontime").alias("hour"), "src_vm_ip", "dest_vm_ip").distinct()
    peer = F.when(F.col("dest_vm_ip").isNotNull(), F.xxhash64("dest_vm_ip"))
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return pairs.groupBy("hour", "src_vm_ip").agg(F.hll_sketch_estimate(F.hll_sketch_agg(peer, registers)).alias("peers"))


def approx_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile latency per source, destination and hour
    (mergeable quantile summaries; rank error at most n / accuracy)."""
    p = read_table(spark, root, "latency_probes").withColumn("_t", rs.parse_probe_time(F.col("probe_time")))
    p = p.filter(F.col("_t").isNotNull() & F.col("latency").isNotNull())
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    g = p.groupBy(window_start_of_ts("_t", 3600).alias("hour"), "source", "destination").agg(
        F.count("latency").alias("n"), q.alias("_q"))
    return g.select("hour", "source", "destination", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def approx_top_talkers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per hour, the source VM addresses that sent the most bytes.

    Byte sums per (hour, source) are exact (partial aggregation before the
    shuffle); the per-hour ranking runs in salted sub-groups first, so a busy
    hour is spread over many tasks.
    """
    p = read_table(spark, root, "data_packets")
    sums = p.groupBy(hour_of_micros("collectiontime").alias("hour"), "src_vm_ip").agg(
        F.sum("databytes").cast("bigint").alias("bytes"))
    top = top_n_per_group(sums, ["hour"], [F.col("bytes").desc(), F.col("src_vm_ip").asc()], n, ["src_vm_ip"])
    return top.select("hour", F.col("rank").cast("int").alias("rank"), "src_vm_ip", "bytes")
