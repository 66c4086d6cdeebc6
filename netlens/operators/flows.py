"""Per-flow statistics of packets per five-minute window.

Design.  All tag join keys (VLAN, source address, protocol and ports, source
host) are themselves flow-key columns, so every packet of a flow receives the
same tags.  The statistics are therefore computed once per *untagged* flow and
window, and the tags are joined to the (much smaller) flow table afterwards.
A tag that matches several times yields several copies of the flow; copies
that end in the same output key are merged exactly from their moments
(count, sum, sum of squares, min, max).

Inter-arrival gaps need the previous packet of the flow, so packets are shuffled once, by flow and window, and
sorted there; statistics, tags and merging use the same partitioning.  A busy flow fills one group per five
minutes, which Spark sorts on disk where memory ends.  Sums and sums of squares are exact integers; only the final
variance numerator is evaluated in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import FIVE_MINUTES_US, half_up, mean_sd_from_moments, window_start_of_micros

DATA_FLOW_KEYS = [
    "measurementboxname", "src_host", "dest_host", "src_host_port", "dest_host_port",
    "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "vlan", "protocol",
]
DATA_SUMMARY_KEYS = [
    "measurementboxname", "src_host", "dest_host", "src_host_port", "dest_host_port",
    "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "vlan", "subnet", "protocol",
    "tenantname", "vmid", "appclassname", "appname",
]
CONTROL_FLOW_KEYS = [
    "measurementboxname", "src_host", "dest_host", "src_host_port", "dest_host_port", "protocol", "net_plane",
]
CONTROL_SUMMARY_KEYS = [
    "measurementboxname", "src_host", "dest_host", "src_host_port", "dest_host_port", "protocol", "net_plane",
    "tenantid", "tenantname", "vmid", "appclassname", "appname",
]
STAT_COLUMNS = [
    "packets", "mintcpwindowsize", "maxtcpwindowsize", "avgtcpwindowsize", "stddevtcpwindowsize",
    "mindatabytes", "maxdatabytes", "avgdatabytes", "stddevdatabytes", "totaldatabytes",
    "minipat", "maxipat", "avgipat", "stddevipat", "flowduration",
]
MOMENTS = [
    "n", "s_tw", "q_tw", "min_tw", "max_tw", "s_db", "q_db", "min_db", "max_db",
    "s_gap", "q_gap", "min_gap", "max_gap", "first_t", "last_t",
]


def project_packets(packets: DataFrame) -> DataFrame:
    """Drop capture-box IP, IP version and VNI, so they are not part of a flow key."""
    return packets.drop("measurementboxip", "ipversion", "vni")


def _sq(c: str) -> Column:
    """Square as a 64-bit integer: window sizes and byte counts are below 2^16
    and gaps below five minutes in microseconds, so per-flow sums of squares
    stay far inside the long range (ANSI arithmetic raises rather than wraps)."""
    x = F.col(c).cast("bigint")
    return x * x


def inter_arrival(packets: DataFrame, keys: list[str] = DATA_FLOW_KEYS, window_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Each packet with ``window_start`` and ``ipat``: microseconds since the
    previous packet of its flow in the same window, 0 for the first."""
    p = packets.withColumn("window_start", window_start_of_micros("collectiontime", window_us))
    before = F.lag("collectiontime").over(Window.partitionBy("window_start", *keys).orderBy("collectiontime"))
    return p.withColumn("ipat", F.coalesce(F.col("collectiontime") - before, F.lit(0)).cast("bigint"))


def flow_moments(packets: DataFrame, keys: list[str], window_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Moments of one untagged flow per window: count, sums, sums of squares,
    minima and maxima of window size, bytes and inter-arrival gap; first and
    last capture time.  Sums are exact 64-bit integers."""
    p = inter_arrival(packets.select(*keys, "collectiontime", "tcp_window_size", "databytes"), keys, window_us)
    return p.groupBy("window_start", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tcp_window_size").alias("s_tw"),
        F.sum(_sq("tcp_window_size")).alias("q_tw"),
        F.min("tcp_window_size").alias("min_tw"),
        F.max("tcp_window_size").alias("max_tw"),
        F.sum("databytes").alias("s_db"),
        F.sum(_sq("databytes")).alias("q_db"),
        F.min("databytes").alias("min_db"),
        F.max("databytes").alias("max_db"),
        F.sum("ipat").alias("s_gap"),
        F.sum(_sq("ipat")).alias("q_gap"),
        F.min("ipat").alias("min_gap"),
        F.max("ipat").alias("max_gap"),
        F.min("collectiontime").alias("first_t"),
        F.max("collectiontime").alias("last_t"),
    )


def merge_tagged_copies(tagged: DataFrame, out_keys: list[str]) -> DataFrame:
    """Group tagged flow rows by the output key and finish the statistics.

    Rows of one group are ``k`` identical copies of one untagged flow.  Window
    size and byte moments scale by ``k``; the gaps of the merged flow are the
    original gaps plus ``(k-1)*n`` zeros (equal times follow each other).
    """
    g = tagged.groupBy("window_start", *out_keys).agg(
        F.count(F.lit(1)).alias("_k"), *[F.max(m).alias(m) for m in MOMENTS]
    )
    k = F.col("_k")
    n = F.col("n") * k
    tw_mean, tw_sd = mean_sd_from_moments(n, F.col("s_tw") * k, F.col("q_tw") * k)
    db_mean, db_sd = mean_sd_from_moments(n, F.col("s_db") * k, F.col("q_db") * k)
    gap_mean, gap_sd = mean_sd_from_moments(n, F.col("s_gap"), F.col("q_gap"))
    return g.select(
        "window_start",
        *out_keys,
        n.cast("bigint").alias("packets"),
        F.col("min_tw").cast("int").alias("mintcpwindowsize"),
        F.col("max_tw").cast("int").alias("maxtcpwindowsize"),
        half_up(tw_mean, 0).alias("avgtcpwindowsize"),
        half_up(tw_sd, 2).alias("stddevtcpwindowsize"),
        F.col("min_db").cast("int").alias("mindatabytes"),
        F.col("max_db").cast("int").alias("maxdatabytes"),
        half_up(db_mean, 2).alias("avgdatabytes"),
        half_up(db_sd, 2).alias("stddevdatabytes"),
        (F.col("s_db") * k).cast("bigint").alias("totaldatabytes"),
        F.when(k > 1, F.lit(0)).otherwise(F.col("min_gap")).cast("bigint").alias("minipat"),
        F.col("max_gap").cast("bigint").alias("maxipat"),
        half_up(gap_mean, 2).alias("avgipat"),
        half_up(gap_sd, 2).alias("stddevipat"),
        half_up((F.col("last_t") - F.col("first_t")) / F.lit(1e6), 3).alias("flowduration"),
    )


def summarize_flows(packets: DataFrame, flow_keys: list[str], out_keys: list[str], tag,
                    window_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Moments per untagged flow, ``tag(flows)`` joins, merged statistics per output key."""
    flows = flow_moments(packets, flow_keys, window_us)
    return merge_tagged_copies(tag(flows), out_keys)


def summarize_data_flows(packets: DataFrame, tenants: DataFrame, vms: DataFrame, rules: DataFrame,
                         names: DataFrame, window_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Data-plane flow statistics per window over the 16 tagged flow columns."""
    from netlens.operators.tagging import name_apps, tag_app, tag_tenant, tag_vm

    def tag(flows: DataFrame) -> DataFrame:
        return name_apps(tag_app(tag_vm(tag_tenant(flows, tenants), vms), rules), names)

    return summarize_flows(packets, DATA_FLOW_KEYS, DATA_SUMMARY_KEYS, tag, window_us)


def summarize_control_flows(packets: DataFrame, owners: DataFrame, rules: DataFrame, names: DataFrame,
                            window_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Control- and management-plane flow statistics per window over 12 tagged columns."""
    from netlens.operators.tagging import name_apps, tag_control_app, tag_control_owner

    def tag(flows: DataFrame) -> DataFrame:
        return name_apps(tag_control_app(tag_control_owner(flows, owners), rules), names)

    return summarize_flows(packets, CONTROL_FLOW_KEYS, CONTROL_SUMMARY_KEYS, tag, window_us)
