"""Series of events with no long pause between them: conversations of packets, and incidents of problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import MICROS_PER_SECOND, bucket_start_us

#: The end, in epoch microseconds, of what has not ended.
OPEN = 1 << 62


def number_series(spans: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """``spans`` (keys, _first, _last) with ``_series``: a new one begins more than ``gap_us`` after all earlier ends."""
    order = Window.partitionBy(*keys).orderBy("_first")
    latest = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("_first") - latest > gap_us, 1).otherwise(0)
    return spans.withColumn("_begins", begins).withColumn(
        "_series", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_begins")


def flow_sessions(packets: DataFrame, idle_seconds: int = 300) -> DataFrame:
    """Conversations between two endpoints (address and port), whatever window, VLAN or capturing box their packets have.

    Packets less than ``idle_seconds`` apart are always of one session, so they are added up per bucket of
    that width first: a busy pair of endpoints costs one row a bucket, not one a packet.
    """
    idle = idle_seconds * MICROS_PER_SECOND
    source, target = (F.struct(F.col(f"{end}_vm_ip").alias("ip"), F.col(f"{end}_vm_port").alias("port")) for end in ("src", "dest"))
    from_low = source <= target
    sent = packets.distinct().select(
        "protocol", F.when(from_low, source).otherwise(target).alias("_low"), F.when(from_low, target).otherwise(source).alias("_high"),
        from_low.alias("_from_low"), F.col("collectiontime").alias("_t"), F.col("databytes").cast("long").alias("_bytes"))
    ends = ["protocol", "_low", "_high"]

    def of(low: bool, value):
        return F.when(F.col("_from_low") == low, value)

    spans = sent.groupBy(*ends, bucket_start_us("_t", max(idle, 1)).alias("_bucket")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.min(of(True, F.col("_t"))).alias("_low_first"), F.min(of(False, F.col("_t"))).alias("_high_first"),
        F.count(of(True, F.lit(1))).alias("_low_packets"), F.count(of(False, F.lit(1))).alias("_high_packets"),
        F.coalesce(F.sum(of(True, F.col("_bytes"))), F.lit(0)).alias("_low_bytes"),
        F.coalesce(F.sum(of(False, F.col("_bytes"))), F.lit(0)).alias("_high_bytes"))
    whole = number_series(spans, ends, idle).groupBy(*ends, "_series").agg(
        *[F.min(c).alias(c) for c in ("_first", "_low_first", "_high_first")], F.max("_last").alias("_last"),
        *[F.sum(c).alias(c) for c in ("_low_packets", "_high_packets", "_low_bytes", "_high_bytes")])
    low_began = F.col("_high_first").isNull() | F.coalesce(F.col("_low_first") <= F.col("_high_first"), F.lit(False))

    def side(client: bool, what: str):
        first, second = ("_low", "_high") if client else ("_high", "_low")
        return F.when(low_began, F.col(first + what)).otherwise(F.col(second + what))

    return whole.select(
        "protocol", side(True, "")["ip"].alias("client_ip"), side(True, "")["port"].alias("client_port"),
        side(False, "")["ip"].alias("server_ip"), side(False, "")["port"].alias("server_port"),
        F.timestamp_micros("_first").alias("start_ts"), F.timestamp_micros("_last").alias("end_ts"),
        side(True, "_packets").alias("client_packets"), side(True, "_bytes").alias("client_bytes"),
        side(False, "_packets").alias("server_packets"), side(False, "_bytes").alias("server_bytes"))


def incidents(problems: dict[str, DataFrame], gap_seconds: int = 300) -> DataFrame:
    """Problems of a box that follow one another within ``gap_seconds``, as one row with the number of each kind.

    ``problems`` maps a kind to (box, start_ts, end_ts); a null end means that the problem goes on, and then
    so does its incident.  Problems that start within one gap are always of one incident and are added up first.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    every = None
    for kind, found in problems.items():
        part = found.select("box", F.unix_micros("start_ts").alias("_first"),
                            F.coalesce(F.unix_micros("end_ts"), F.lit(OPEN)).alias("_last"), F.lit(kind).alias("_kind"))
        every = part if every is None else every.unionByName(part)
    spans = every.groupBy("box", bucket_start_us("_first", max(gap, 1)).alias("_bucket")).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.count(F.when(F.col("_kind") == kind, 1)).alias(kind) for kind in problems])
    whole = number_series(spans, ["box"], gap).groupBy("box", "_series").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), *[F.sum(kind).alias(kind) for kind in problems])
    return whole.select("box", F.timestamp_micros("_first").alias("start_ts"),
                        F.when(F.col("_last") < OPEN, F.timestamp_micros("_last")).alias("end_ts"), *problems)
