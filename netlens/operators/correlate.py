"""Flow correlation: for requested flows and time ranges, sightings at each
end's box, the VM records at each end's address, and the samples of the host
that ran the VM.

Requests are one per distinct flow key and UTC hour; a range is
[hour start, hour end] with both ends inclusive, so a record exactly on an
hour boundary belongs to two ranges.  Every record is mapped to the one or two
range starts that hold it, which turns each interval join into an equi-join
on (address or box, range start).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import FIVE_MINUTES_US, MICROS_PER_SECOND, bucket_start_us

HOUR_US = 3600 * MICROS_PER_SECOND
REQUEST_KEY = ["src_vm_ip", "src_vm_port", "dest_vm_ip", "protocol"]


def range_starts_us(micros: Column) -> Column:
    """Starts (epoch µs) of the inclusive hour ranges holding ``micros``."""
    start = micros - F.pmod(micros, F.lit(HOUR_US))
    return F.when(micros == start, F.array(start, start - HOUR_US)).otherwise(F.array(start))


def hour_requests(packets: DataFrame) -> DataFrame:
    """Distinct (flow key, range_start) requests built from the packets."""
    t = F.col("collectiontime")
    return packets.select(*REQUEST_KEY, F.timestamp_micros(t - F.pmod(t, F.lit(HOUR_US))).alias("range_start")) \
        .distinct()


def request_ends(requests: DataFrame) -> DataFrame:
    """Each request twice: end 'src' with the source address, 'dest' with the destination's."""
    s = requests.withColumn("end", F.lit("src")).withColumn("address", F.col("src_vm_ip"))
    d = requests.withColumn("end", F.lit("dest")).withColumn("address", F.col("dest_vm_ip"))
    return s.unionByName(d)


def _ranged(df: DataFrame, ts_micros: Column) -> DataFrame:
    exploded = df.withColumn("_rs", F.explode(range_starts_us(ts_micros)))
    return exploded.withColumn("range_start", F.timestamp_micros("_rs")).drop("_rs")


def correlate_flow(requests: DataFrame, packets: DataFrame, end_boxes: DataFrame) -> DataFrame:
    """Sightings of each request's flow at each end's box within its range."""
    ends = request_ends(requests)
    ends = ends.join(end_boxes, ends["address"] == end_boxes["_addr"], "left").drop("_addr")
    p = packets.select(*REQUEST_KEY, F.col("measurementboxname").alias("box"), "collectiontime")
    p = _ranged(p, F.col("collectiontime"))
    seen = p.groupBy(*REQUEST_KEY, "box", "range_start").agg(
        F.count(F.lit(1)).alias("records"), F.min("collectiontime").alias("_first"),
        F.max("collectiontime").alias("_last"),
    )
    out = ends.join(seen, [*REQUEST_KEY, "box", "range_start"], "left")
    return out.select(
        *REQUEST_KEY, "range_start", "end", "box",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.timestamp_micros("_first").alias("first_seen"), F.timestamp_micros("_last").alias("last_seen"),
    )


def instances_in_range(instances: DataFrame) -> DataFrame:
    """VM records keyed by (address, range_start)."""
    i = instances.filter(F.col("data_address").isNotNull()).select(
        F.col("data_address").alias("address"), "poll_ts", "uuid", F.trim("name").alias("name"), "host", "state",
    ).distinct()
    return _ranged(i, F.unix_micros("poll_ts"))


def correlate_instances(requests: DataFrame, instances: DataFrame) -> DataFrame:
    ends = request_ends(requests)
    recs = instances_in_range(instances)
    out = ends.join(recs, ["address", "range_start"], "inner")
    return out.select(*REQUEST_KEY, "range_start", "end", "poll_ts", "uuid", "name", "host", "state")


def correlate_host_metrics(requests: DataFrame, instances: DataFrame, samples: DataFrame) -> DataFrame:
    """The host of each end's latest VM record in range (ties: smallest host),
    then that host's samples in range.

    Ranges and samples meet in five-minute buckets, so no task holds all of a host's hour.
    """
    recs = instances_in_range(instances)
    pick = recs.groupBy("address", "range_start").agg(
        F.min_by("host", F.struct(F.unix_micros("poll_ts") * -1, F.col("host"))).alias("host")
    )
    ends = request_ends(requests).join(pick, ["address", "range_start"], "inner")
    s = samples.select(F.col("box").alias("host"), "ts", "load5", "mem_used", "mem_free", "space_used", "space_free")
    s = s.withColumn("_bucket", bucket_start_us(F.unix_micros("ts"), FIVE_MINUTES_US))
    start = F.unix_micros("range_start")
    buckets = F.sequence(start, start + HOUR_US, F.lit(FIVE_MINUTES_US).cast("bigint"))
    out = ends.withColumn("_bucket", F.explode(buckets)).join(s, ["host", "_bucket"], "inner").filter(
        F.unix_micros("ts") <= start + HOUR_US)
    return out.select(*REQUEST_KEY, "range_start", "end", "host", "ts", "load5", "mem_used", "mem_free",
                      "space_used", "space_free")
