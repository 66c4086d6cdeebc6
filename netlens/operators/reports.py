"""Operations reports over the summaries: who talks to whom, and where links, captures, collectors or hosts failed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import FIVE_MINUTES_US, MICROS_PER_SECOND, bucket_start_us, hour_of_micros
from netlens.functions.timefn import utc_date


def tenant_traffic_matrix(packets: DataFrame, tenants: DataFrame) -> DataFrame:
    """Packets and bytes per UTC hour, tenant name, sending and receiving VM address.

    Packets are added up before their VLAN is named, so only one row per hour, VLAN and address pair is joined.
    """
    pairs = packets.groupBy(hour_of_micros("collectiontime").alias("hour"), "vlan", "src_vm_ip", "dest_vm_ip").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("databytes").alias("bytes"))
    names = tenants.select(F.col("vlanid").alias("vlan"), "tenantname").distinct()
    return pairs.join(names, "vlan", "left").groupBy("hour", "tenantname", "src_vm_ip", "dest_vm_ip").agg(
        F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"))


def latency_degradation(latency: DataFrame, multiple: float = 2) -> DataFrame:
    """Runs of neighbouring latency windows above ``multiple`` times the day's median of their pair of boxes.

    Latencies have two decimals; they are compared as whole hundredths.
    """
    pair = ["source", "destination"]
    rows = latency.filter("latency is not null").withColumns({
        "_cents": F.round(F.col("latency") * 100).cast("long"), "_day": utc_date(F.col("window_start"))})
    medians = rows.groupBy(*pair, "_day").agg((F.percentile("_cents", F.lit(0.5)) * 2).cast("long").alias("_twice"))
    high = rows.join(medians, [*pair, "_day"]).filter(
        (F.col("_cents") * 2).cast("decimal(20,0)") > F.col("_twice").cast("decimal(20,0)") * F.lit(Decimal(str(multiple))))
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("window_start")).cast("long")
    run = F.unix_micros("window_start") - place * F.lit(FIVE_MINUTES_US)
    return high.withColumn("_run", run).groupBy(*pair, "_run").agg(
        F.min("window_start").alias("start_ts"), F.max("window_end").alias("end_ts"), F.count(F.lit(1)).alias("windows"),
        F.max("latency").alias("peak"),
        F.min_by("window_start", F.struct(-F.col("_cents"), F.col("window_start"))).alias("peak_ts")).drop("_run")


def capture_loss(packets: DataFrame, samples: DataFrame) -> DataFrame:
    """Captured data-plane bytes against the growth of the data interface's counters, per box and five minutes.

    A counter's growth between two samples is spread evenly over the time between them; after a fall the
    counter restarted at zero.  Copies of a packet are told by box, time, bytes and 96 bits of hashes over the
    whole row and its nulls, which take a fraction of the row's memory.
    """
    window = bucket_start_us("collectiontime", FIVE_MINUTES_US).alias("_w")
    whole = [*packets.columns, *(F.col(c).isNull() for c in packets.columns)]
    single = packets.select("measurementboxname", "collectiontime", "databytes", F.xxhash64(*whole).alias("_h1"),
                            F.hash(*whole).alias("_h2")).distinct()
    captured = single.groupBy(window, F.col("measurementboxname").alias("box")).agg(
        F.sum("databytes").alias("captured_bytes"))
    values = F.explode(F.create_map(F.lit("sent"), F.col("data_bytes_sent"), F.lit("recv"), F.col("data_bytes_recv")))
    counters = samples.select("box", F.unix_micros("ts").alias("_to"), values.alias("_counter", "_value")).filter(
        "_value is not null").groupBy("box", "_counter", "_to").agg(F.max("_value").alias("_value"))
    order = Window.partitionBy("box", "_counter").orderBy("_to")
    steps = counters.withColumns({"_from": F.lag("_to").over(order), "_before": F.lag("_value").over(order)}).filter(
        "_from is not null")
    growth = F.col("_value") - F.when(F.col("_value") >= F.col("_before"), F.col("_before")).otherwise(0)
    width = F.lit(FIVE_MINUTES_US)
    spread = steps.withColumn("_growth", growth).withColumn("_w", F.explode(F.sequence(
        bucket_start_us("_from", FIVE_MINUTES_US), bucket_start_us(F.col("_to") - 1, FIVE_MINUTES_US), width)))
    inside = F.least("_to", F.col("_w") + width) - F.greatest("_from", "_w")
    interface = spread.groupBy("_w", "box").agg(
        F.sum(F.col("_growth") * (inside / (F.col("_to") - F.col("_from")))).alias("interface_bytes"))
    return captured.join(interface, ["_w", "box"], "full").select(
        F.timestamp_micros("_w").alias("window_start"), "box", F.coalesce("captured_bytes", F.lit(0)).alias("captured_bytes"),
        "interface_bytes", F.when(F.col("interface_bytes") != 0, F.coalesce("captured_bytes", F.lit(0)) /
                                  F.col("interface_bytes")).alias("captured_share"))


def collector_silence(boxes: DataFrame, layers: dict[str, DataFrame], limit_seconds: int = 3600) -> DataFrame:
    """Stretches longer than the limit in which a box's telemetry layer has no data.

    ``layers`` maps a layer's name to (box, ts).  Times are first reduced to the earliest and latest of
    each limit-wide bucket: a longer stretch never lies within one, and the rest is small at any data rate.
    """
    width = limit_seconds * 1_000_000
    ends = None
    for name, seen in layers.items():
        times = seen.select("box", F.unix_micros("ts").alias("_t")).filter(F.col("ts") >= F.lit("2000-01-01").cast("timestamp"))
        part = times.groupBy("box", bucket_start_us("_t", width).alias("_bucket")).agg(
            F.min("_t").alias("_first"), F.max("_t").alias("_last")).withColumn("layer", F.lit(name))
        ends = part if ends is None else ends.unionByName(part)
    newest = ends.groupBy("layer").agg(F.max("_last").alias("_newest"))
    names = F.array(*map(F.lit, layers))
    every = boxes.select("boxname").distinct().withColumn("layer", F.explode(names)).join(newest, "layer", "left")
    found = every.join(ends.withColumnRenamed("box", "boxname"), ["boxname", "layer"], "left")
    following = F.lead("_first").over(Window.partitionBy("boxname", "layer").orderBy("_bucket"))
    found = found.withColumn("_next", following)
    silent = F.coalesce(F.col("_next"), F.col("_newest")) - F.col("_last") > width
    return found.filter(F.col("_last").isNull() | silent).select(
        "boxname", "layer", F.timestamp_micros("_last").alias("silent_from"), F.timestamp_micros("_next").alias("silent_to"))


def host_outages(health: DataFrame, instances: DataFrame, lookback_seconds: int = 3600) -> DataFrame:
    """Runs of polls with a RED data plane per box, and the VMs and tenants listed there at the time.

    Outages and VM listings meet hour by hour; one that has not ended lasts until the newest listing.
    """
    polls = health.filter("data_ip_status is not null").select("boxname", "poll_ts", "data_ip_status").distinct()
    order = Window.partitionBy("boxname").orderBy("poll_ts")
    red: Column = F.col("data_ip_status") == "RED"
    marked = polls.withColumns({"_next": F.lead("poll_ts").over(order), "_run": F.count(F.when(~red, 1)).over(order)})
    outages = marked.filter(red).groupBy("boxname", "_run").agg(
        F.min("poll_ts").alias("start_ts"), F.max_by("_next", "poll_ts").alias("end_ts"), F.count(F.lit(1)).alias("polls"))
    listed = instances.select(F.col("host").alias("boxname"), F.col("poll_ts").alias("_listed"), "uuid", "tenantname")
    since = F.col("start_ts") - F.make_interval(secs=F.lit(lookback_seconds))
    hour = F.lit(3600 * MICROS_PER_SECOND).cast("bigint")
    newest = listed.agg(F.max("_listed")).scalar()
    last = F.greatest(since, F.coalesce("end_ts", newest, "start_ts"))
    hours = F.sequence(*(bucket_start_us(F.unix_micros(t), 3600 * MICROS_PER_SECOND) for t in (since, last)), hour)
    listed = listed.withColumn("_hour", bucket_start_us(F.unix_micros("_listed"), 3600 * MICROS_PER_SECOND))
    hit = outages.withColumn("_hour", F.explode(hours)).join(listed, ["boxname", "_hour"]).filter(
        (F.col("_listed") >= since) & (F.col("end_ts").isNull() | (F.col("_listed") < F.col("end_ts"))))
    counts = hit.groupBy("boxname", "_run").agg(
        F.count_distinct("uuid").alias("vms"), F.count_distinct("tenantname").alias("tenants"))
    return outages.join(counts, ["boxname", "_run"], "left").drop("_run").fillna(0, ["vms", "tenants"])


def inventory_drift(seen: dict[str, list[DataFrame]], registered: dict[str, DataFrame]) -> DataFrame:
    """Names of each kind that telemetry shows but no inventory lists (unregistered), or the other way round (unseen).

    All tables have the names in their first column.  They are compared without surrounding spaces; null and
    empty ones are left out.
    """
    every = None
    for tables, known in ((seen, False), ({kind: [table] for kind, table in registered.items()}, True)):
        for kind, parts in tables.items():
            for part in parts:
                names = part.select(F.lit(kind).alias("kind"), F.trim(F.col(part.columns[0]).cast("string")).alias("name"),
                                    F.lit(known).alias("_known"))
                every = names if every is None else every.unionByName(names)
    sides = every.filter("name != ''").groupBy("kind", "name").agg(F.min("_known").alias("_all"), F.max("_known").alias("_any"))
    return sides.filter(F.col("_all") == F.col("_any")).select(
        "kind", "name", F.when(F.col("_any"), "unseen").otherwise("unregistered").alias("problem"))
