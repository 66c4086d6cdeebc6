"""How far an attack may have spread from listed addresses, packet by packet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.session import stored

#: Packets from before the year 2000 come from boxes whose clock was not set.
CLOCKS_SET = 946_684_800_000_000


def blacklist_reach(packets: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Each unlisted address that a chain of packets from a listed one reached: when, from whom, and from which listed one.

    A packet carries the attack on if its sender is listed or was reached before.  Every step follows the
    packets of only those addresses that the step before reached, or reached earlier than known; it ends when
    there are none, after as many steps as the longest chain has packets.  Steps are written to the shared folder.
    """
    listed = blacklist.select(F.col("ipaddress").alias("_listed")).distinct()
    seen = packets.filter(F.col("collectiontime") >= CLOCKS_SET).select(
        F.col("src_vm_ip").alias("sender"), F.col("dest_vm_ip").alias("address"), F.col("collectiontime").alias("t")).distinct()
    seen = seen.join(listed, seen["address"] == listed["_listed"], "left_anti")
    links = stored(seen.join(listed, seen["sender"] == listed["_listed"], "left").select(
        "sender", "address", "t", F.col("_listed").isNotNull().alias("from_listed")), "packet-links")
    onward = links.filter("not from_listed").select("sender", "address", "t")

    reached = stored(links.filter("from_listed").groupBy("address").agg(F.min("t").alias("t"), F.lit(True).alias("new")), "reached")
    while not (latest := reached.filter("new")).isEmpty():
        senders = latest.select(F.col("address").alias("sender"), F.col("t").alias("since"))
        further = onward.join(senders, "sender").filter("t > since").groupBy("address").agg(F.min("t").alias("t"))
        both = reached.withColumn("new", F.lit(False)).unionByName(further.withColumn("new", F.lit(True)))
        earliest = both.groupBy("address").agg(F.min(F.struct("t", "new")).alias("_e"))  # a known time is not new
        reached = stored(earliest.select("address", "_e.t", "_e.new"), "reached")

    times = reached.select(F.col("address").alias("sender"), F.col("t").alias("since"))
    arrivals = links.join(reached.select("address", "t"), ["address", "t"]).join(times, "sender", "left")
    chain = arrivals.filter("from_listed or since < t").groupBy("address", "t").agg(
        F.min(F.struct("sender", "from_listed")).alias("_s"))
    chain = stored(chain.select("address", "t", F.col("_s.sender").alias("from_ip"), F.col("_s.sender").alias("origin_ip"),
                                F.col("_s.from_listed").alias("found")), "chain")
    while not chain.filter("not found").isEmpty():  # every step doubles how far back origin_ip looks
        back = chain.select(F.col("address").alias("origin_ip"), F.col("origin_ip").alias("_before"), F.col("found").alias("_found"))
        joined = chain.filter("not found").join(back, "origin_ip").select(
            "address", "t", "from_ip", F.col("_before").alias("origin_ip"), F.col("_found").alias("found"))
        chain = stored(chain.filter("found").unionByName(joined), "chain")
    return chain.select("address", F.timestamp_micros("t").alias("reached_ts"), "from_ip", "origin_ip")
