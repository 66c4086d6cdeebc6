"""Which VM an address belonged to at a given time, although addresses are reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import MICROS_PER_SECOND, bucket_start_us

HOUR_US = 3600 * MICROS_PER_SECOND


def owner_changes(instances: DataFrame) -> DataFrame:
    """(address, since, owner) for each time at which a data address went to another VM or tenant.

    Of several VMs listed with an address at once, the latest created owns it, then the smallest uuid.
    """
    newest_first = F.coalesce(-F.unix_micros("created"), F.lit((1 << 63) - 1))
    listed = instances.filter("data_address is not null").groupBy(
        F.col("data_address").alias("address"), F.unix_micros("poll_ts").alias("since")).agg(
        F.min(F.struct(newest_first.alias("order"), "uuid", "tenantname")).alias("first"))
    owners = listed.select("address", "since", F.struct("first.uuid", "first.tenantname").alias("owner"))
    before = F.lag("owner").over(Window.partitionBy("address").orderBy("since"))
    return owners.withColumn("before", before).filter(~F.col("owner").eqNullSafe(F.col("before"))).drop("before")


def account_traffic(packets: DataFrame, instances: DataFrame) -> DataFrame:
    """Packets and bytes that each VM sent and received per UTC hour.

    A packet counts for the VMs that owned its addresses when it passed; copies of a packet count once.
    Within an hour an address changes hands a few times at most.  Packets are added up between these
    times, so only the sums, not the packets, are brought into one order with the changes of owner, and
    a busy address is spread over its hours.
    """
    changes = owner_changes(instances)
    cuts = changes.groupBy("address", bucket_start_us("since", HOUR_US).alias("hour_us")).agg(
        F.collect_list("since").alias("cuts"))
    ends = F.explode(F.array(F.struct(F.col("src_vm_ip").alias("address"), F.lit(True).alias("sent")),
                             F.struct(F.col("dest_vm_ip").alias("address"), F.lit(False).alias("sent"))))
    passed = packets.distinct().select("collectiontime", "databytes", ends.alias("end")).select(
        "collectiontime", "databytes", "end.*", bucket_start_us("collectiontime", HOUR_US).alias("hour_us"))
    last_cut = F.array_max(F.filter("cuts", lambda since: since <= F.col("collectiontime")))
    sums = passed.join(cuts, ["address", "hour_us"], "left").groupBy(
        "hour_us", "address", F.coalesce(last_cut, "hour_us").alias("since")).agg(
        F.count_if("sent").alias("sent_packets"), F.sum(F.when(F.col("sent"), F.col("databytes"))).alias("sent_bytes"),
        F.count_if(~F.col("sent")).alias("received_packets"),
        F.sum(F.when(~F.col("sent"), F.col("databytes"))).alias("received_bytes"))
    in_order = Window.partitionBy("address").orderBy("since", F.col("hour_us").isNotNull())
    owned = sums.unionByName(changes, allowMissingColumns=True).withColumn(
        "owner", F.last("owner", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c)
              for c in ("sent_packets", "sent_bytes", "received_packets", "received_bytes")]
    return owned.filter("hour_us is not null").groupBy(
        F.timestamp_micros("hour_us").alias("hour"), F.col("owner.uuid").alias("uuid"),
        F.col("owner.tenantname").alias("tenantname")).agg(*totals)
