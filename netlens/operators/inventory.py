"""Inventory operators: VM listings, tag tables built from them, snapshots,
state changes and the filtered inventory views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import to_int


def latest_by(df: DataFrame, ts: str, scope: list[str] | None = None) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their scope.

    Implemented as a join to the aggregated maximum: the maximum table has one
    row per scope, and with no scope a single row, which is broadcast.
    """
    if not scope:
        latest = df.groupBy().agg(F.max(ts).alias("_latest"))
        return df.join(F.broadcast(latest), F.col(ts) == F.col("_latest"), "left_semi")
    latest = df.groupBy(*scope).agg(F.max(ts).alias("_latest"))
    cond = [df[c].eqNullSafe(latest[c]) for c in scope] + [df[ts] == latest["_latest"]]
    return df.join(latest, cond, "left_semi")


def latest_listing(instances: DataFrame) -> DataFrame:
    """The most recent VM listing (rows of the greatest ``poll_ts``)."""
    return latest_by(instances, "poll_ts")


def vm_tags(instances: DataFrame) -> DataFrame:
    """VM tag table of the latest listing: tenantid, tenantname, hostid, uuid,
    vmid (trimmed name), controlip, dataip.  A missing address stays null."""
    return latest_listing(instances).select(
        F.col("ostenantid").alias("tenantid"),
        "tenantname",
        F.col("host").alias("hostid"),
        "uuid",
        F.trim("name").alias("vmid"),
        F.col("control_address").alias("controlip"),
        F.col("data_address").alias("dataip"),
    ).distinct()


def owner_tags(instances: DataFrame) -> DataFrame:
    """Owners of control addresses in the latest listing."""
    return latest_listing(instances).select(
        "control_address", "ostenantid", "tenantname", F.trim("name").alias("name")
    ).distinct()


def normalize_state(state: Column) -> Column:
    return F.when(state == "ACTIVE", F.lit("Running")).otherwise(state)


def current_instances(instances: DataFrame) -> DataFrame:
    """Current VM table: one row per uuid of the latest listing, names trimmed,
    ACTIVE shown as Running, VLAN as an integer."""
    cur = latest_listing(instances).select(
        "uuid",
        F.trim("name").alias("name"),
        normalize_state(F.col("state")).alias("state"),
        "power_state",
        "tenantname",
        "ostenantid",
        to_int(F.trim("vlanid")).alias("vlanid"),
        "host",
        "data_address",
        "control_address",
        "poll_ts",
    ).distinct()
    # Copies of one uuid inside a listing are equal rows; keep one per uuid in
    # case of a disagreement (deterministically, the smallest row).
    w = Window.partitionBy("uuid").orderBy(*[F.col(c).asc_nulls_last() for c in cur.columns if c != "uuid"])
    return cur.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def instance_state_changes(instances: DataFrame) -> DataFrame:
    """State changes of each VM between consecutive listings, appearance and
    disappearance included.

    Listings are numbered with a dense rank over the distinct poll times (a
    small table), each VM's presence is joined on the listing number, and the
    previous listing's state comes from ``lag`` per uuid.  A disappearance is
    found by looking at the next listing number of the VM.
    """
    from netlens.operators.ranking import global_rank

    polls = global_rank(instances.select("poll_ts").distinct(), [F.col("poll_ts")], "listing")
    states = (
        instances.select("uuid", "poll_ts", "state").distinct()
        .groupBy("uuid", "poll_ts").agg(F.min("state").alias("state"))
        .join(F.broadcast(polls), "poll_ts")
    )
    w = Window.partitionBy("uuid").orderBy("listing")
    s = (
        states.withColumn("prev_listing", F.lag("listing").over(w))
        .withColumn("prev_state", F.lag("state").over(w))
        .withColumn("next_listing", F.lead("listing").over(w))
    )
    present = s.select(
        "uuid",
        "poll_ts",
        F.when(F.col("prev_listing") == F.col("listing") - 1, F.col("prev_state")).alias("from_state"),
        F.col("state").alias("to_state"),
        ((F.col("prev_listing") == F.col("listing") - 1) & F.col("prev_state").eqNullSafe(F.col("state"))).alias(
            "_same"
        ),
    ).filter(~F.col("_same")).drop("_same")
    # Disappearance: the VM is missing from listing + 1 (and that listing exists).
    gone = (
        s.filter(F.col("next_listing").isNull() | (F.col("next_listing") > F.col("listing") + 1))
        .select("uuid", F.col("state").alias("from_state"), (F.col("listing") + 1).alias("listing"))
        .join(F.broadcast(polls), "listing")
        .select("uuid", "poll_ts", "from_state", F.lit(None).cast("string").alias("to_state"))
    )
    return present.unionByName(gone)
