"""Structured Streaming versions of the periodic jobs.

* Window summaries (flows, hosts, latencies) run the batch operator on each window once it is closed.
* Messages are de-duplicated on ``msg_id`` against all earlier micro-batches,
  however late they come, then processed per micro-batch; each micro-batch
  writes its own output partition, so a replayed batch after a restart
  rewrites the same files instead of adding copies.
* Blacklist alerts keep every alert ever raised as keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import hour_of_micros
from netlens.functions.timefn import utc_date
from netlens.operators import flows as fl
from netlens.operators import metrics as mt
from netlens.operators import resources as rs
from netlens.operators import sampled as sp
from netlens.sources.schemas import TABLES
from netlens.streaming.runs import StreamOutput, read_or_empty, replace_partitions, start_stream
from netlens.streaming.windows import WindowStream


def flow_summary_stream(spark: SparkSession, out: StreamOutput, tag_tables, delay_minutes: int = 20) -> WindowStream:
    """Five-minute data-plane flow statistics; ``tag_tables()`` gives the tag tables as they are when windows close."""
    return WindowStream(spark, out, TABLES["data_packets"], F.col("collectiontime"),
                        lambda packets: fl.summarize_data_flows(packets, *tag_tables()), delay_minutes)


def resource_summary_stream(spark: SparkSession, out: StreamOutput, boxes: DataFrame, sites: DataFrame, rens: DataFrame,
                            delay_minutes: int = 20) -> WindowStream:
    """Five-minute host averages with the box's type, site and networks."""
    return WindowStream(spark, out, TABLES["host_samples"], F.unix_micros("ts"),
                        lambda samples: rs.enrich_hosts(rs.summarize_hosts(samples), boxes, sites, rens), delay_minutes)


def latency_stream(spark: SparkSession, out: StreamOutput, delay_minutes: int = 20) -> WindowStream:
    """Mean latencies over ten-minute windows that start every five minutes."""
    return WindowStream(spark, out, TABLES["latency_probes"], F.unix_micros(rs.parse_probe_time(F.col("probe_time"))),
                        rs.summarize_latency, delay_minutes, span=2)


SEEN_SCHEMA = "msg_id long, arrival_date date, batch_id long"


def seen_ids(spark: SparkSession, out: StreamOutput, dates: list, batch_id: int) -> DataFrame:
    """(msg_id, arrival_date) of earlier micro-batches' messages with one of ``dates``.

    The table is partitioned by date, so nothing of other days is read.
    """
    seen = read_or_empty(spark, out.side("seen"), SEEN_SCHEMA)
    return seen.filter(F.col("arrival_date").isin(dates) & (F.col("batch_id") != batch_id)).select("msg_id", "arrival_date")


def new_messages(batch: DataFrame, batch_id: int, out: StreamOutput) -> DataFrame:
    """The messages of a micro-batch that no earlier one held, each ``msg_id`` once.

    Copies of a message share their arrival time, so only the ids of the batch's arrival dates are
    compared.  What the same batch left before a replay is ignored.
    """
    messages = batch.withColumn("arrival_date", utc_date(F.col("arrival_ts")))
    dates = [r.arrival_date for r in messages.select("arrival_date").distinct().collect()]
    seen = seen_ids(batch.sparkSession, out, dates, batch_id)
    fresh = messages.dropDuplicates(["msg_id"]).join(seen, ["msg_id", "arrival_date"], "left_anti")
    return fresh.select(*batch.columns, "arrival_date")


def message_stream(messages: DataFrame, topic_name: str | None, process, out: StreamOutput,
                   available_now: bool) -> StreamingQuery:
    """Run ``process(messages, batch_id)`` on the new messages of a topic, then remember their ids."""

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = new_messages(batch, batch_id, out)
        process(fresh, batch_id)
        replace_partitions(fresh.select("msg_id", "arrival_date", F.lit(batch_id).cast("long").alias("batch_id")),
                           out.side("seen"), "arrival_date", "batch_id")

    chosen = messages if topic_name is None else messages.filter(F.col("topic") == topic_name)
    return start_stream(chosen, each, out, available_now)


def write_batch(rows: DataFrame, batch_id: int, path: str, *by: str) -> None:
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), path, *by, "batch_id")


def metric_points_stream(messages: DataFrame, registry: DataFrame, out: StreamOutput,
                         available_now: bool = True) -> StreamingQuery:
    """Typed metric points by measurement family and date, and rejects."""

    def process(batch: DataFrame, batch_id: int) -> None:
        points, rejects = mt.explode_points(batch)
        typed, type_rejects = mt.type_points(points, registry)
        write_batch(mt.with_family_and_date(typed), batch_id, out.result, "family", "date")
        write_batch(rejects.unionByName(type_rejects), batch_id, out.side("rejects"))

    return message_stream(messages, "snap", process, out, available_now)


def sampled_flows_stream(messages: DataFrame, load_tenants, out: StreamOutput,
                         available_now: bool = True) -> StreamingQuery:
    """Sampled flows tagged with the tenant map as it is when each micro-batch
    runs (``load_tenants()`` is called per batch)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        flows = sp.explode_sampled_flows(batch)
        tagged = sp.tag_sampled_tenant(flows, load_tenants())
        write_batch(tagged, batch_id, out.result)

    return message_stream(messages, "sflow", process, out, available_now)


def wide_samples_stream(messages: DataFrame, topic_name: str, out: StreamOutput, boxes: DataFrame | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Continuous host (``box-metrics`` with ``boxes``) or VM (``vm-metrics``)
    wide samples, one output partition per micro-batch, plus rejects."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed, rejects = mt.parse_metric_messages(batch)
        wide = mt.pivot_host_metrics(parsed, boxes) if boxes is not None else mt.pivot_vm_metrics(parsed)
        write_batch(wide, batch_id, out.result)
        write_batch(rejects, batch_id, out.side("rejects"))

    return message_stream(messages, topic_name, process, out, available_now)


def envelope_stream(records: DataFrame, boxes: DataFrame, out: StreamOutput, delay: str = "1 minute",
                    available_now: bool = True) -> StreamingQuery:
    """Every ten seconds of event time, pair byte and frame rates per agent and
    flow, name the agent and publish one JSON envelope per tick and protocol.

    ``records`` are parsed flow-rate records with ``ts``; a tick is emitted
    once the watermark passes it.
    """
    keys = ["vlan", "ipsource", "ipdestination", "ipprotocol", "dport"]
    w10 = F.window("ts", "10 seconds")
    paired = records.withWatermark("ts", delay).groupBy(w10.alias("w"), "agent", *keys).agg(
        F.sum("bytes").alias("bytes"), F.sum("frames").alias("frames"))

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("tick_start", F.col("w.start")).withColumn(
            "frame_size", F.when(F.col("frames") != 0, F.col("bytes") / F.col("frames")))
        b = sp.resolve_agents(b, boxes)
        env = (F.when(F.col("ipprotocol") == 6, F.lit("TCPFlowDetail"))
               .when(F.col("ipprotocol") == 17, F.lit("UDPFlowDetail"))
               .when(F.col("ipprotocol") == 1, F.lit("ICMPFlowDetail")))
        key = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        item = F.struct(F.col("agent_name").alias("AgentID"), key.alias("FlowKey"),
                        F.col("bytes").cast("string").alias("Bytes"), F.col("frame_size").cast("string").alias("FrameSize"))
        g = b.withColumn("envelope", env).filter(F.col("envelope").isNotNull()).groupBy("tick_start", "envelope") \
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
        docs = g.select("tick_start", "envelope",
                        F.to_json(F.map_from_arrays(F.array("envelope"), F.array("_items"))).alias("value"))
        replace_partitions(docs.withColumn("batch_id", F.lit(batch_id)), out.result, "batch_id", format="json")

    q = paired.writeStream.outputMode("append").option("checkpointLocation", out.checkpoint).foreachBatch(process)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


ARCHIVE_SCHEMA = ("msg_id long, topic string, msg_key string, arrival_ts timestamp, value string, arrival_date date, "
                  "batch_id long")


def archive_stream(messages: DataFrame, out: StreamOutput, available_now: bool = True) -> StreamingQuery:
    """Every raw message once, with its arrival date, partitioned by topic, date and micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_id", "topic", "msg_key", "arrival_ts", "value", "arrival_date",
                            F.lit(batch_id).cast("long").alias("batch_id"))
        replace_partitions(rows, out.result, "topic", "arrival_date", "batch_id")

    return message_stream(messages, None, process, out, available_now)


def blacklist_alert_stream(packets: DataFrame, listed: DataFrame, out: StreamOutput,
                           available_now: bool = True) -> StreamingQuery:
    """One alert for each hour, listed address and peer that exchange packets, however late these come.

    The keys of all alerts are kept as aggregation state without a watermark.  Packets are reduced to
    their keys before the shuffle, so a busy pair costs no more than others.  A key's first and last
    micro-batch are the same only when it is new; micro-batches are told apart by their recorded start
    time, which stays the same when one is repeated after a stop.
    """
    ends = F.explode(F.array(F.struct(F.col("src_vm_ip").alias("listed_ip"), F.col("dest_vm_ip").alias("peer_ip")),
                             F.struct(F.col("dest_vm_ip").alias("listed_ip"), F.col("src_vm_ip").alias("peer_ip"))))
    pairs = packets.select(hour_of_micros("collectiontime").alias("hour"), ends.alias("end")).select("hour", "end.*")
    addresses = listed.select(F.trim("ipaddress").alias("listed_ip")).filter("listed_ip != ''").distinct()
    matching = pairs.join(addresses, "listed_ip").withColumn("batch_time", F.current_timestamp())
    alerts = matching.groupBy("hour", "listed_ip", "peer_ip").agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter("first = last").select("hour", "listed_ip", "peer_ip"), batch_id, out.result)

    return start_stream(alerts, append, out, available_now, mode="update")
