"""Capture-file ingest, packet filing and capture lateness.

Capture files are headerless CSV, one packet per line, fields by position.
Parsing is a split plus per-field checks in Spark expressions; every line
that does not fit lands in a rejects table with its reason, so one bad line
never fails a run and an empty input gives an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import bucket_start_us
from netlens.functions.timefn import parse_utc
from netlens.sources.schemas import CONTROL_PACKET_FIELDS, DATA_PACKET_FIELDS

INGEST_COLUMNS = [
    "capture_file", "line_no", "plane", "collectiontime", "net_plane", "measurementboxname", "measurementboxip",
    "ipversion", "src_host", "dest_host", "src_host_port", "dest_host_port", "src_vm_ip", "dest_vm_ip",
    "src_vm_port", "dest_vm_port", "vni", "vlan", "protocol", "tcp_window_size", "databytes",
]
def _fields(spec: str) -> list[tuple[str, str]]:
    return [tuple(p.split()) for p in spec.split(",")]


DATA_FIELDS = _fields(DATA_PACKET_FIELDS)
CONTROL_FIELDS = _fields(CONTROL_PACKET_FIELDS)


def _is_integer(text: Column, kind: str) -> Column:
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(kind).isNotNull()


def _check(parts: Column, fields: list[tuple[str, str]]) -> Column:
    """Reject reason of a split line for one plane's layout (null when it fits)."""
    n = len(fields)
    reason = F.when(F.size(parts) != n, F.concat(F.lit(f"expected {n} fields, got "), F.size(parts).cast("string")))
    for i, (name, kind) in enumerate(fields):
        v = F.element_at(parts, i + 1)
        reason = reason.when(v == "", F.lit(f"empty field {name}"))
        if kind != "string":
            reason = reason.when(~_is_integer(v, kind), F.lit(f"not an integer: {name}"))
    return reason


def parse_capture_lines(lines: DataFrame, repeated: bool = True) -> tuple[DataFrame, DataFrame]:
    """(accepted packets, rejects) of capture-file lines.

    ``lines`` has ``capture_file, line_no, line``; files under ``data-plane/``
    hold 17-field packet lines, files under ``control-plane/`` 12-field lines.
    Copies of one (file, line number) are read once; where ``lines`` has no ``repeated``
    ones, no row needs to move.
    """
    l = lines.dropDuplicates(["capture_file", "line_no"]) if repeated else lines
    l = l.withColumn(
        "plane",
        F.when(F.col("capture_file").startswith("data-plane/"), F.lit("data"))
        .when(F.col("capture_file").startswith("control-plane/"), F.lit("control")),
    )
    clean = F.regexp_replace("line", "\r$", "")
    l = l.withColumn("_parts", F.transform(F.split(clean, ",", -1), lambda f: F.trim(f)))
    reason = (
        F.when(F.col("plane").isNull(), F.lit("unknown plane"))
        .when(F.trim(clean) == "", F.lit("empty line"))
        .when(F.col("plane") == "data", _check(F.col("_parts"), DATA_FIELDS))
        .otherwise(_check(F.col("_parts"), CONTROL_FIELDS))
    )
    l = l.withColumn("reason", reason)
    rejects = l.filter(F.col("reason").isNotNull()).select("capture_file", "line_no", "line", "reason")
    ok = l.filter(F.col("reason").isNull())

    def typed(fields: list[tuple[str, str]]) -> dict[str, Column]:
        return {name: F.element_at("_parts", i + 1).cast(kind) for i, (name, kind) in enumerate(fields)}

    data = typed(DATA_FIELDS)
    ctrl = typed(CONTROL_FIELDS)
    is_data = F.col("plane") == "data"
    cols = []
    kinds = dict(DATA_FIELDS + CONTROL_FIELDS)
    for name in INGEST_COLUMNS[3:]:
        d = data.get(name, F.lit(None).cast(kinds[name]))
        c = ctrl.get(name, F.lit(None).cast(kinds[name]))
        cols.append(F.when(is_data, d).otherwise(c).alias(name))
    accepted = ok.select("capture_file", "line_no", "plane", *cols)
    return accepted, rejects


def data_plane_rows(accepted: DataFrame) -> DataFrame:
    """Accepted data-plane lines in the packet table's layout."""
    names = [n for n, _ in DATA_FIELDS]
    return accepted.filter(F.col("plane") == "data").select(*names, "capture_file")


def union_captures(table_packets: DataFrame, file_packets: DataFrame) -> DataFrame:
    """Bag union of typed packets and packets parsed from capture files."""
    names = [n for n, _ in DATA_FIELDS] + ["capture_file"]
    return table_packets.select(*names, F.lit("table").alias("source")).unionByName(
        file_packets.select(*names, F.lit("file").alias("source"))
    )


def file_by_plane(data_packets: DataFrame, control_packets: DataFrame) -> DataFrame:
    """Packets of both planes with all their columns, ``plane`` (data, management, control) and a
    five-minute ``bucket_start``; columns that only the other plane has are null."""
    plane = (F.when(F.col("net_plane") == "0", F.lit("management")).when(F.col("net_plane") == "1", F.lit("control"))
             .otherwise(F.col("net_plane")))
    both = data_packets.withColumn("plane", F.lit("data")).unionByName(
        control_packets.withColumn("plane", plane), allowMissingColumns=True)
    return both.withColumn("bucket_start", F.timestamp_micros(bucket_start_us("collectiontime")))


def bucket_report(filed: DataFrame) -> DataFrame:
    """One row per plane, box and five-minute bucket: packets, bytes, first and last time."""
    return filed.groupBy("plane", "measurementboxname", "bucket_start").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("databytes").cast("bigint").alias("bytes"),
        F.min("collectiontime").alias("first_time"),
        F.max("collectiontime").alias("last_time"),
    )


def file_bucket_us(capture_file: Column) -> Column:
    """Epoch microseconds of the ``yyyyMMdd-HHmm`` stamp in a capture file name (UTC)."""
    stamp = F.regexp_extract(capture_file, r"(\d{8}-\d{4})", 1)
    ts = parse_utc(F.nullif(stamp, F.lit("")), "yyyyMMdd-HHmm")
    return F.unix_micros(ts)


def late_capture_report(*packet_tables: DataFrame) -> DataFrame:
    """Per capture file: rows, rows older than the file's bucket, the greatest
    lateness in seconds and the time span."""
    rows = reduce(
        DataFrame.unionByName, [t.select("capture_file", "collectiontime") for t in packet_tables]
    ).withColumn("_bucket", file_bucket_us(F.col("capture_file")))
    late = F.col("collectiontime") < F.col("_bucket")
    return rows.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        (F.max(F.when(late, F.col("_bucket") - F.col("collectiontime"))) / F.lit(1e6)).alias("max_lateness_s"),
        F.timestamp_micros(F.min("collectiontime")).alias("min_time"),
        F.timestamp_micros(F.max("collectiontime")).alias("max_time"),
    )


def packets_to_points(packets: DataFrame) -> DataFrame:
    """One time-series point per packet: tags host, src, dst, sport, dport, vlan
    (absent when null) and fields length, ipversion, protocol, window."""
    tags = F.map_filter(
        F.create_map(
            F.lit("host"), F.col("measurementboxname"),
            F.lit("src"), F.col("src_vm_ip"),
            F.lit("dst"), F.col("dest_vm_ip"),
            F.lit("sport"), F.col("src_vm_port").cast("string"),
            F.lit("dport"), F.col("dest_vm_port").cast("string"),
            F.lit("vlan"), F.col("vlan").cast("string"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return packets.select(
        F.timestamp_micros("collectiontime").alias("time"),
        F.lit("packet").alias("measurement"),
        tags.alias("tags"),
        F.col("databytes").alias("length"),
        "ipversion",
        "protocol",
        F.col("tcp_window_size").alias("window"),
    )
