"""Filtering and decoding of captured Ethernet frames into packet rows.

Offsets follow RFC 791 (IPv4, header length from IHL), RFC 768 (UDP),
RFC 793 (TCP, header length from the data offset), RFC 7348 (VXLAN) and
IEEE 802.1Q (inner VLAN tag).  Everything is a column expression over the
frame's hex text, so decoding runs inside whole-stage code generation with
no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.bytes import dotted, header_bytes, high_nibble, low_nibble, uint8, uint16

ETH_HEADER = 14
VXLAN_PORT = 4789
MIN_PAYLOAD = 7
ICMP, TCP, UDP = 1, 6, 17


def _with_ip_fields(frames: DataFrame) -> DataFrame:
    """Add helper columns: header bytes, length, EtherType, IP version, IHL, protocol,
    total length, the L4 offset and the L4 header length."""
    f = frames.withColumn("_b", header_bytes(F.col("frame"))).withColumn("_len", F.octet_length("frame"))
    b = F.col("_b")
    vihl = uint8(b, ETH_HEADER)
    f = (
        f.withColumn("_etype", uint16(b, 12))
        .withColumn("_ver", high_nibble(vihl))
        .withColumn("_ihl", low_nibble(vihl) * 4)
        .withColumn("_proto", uint8(b, ETH_HEADER + 9))
        .withColumn("_iplen", uint16(b, ETH_HEADER + 2))
    )
    l4 = F.lit(ETH_HEADER) + F.col("_ihl")
    f = f.withColumn("_l4", l4)
    tcp_hlen = high_nibble(uint8(b, F.col("_l4") + 12)) * 4
    f = f.withColumn(
        "_l4hlen",
        F.when(F.col("_proto") == TCP, tcp_hlen).when(F.col("_proto").isin(ICMP, UDP), F.lit(8)),
    )
    return f


def _ipv4(f: DataFrame) -> Column:
    return (F.col("_etype") == 0x0800) & (F.col("_ver") == 4)


def _payload_ok(min_payload: int) -> Column:
    ip_end = F.least(F.lit(ETH_HEADER) + F.col("_iplen"), F.col("_len"))
    hdr_end = F.col("_l4") + F.col("_l4hlen")
    return (hdr_end <= F.col("_len")) & (ip_end - hdr_end >= min_payload)


def _drop_helpers(f: DataFrame) -> DataFrame:
    return f.drop(*[c for c in f.columns if c.startswith("_")])


def filter_ip_frames(frames: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """IPv4 frames with protocol ICMP, TCP or UDP whose IP and protocol headers
    are inside the frame and which carry at least ``min_payload`` bytes after
    them (payload counted from the IP total length, capped at the frame end)."""
    f = _with_ip_fields(frames)
    keep = _ipv4(f) & F.col("_proto").isin(ICMP, TCP, UDP) & (F.col("_l4") <= F.col("_len")) & _payload_ok(min_payload)
    return _drop_helpers(f.filter(F.coalesce(keep, F.lit(False))))


def filter_vxlan_frames(frames: DataFrame) -> DataFrame:
    """IPv4 UDP frames whose UDP header lies inside the frame with destination port 4789."""
    f = _with_ip_fields(frames)
    dport = uint16(F.col("_b"), F.col("_l4") + 2)
    keep = _ipv4(f) & (F.col("_proto") == UDP) & (F.col("_l4") + 8 <= F.col("_len")) & (dport == VXLAN_PORT)
    return _drop_helpers(f.filter(F.coalesce(keep, F.lit(False))))


def _ports(b: Column, proto: Column, l4: Column) -> tuple[Column, Column, Column]:
    sport = F.when(proto == ICMP, F.lit(-1)).when(proto.isin(TCP, UDP), uint16(b, l4))
    dport = F.when(proto == ICMP, F.lit(-1)).when(proto.isin(TCP, UDP), uint16(b, l4 + 2))
    window = F.when(proto == TCP, uint16(b, l4 + 14)).when(proto.isNotNull(), F.lit(0))
    return sport.cast("int"), dport.cast("int"), window.cast("int")


def decode_ip_frames(kept: DataFrame, plane: str) -> DataFrame:
    """Kept IPv4 frames -> control/management packet rows for ``plane`` ('0' or '1')."""
    f = _with_ip_fields(kept)
    b = F.col("_b")
    sport, dport, window = _ports(b, F.col("_proto"), F.col("_l4"))
    return f.select(
        "collectiontime",
        F.lit(plane).alias("net_plane"),
        "measurementboxname",
        "measurementboxip",
        F.lit(4).alias("ipversion"),
        dotted(b, ETH_HEADER + 12).alias("src_host"),
        dotted(b, ETH_HEADER + 16).alias("dest_host"),
        sport.alias("src_host_port"),
        dport.alias("dest_host_port"),
        F.col("_proto").cast("int").alias("protocol"),
        window.alias("tcp_window_size"),
        F.col("_iplen").cast("int").alias("databytes"),
    )


def _with_vxlan_fields(f: DataFrame) -> DataFrame:
    """Add the VXLAN, inner Ethernet and inner IPv4 helper columns."""
    b = F.col("_b")
    vx = F.col("_l4") + 8
    inner = vx + 8
    f = f.withColumn("_vx", vx).withColumn("_vni", uint8(b, vx + 4) * 65536 + uint16(b, vx + 5))
    f = f.withColumn("_ietype", uint16(b, inner + 12))
    tagged = F.col("_ietype") == 0x8100
    f = f.withColumn("_vlan", F.when(tagged, uint16(b, inner + 14).bitwiseAND(F.lit(0x0FFF))))
    f = f.withColumn("_iptype", F.when(tagged, uint16(b, inner + 16)).otherwise(F.col("_ietype")))
    f = f.withColumn("_iip", F.when(tagged, inner + 18).otherwise(inner + 14))
    ivihl = uint8(b, F.col("_iip"))
    f = f.withColumn("_iver", high_nibble(ivihl)).withColumn("_iihl", low_nibble(ivihl) * 4)
    inner_v4 = (F.col("_iptype") == 0x0800) & (F.col("_iver") == 4)
    f = f.withColumn("_iproto", F.when(inner_v4, uint8(b, F.col("_iip") + 9)))
    f = f.withColumn("_il4", F.col("_iip") + F.col("_iihl"))
    return f.withColumn("_inner_v4", F.coalesce(inner_v4, F.lit(False)))


def _vxlan_exprs(f: DataFrame) -> dict[str, Column]:
    b = F.col("_b")
    v4 = F.col("_inner_v4")
    sport, dport, window = _ports(b, F.col("_iproto"), F.col("_il4"))
    return {
        "src_host": dotted(b, ETH_HEADER + 12),
        "dest_host": dotted(b, ETH_HEADER + 16),
        "src_host_port": uint16(b, F.col("_l4")).cast("int"),
        "dest_host_port": uint16(b, F.col("_l4") + 2).cast("int"),
        "src_vm_ip": F.when(v4, dotted(b, F.col("_iip") + 12)),
        "dest_vm_ip": F.when(v4, dotted(b, F.col("_iip") + 16)),
        "src_vm_port": sport,
        "dest_vm_port": dport,
        "vni": F.col("_vni").cast("int"),
        "vlan": F.col("_vlan").cast("int"),
        "protocol": F.col("_iproto").cast("int"),
        "tcp_window_size": window,
        "databytes": F.col("_iplen").cast("int"),
    }


def decode_vxlan_frames(kept: DataFrame) -> DataFrame:
    """VXLAN frames with a whole VXLAN header -> data-plane packet rows.

    ``databytes`` is the outer IP total length; the VLAN is the 802.1Q id of
    the inner frame (null when untagged); inner fields past the frame end are null.
    """
    f = _with_vxlan_fields(_with_ip_fields(kept))
    f = f.filter(F.col("_vx") + 8 <= F.col("_len"))
    cols = [e.alias(n) for n, e in _vxlan_exprs(f).items()]
    return f.select("collectiontime", "measurementboxname", "measurementboxip", F.lit(4).alias("ipversion"), *cols)


PACKET_COLUMNS = [
    "collectiontime", "measurementboxname", "kind", "src_host", "dest_host", "src_host_port", "dest_host_port",
    "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "vni", "vlan", "protocol", "tcp_window_size",
    "databytes",
]


def frames_to_packets(frames: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """Kept frames decoded in one pass: UDP to 4789 with a whole VXLAN header is
    kind ``vxlan`` (outer tunnel and inner VM fields), other kept frames kind
    ``ip``.  VXLAN frames too short for their inner fields are dropped."""
    f = _with_ip_fields(frames)
    keep = _ipv4(f) & F.col("_proto").isin(ICMP, TCP, UDP) & (F.col("_l4") <= F.col("_len")) & _payload_ok(min_payload)
    f = f.filter(F.coalesce(keep, F.lit(False)))
    b = F.col("_b")
    is_vx = (F.col("_proto") == UDP) & (uint16(b, F.col("_l4") + 2) == VXLAN_PORT) & (
        F.col("_l4") + 16 <= F.col("_len"))
    f = _with_vxlan_fields(f.withColumn("_is_vx", F.coalesce(is_vx, F.lit(False))))
    vx = _vxlan_exprs(f)
    sport, dport, window = _ports(b, F.col("_proto"), F.col("_l4"))
    ip = {
        "src_host": dotted(b, ETH_HEADER + 12),
        "dest_host": dotted(b, ETH_HEADER + 16),
        "src_host_port": sport,
        "dest_host_port": dport,
        "src_vm_ip": F.lit(None).cast("string"),
        "dest_vm_ip": F.lit(None).cast("string"),
        "src_vm_port": F.lit(None).cast("int"),
        "dest_vm_port": F.lit(None).cast("int"),
        "vni": F.lit(None).cast("int"),
        "vlan": F.lit(None).cast("int"),
        "protocol": F.col("_proto").cast("int"),
        "tcp_window_size": window,
        "databytes": F.col("_iplen").cast("int"),
    }
    isv = F.col("_is_vx")
    out = f.select(
        "collectiontime",
        "measurementboxname",
        F.when(isv, F.lit("vxlan")).otherwise(F.lit("ip")).alias("kind"),
        *[F.when(isv, vx[c]).otherwise(ip[c]).alias(c) for c in PACKET_COLUMNS[3:]],
    )
    # A VXLAN frame needs its whole inner IPv4 header and the fields read from it.
    # Only TCP and UDP have ports; other protocols are whole without them.
    complete = F.lit(True)
    for c in ["src_vm_ip", "dest_vm_ip", "protocol"]:
        complete = complete & F.col(c).isNotNull()
    ported = F.col("src_vm_port").isNotNull() & F.col("dest_vm_port").isNotNull() & F.col("tcp_window_size").isNotNull()
    complete = complete & (~F.col("protocol").isin(6, 17) | ported)
    return out.filter((F.col("kind") == "ip") | complete)
