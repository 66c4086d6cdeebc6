"""Top flows of captured Ethernet frames for many flow definitions at once.

A board names the header fields that make up a flow, what is measured, and which frames count.  Every frame
is decoded once and gives one row for each board it takes part in, so a single scan and one aggregation
serve all boards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.bytes import dotted, header_bytes, high_nibble, low_nibble, uint8, uint16
from netlens.functions.columns import window_start_of_micros
from netlens.operators.sampled import top_n_per_group

#: Longest header chain up to the end of a DNS question's name.
HEADER_BYTES = 384


@dataclass(frozen=True)
class Board:
    """``keys`` are fields of ``frame_fields``; ``value`` is bps, or a number of frames per second by its name."""

    category: str
    protocol: str
    title: str
    keys: tuple[str, ...]
    value: str
    only: str = "true"


#: The standard boards: what a flow is, what is measured, and which frames count.
BOARDS = [
    Board("Traffic", "IP", "Sources", ("ipsource",), "bps"),
    Board("Traffic", "IP", "Destinations", ("ipdestination",), "bps"),
    Board("Traffic", "IP", "Source-Destination pairs", ("ipsource", "ipdestination"), "bps"),
    Board("Traffic", "IPv6", "Sources", ("ip6source",), "bps"),
    Board("Traffic", "IPv6", "Destinations", ("ip6destination",), "bps"),
    Board("Traffic", "IPv6", "Source-Destination pairs", ("ip6source", "ip6destination"), "bps"),
    Board("Traffic", "Ethernet", "Sources", ("macsource", "oui"), "frames"),
    Board("Traffic", "Ethernet", "Sources of broadcasts", ("macsource", "oui"), "frames", "macdestination = 'FFFFFFFFFFFF'"),
    Board("Security", "TCP", "Connection attempts", ("ipsource", "ipdestination", "tcpdestinationport"), "frames", "tcpsyn"),
    Board("Security", "ARP", "Source of requests", ("arpipsender",), "requests", "arpoperation = 1"),
    Board("Security", "DNS", "Requested domains", ("dnsqname",), "requests"),
    Board("Security", "DNS", "Clients", ("source",), "requests", "not dnsqr"),
    Board("Security", "DNS", "Servers", ("source",), "requests", "dnsqr"),
    Board("Security", "ICMP", "Unreachable ports", ("destination", "icmpunreachableport"), "fps"),
    Board("Security", "ICMP", "Unreachable protocols", ("destination", "icmpunreachableprotocol"), "fps"),
    Board("Security", "ICMP", "Unreachable hosts", ("destination", "icmpunreachablehost"), "fps"),
    Board("Security", "ICMP", "Unreachable networks", ("destination", "icmpunreachablenet"), "fps"),
    Board("Virtualization", "VxLAN", "Tenant VNI", ("vni",), "bps"),
    Board("Virtualization", "NVGRE", "Tenant VSID", ("grevsid",), "bps"),
    Board("Virtualization", "Geneve", "Tenant VNI", ("genevevni",), "bps"),
]


def uint24(b: Column, at: Column) -> Column:
    return uint8(b, at) * 65536 + uint16(b, at + 1)


def ipv6(b: Column, at: Column) -> Column:
    """The IPv6 address at ``at``: eight hexadecimal groups without leading zeros; null past the end."""
    groups = [F.lower(F.hex(uint16(b, at + 2 * i))) for i in range(8)]
    return F.when(uint8(b, at + 15).isNotNull(), F.concat_ws(":", *groups))


def dns_name(b: Column, at: Column) -> Column:
    """The name at ``at`` in lower case; null when it is cut off or compressed."""

    def state(left, name, ended) -> Column:
        return F.struct(left.cast("int").alias("left"), name.alias("name"), F.lit(ended).alias("ended"))

    def read(s: Column, byte: Column) -> Column:
        in_label = state(s["left"] - 1, F.concat(s["name"], F.char(byte)), False)
        next_label = state(byte, F.when(s["name"] == "", "").otherwise(F.concat(s["name"], F.lit("."))), False)
        return (F.when(s["ended"] | (s["left"] < 0), s).when(s["left"] > 0, in_label)
                .when(byte == 0, state(F.lit(0), s["name"], True)).when(byte < 64, next_label)
                .otherwise(state(F.lit(-1), s["name"], False)))

    end = F.aggregate(F.slice(b, at + 1, 255), state(F.lit(0), F.lit(""), False), read)
    return F.when(end["ended"], F.lower(end["name"]))


def frame_fields(frames: DataFrame) -> DataFrame:
    """``frames`` with the header fields that boards are made of; null where a frame does not have one.

    Reads Ethernet with one 802.1Q tag at most, IPv4 with options, IPv6 without extension headers, TCP, UDP,
    ICMP, ARP, DNS over UDP, VXLAN, NVGRE and Geneve.  Later fragments have no fields beyond the IP header.
    """
    b = F.col("_b")
    f = frames.withColumn("_b", header_bytes(F.col("frame"), HEADER_BYTES))
    tagged = uint16(b, 12) == 0x8100
    f = f.withColumns({"_type": F.when(tagged, uint16(b, 16)).otherwise(uint16(b, 12)),
                       "_ip": F.when(tagged, 18).otherwise(14)})
    ip, version = F.col("_ip"), high_nibble(uint8(b, F.col("_ip")))
    f = f.withColumns({"_v4": (F.col("_type") == 0x0800) & (version == 4), "_v6": (F.col("_type") == 0x86DD) & (version == 6)})
    v4, v6 = F.col("_v4"), F.col("_v6")
    first = uint16(b, ip + 6).bitwiseAND(F.lit(0x1FFF)) == 0
    f = f.withColumns({"_proto": F.when(v4, uint8(b, ip + 9)).when(v6, uint8(b, ip + 6)),
                       "_at": F.when(v4 & first, ip + low_nibble(uint8(b, ip)) * 4).when(v6, ip + 40)})
    proto, at = F.col("_proto"), F.col("_at")
    to_port, from_port = uint16(b, at + 2), uint16(b, at)
    udp, arp = proto == 17, (F.col("_type") == 0x0806) & (uint16(b, ip + 2) == 0x0800)
    dns = udp & ((to_port == 53) | (from_port == 53)) & (uint16(b, at + 12) > 0)
    inner4, inner6 = v4 & (proto == 1) & (uint8(b, at) == 3), v6 & (proto == 58) & (uint8(b, at) == 1)
    code, lost = uint8(b, at + 1), at + 8
    lost_proto = F.when(inner4, uint8(b, lost + 9)).when(inner6, uint8(b, lost + 6))
    lost_port = F.when(inner4, uint16(b, lost + low_nibble(uint8(b, lost)) * 4 + 2)).when(inner6, uint16(b, lost + 42))
    lost_host = F.when(inner4, dotted(b, lost + 16)).when(inner6, ipv6(b, lost + 24))
    flags = uint16(b, at)
    keyed = (proto == 47) & (uint16(b, at + 2) == 0x6558) & (flags.bitwiseAND(F.lit(0x2000)) != 0)
    key = at + 4 + F.when(flags.bitwiseAND(F.lit(0x8000)) != 0, 4).otherwise(0)
    f = f.withColumns({
        "macdestination": F.when(uint8(b, 5).isNotNull(), F.hex(F.substring("frame", 1, 6))),
        "macsource": F.when(uint8(b, 11).isNotNull(), F.hex(F.substring("frame", 7, 6))),
        "ipsource": F.when(v4, dotted(b, ip + 12)), "ipdestination": F.when(v4, dotted(b, ip + 16)),
        "ip6source": F.when(v6, ipv6(b, ip + 8)), "ip6destination": F.when(v6, ipv6(b, ip + 24)),
        "tcpdestinationport": F.when(proto == 6, to_port),
        "tcpsyn": F.when(proto == 6, uint8(b, at + 13).bitwiseAND(F.lit(2)) != 0),
        "arpoperation": F.when(arp, uint16(b, ip + 6)), "arpipsender": F.when(arp, dotted(b, ip + 14)),
        "dnsqr": F.when(dns, uint8(b, at + 10) >= 128), "dnsqname": F.when(dns, dns_name(b, at + 20)),
        "icmpunreachablenet": F.when((inner4 | inner6) & (code == 0), lost_host),
        "icmpunreachablehost": F.when((inner4 & (code == 1)) | (inner6 & (code == 3)), lost_host),
        "icmpunreachableprotocol": F.when(inner4 & (code == 2), lost_proto),
        "icmpunreachableport": F.when((inner4 & (code == 3)) | (inner6 & (code == 4)), F.concat_ws(
            "_", F.when(lost_proto == 6, "TCP").when(lost_proto == 17, "UDP").otherwise(lost_proto.cast("string")), lost_port)),
        "vni": F.when(udp & (to_port == 4789), uint24(b, at + 12)),
        "genevevni": F.when(udp & (to_port == 6081), uint24(b, at + 12)),
        "grevsid": F.when(keyed, uint24(b, key)),
    })
    return f.withColumns({"oui": F.substring("macsource", 1, 6), "source": F.coalesce("ipsource", "ip6source"),
                          "destination": F.coalesce("ipdestination", "ip6destination")}).drop("_b", "_type", "_ip", "_v4", "_v6", "_proto", "_at")


def top_boards(frames: DataFrame, boards: list[Board] = BOARDS, n: int = 20, least: float = 0.01,
               window_seconds: int = 60) -> DataFrame:
    """The ``n`` largest flows of each board and window: category, protocol, title, rank, keys (a map), value.

    A flow's value is the greatest that one capture box saw, in bits or frames per second over the window.
    A frame counts for a board when it has all of the board's keys.  Equal flows are ranked by their keys.
    """
    entries = []
    for number, board in enumerate(boards):
        keys = [F.col(k).cast("string") for k in board.keys]
        amount = F.octet_length("frame") * 8 if board.value == "bps" else F.lit(1)
        whole = F.expr(board.only)
        for key in keys:
            whole &= key.isNotNull()
        entries.append(F.when(whole, F.struct(F.lit(number).alias("board"), F.array(*keys).alias("flow"),
                                              amount.cast("long").alias("amount"))))
    seen = frame_fields(frames).select(
        window_start_of_micros("collectiontime", window_seconds * 1_000_000).alias("window_start"), "measurementboxname",
        F.explode(F.array_compact(F.array(*entries))).alias("entry")).select("window_start", "measurementboxname", "entry.*")
    rates = seen.groupBy("window_start", "board", "flow", "measurementboxname").agg(
        (F.sum("amount") / window_seconds).alias("value"))
    flows = rates.groupBy("window_start", "board", "flow").agg(F.max("value").alias("value")).filter(F.col("value") >= least)
    top = top_n_per_group(flows, ["window_start", "board"], [F.desc("value"), F.asc("flow")], n, ["flow"])

    def of_board(values) -> Column:
        return F.element_at(F.array(*values), F.col("board") + 1)

    names = of_board([F.array(*map(F.lit, board.keys)) for board in boards])
    return top.select(
        "window_start", *(of_board([F.lit(getattr(board, part)) for board in boards]).alias(part)
                          for part in ("category", "protocol", "title")),
        "rank", F.map_from_arrays(names, "flow").alias("keys"), "value",
        of_board([F.lit(board.value) for board in boards]).alias("unit"))
