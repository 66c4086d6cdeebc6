"""Each board against frames worked out by hand; the frames are made up for the test."""

from __future__ import annotations

import struct

import pytest

from netlens.operators.boards import BOARDS, top_boards
from netlens.sources.schemas import TABLES

A, B = bytes([10, 0, 0, 1]), bytes([10, 0, 0, 2])
A6, B6 = bytes.fromhex("20010db8" + "00" * 11 + "01"), bytes.fromhex("20010db8" + "00" * 11 + "02")


def ethernet(kind, payload, to=b"\x02" * 6, tag=b""):
    return to + bytes.fromhex("a0b0c0000001") + tag + struct.pack(">H", kind) + payload


def ip4(proto, payload, source=A, to=B, options=b"", fragment=0):
    return struct.pack(">BBHHHBBH4s4s", 0x45 + len(options) // 4, 0, 20 + len(options) + len(payload), 1, fragment, 64, proto, 0,
                       source, to) + options + payload


def ip6(proto, payload):
    return struct.pack(">IHBB16s16s", 6 << 28, len(payload), proto, 64, A6, B6) + payload


def udp(source, to, payload=b""):
    return struct.pack(">HHHH", source, to, 8 + len(payload), 0) + payload


def tcp(to, flags):
    return struct.pack(">HHIIBBHHH", 999, to, 1, 1, 0x50, flags, 64, 0, 0)


def dns(answer, name=b"\x03Www\x07example\x03org\x00"):
    return struct.pack(">HHHHHH", 7, 0x8000 * answer, 1, 0, 0, 0) + name + b"\x00\x01\x00\x01"


def unreachable(kind, code, lost):
    return struct.pack(">BBHI", kind, code, 0, 0) + lost


def arp(operation):
    return struct.pack(">HHBBH6s4s6s4s", 1, 0x0800, 6, 4, operation, b"\x01" * 6, A, b"\x00" * 6, B)


v4, v6 = 0x0800, 0x86DD
a6, b6 = "2001:db8:0:0:0:0:0:1", "2001:db8:0:0:0:0:0:2"
LOST = ip4(17, udp(5, 161), to=bytes([192, 0, 2, 9]), options=b"\x01" * 4)
VLAN = b"\x81\x00\x00\x64"
CASES = [
    (ethernet(v4, ip4(1, b"")), ["10.0.0.1"]),
    (ethernet(v4, ip4(1, b""), tag=VLAN), ["10.0.0.2"]),
    (ethernet(v4, ip4(1, b"", options=b"\x01" * 8)), ["10.0.0.1", "10.0.0.2"]),
    (ethernet(v6, ip6(59, b"")), [a6]),
    (ethernet(v6, ip6(59, b"")), [b6]),
    (ethernet(v6, ip6(59, b"")), [a6, b6]),
    (ethernet(0x88CC, b""), ["A0B0C0000001", "A0B0C0"]),
    (ethernet(0x88CC, b"", to=b"\xff" * 6), ["A0B0C0000001", "A0B0C0"]),
    (ethernet(v4, ip4(6, tcp(443, 0x02))), ["10.0.0.1", "10.0.0.2", "443"]),
    (ethernet(0x0806, arp(1)), ["10.0.0.1"]),
    (ethernet(v4, ip4(17, udp(999, 53, dns(False)))), ["www.example.org"]),
    (ethernet(v6, ip6(17, udp(999, 53, dns(False)))), [a6]),
    (ethernet(v4, ip4(17, udp(53, 999, dns(True)))), ["10.0.0.1"]),
    (ethernet(v4, ip4(1, unreachable(3, 3, LOST))), ["10.0.0.2", "UDP_161"]),
    (ethernet(v4, ip4(1, unreachable(3, 2, LOST))), ["10.0.0.2", "17"]),
    (ethernet(v4, ip4(1, unreachable(3, 1, LOST))), ["10.0.0.2", "192.0.2.9"]),
    (ethernet(v6, ip6(58, unreachable(1, 0, ip6(6, tcp(80, 2))))), [b6, b6]),
    (ethernet(v4, ip4(17, udp(999, 4789, b"\x08\0\0\0\x01\x02\x03\0"))), ["66051"]),
    (ethernet(v4, ip4(47, b"\x20\x00\x65\x58\x01\x02\x03\x09")), ["66051"]),
    (ethernet(v4, ip4(17, udp(999, 6081, b"\0\0\x65\x58\x01\x02\x03\0"))), ["66051"]),
]
#: Frames that look alike but must not count: (boards by place, frame).
OTHERS = [
    ({7}, ethernet(0x88CC, b"")), ({8}, ethernet(v4, ip4(6, tcp(443, 0x10)))), ({8}, ethernet(v4, ip4(6, tcp(443, 2), fragment=9))),
    ({9}, ethernet(0x0806, arp(2))), ({10}, ethernet(v4, ip4(17, udp(999, 53, dns(False, b"\x03ww"))))),
    ({10, 11, 12}, ethernet(v4, ip4(17, udp(999, 54, dns(False))))), ({11}, ethernet(v4, ip4(17, udp(53, 999, dns(True))))),
    ({13, 14, 15, 16}, ethernet(v4, ip4(1, unreachable(8, 3, LOST)))), ({18}, ethernet(v4, ip4(47, b"\0\0\x65\x58\x01\x02\x03\x09"))),
    (set(range(20)), b""), (set(range(20)), ethernet(v4, b"")[:11]),
]


def boards_of(spark, frames):
    rows = [(minute * 60_000_000 + at, box, "172.16.0.1", bytearray(frame)) for at, (minute, box, frame) in enumerate(frames)]
    found = top_boards(spark.createDataFrame(rows, TABLES["captured_frames"]).repartition(3)).collect()
    places = {(b.category, b.protocol, b.title): i for i, b in enumerate(BOARDS)}
    rows = [(r, places[r.category, r.protocol, r.title]) for r in found]
    return sorted((r.window_start.minute, place, r["rank"], [r["keys"][k] for k in BOARDS[place].keys], r.value)
                  for r, place in rows)


def test_every_board_reads_its_frame(spark):
    found = boards_of(spark, [(i, "box", frame) for i, (frame, _) in enumerate(CASES)])
    for place, (frame, keys) in enumerate(CASES):
        value = len(frame) * 8 / 60 if BOARDS[place].value == "bps" else 1 / 60
        assert [(k, pytest.approx(v)) for minute, board, _, k, v in found if minute == board == place] == [(keys, value)]


def test_other_frames_do_not_count(spark):
    found = boards_of(spark, [(i, "box", frame) for i, (_, frame) in enumerate(OTHERS)])
    assert not [(minute, board) for minute, board, *_ in found if board in OTHERS[minute][0]]


def test_largest_reading_of_a_box_counts_and_twenty_flows_are_kept(spark):
    def frame(source):
        return ethernet(0x0806, arp(1).replace(A, bytes([10, 0, 0, source])))

    frames = [(0, "a", frame(9))] * 3 + [(0, "b", frame(9))] * 2 + [(0, "a", frame(s)) for s in range(20, 50)]
    found = [row[2:] for row in boards_of(spark, frames) if row[1] == 9]
    assert found == [(1, ["10.0.0.9"], 3 / 60)] + [(rank, [f"10.0.0.{18 + rank}"], 1 / 60) for rank in range(2, 21)]
