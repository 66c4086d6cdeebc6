"""Big-endian field reads from a binary frame column.

The first ``HEADER_BYTES`` bytes of a frame are turned into an array of
unsigned byte values once per row (one lambda over the frame's hex text);
every header field is then an array lookup.  A field that reaches past the
frame's end reads as null, because the array ends where the frame does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest header chain read: outer Ethernet, IPv4 with options, UDP, VXLAN,
# inner Ethernet with an 802.1Q tag, inner IPv4 with options, TCP window.
HEADER_BYTES = 256


def header_bytes(frame: Column, limit: int = HEADER_BYTES) -> Column:
    """array<int> of the frame's first ``limit`` bytes (fewer for short frames).

    The header's hex text is split into two-character pieces in one linear
    regex pass, and each piece is read as a base-16 number.
    """
    hx = F.hex(F.substring(frame, 1, limit))
    pieces = F.split(hx, r"(?<=\G..)")
    return F.transform(F.filter(pieces, lambda h: h != ""), lambda h: F.conv(h, 16, 10).cast("int"))


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uint8(b: Column, off) -> Column:
    """Byte at ``off`` (0-based); null past the end."""
    o = _c(off)
    return F.when(o >= 0, F.try_element_at(b, o + 1))


def uint16(b: Column, off) -> Column:
    o = _c(off)
    return uint8(b, o) * 256 + uint8(b, o + 1)


def dotted(b: Column, off) -> Column:
    """Dotted-quad IPv4 address of the 4 bytes at ``off``; null past the end."""
    o = _c(off)
    parts = [uint8(b, o + i) for i in range(4)]
    return F.when(uint8(b, o + 3).isNotNull(), F.concat_ws(".", *[p.cast("string") for p in parts]))


def high_nibble(x: Column) -> Column:
    return F.shiftright(x, 4)


def low_nibble(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0x0F))
