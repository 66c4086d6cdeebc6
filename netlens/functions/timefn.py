"""RFC 3339 timestamps with up to nine fraction digits.

Spark timestamps hold microseconds, so the exact epoch nanoseconds are built
from the whole seconds and the fraction right-padded to nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RFC3339 = r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$"


def _parts(text: Column) -> tuple[Column, Column, Column]:
    ok = text.rlike(RFC3339)
    base = F.concat(
        F.regexp_extract(text, RFC3339, 1), F.lit("T"), F.regexp_extract(text, RFC3339, 2),
        F.upper(F.regexp_extract(text, RFC3339, 4)),
    )
    secs_ts = F.when(ok, F.try_to_timestamp(base, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    frac = F.rpad(F.regexp_extract(text, RFC3339, 3), 9, "0")
    return ok, secs_ts, frac


def rfc3339_ns(text: Column) -> Column:
    """Exact epoch nanoseconds of an RFC 3339 text with a zone; null when invalid."""
    _, secs_ts, frac = _parts(text)
    return F.unix_seconds(secs_ts) * F.lit(1_000_000_000) + frac.cast("bigint")


def rfc3339_ts(text: Column) -> Column:
    """Timestamp (microseconds, fraction truncated) of an RFC 3339 text; null when invalid."""
    _, secs_ts, frac = _parts(text)
    micros = F.unix_seconds(secs_ts) * F.lit(1_000_000) + F.substring(frac, 1, 6).cast("bigint")
    return F.timestamp_micros(micros)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse zone-less text as UTC (not the session zone); null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern + "XXX"))
