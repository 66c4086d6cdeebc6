"""The landed tables as DuckDB views, and a bag comparison of two result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "data_packets", "control_packets", "capture_lines", "captured_frames", "telemetry_messages",
    "host_samples", "vm_samples", "latency_probes", "device_polls", "instances", "boxes", "config_files",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, columns, digits=6):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def assert_same_bag(df, con, sql, columns=None, digits=6):
    columns = columns or df.columns
    a = spark_rows(df, columns, digits)
    b = duck_rows(con, sql, columns, digits)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:3]}"
    )
