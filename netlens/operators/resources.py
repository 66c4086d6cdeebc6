"""Resource-layer summaries: host and VM averages per window, underlay
latency per sliding window, host enrichment, column prefixing and stamps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.timefn import parse_utc


# (input column, output column, scale factor, decimals) of the host summary.
_GAUGES = [
    ("system", "system", 1, 2),
    ("user", "user", 1, 2),
    ("steal", "steal", 1, 2),
    ("nice", "nice", 1, 2),
    ("iowait", "iowait", 1, 2),
    ("idle", "idle", 1, 2),
    ("mem_total", "total_memory", 0.000001, 0),
    ("mem_free", "free_memory", 0.000001, 2),
    ("mem_used", "used_memory", 0.000001, 2),
    ("buffers", "buffers", 0.000001, 2),
    ("cached", "cached", 0.000001, 2),
    ("space_total", "total_disk", 0.001, 0),
    ("space_free", "free_disk", 0.001, 2),
    ("space_used", "used_disk", 0.001, 2),
]
_COUNTERS = [("bytes_sent", 2), ("bytes_recv", 2), ("packets_sent", 0), ("packets_recv", 0)]

HOST_METRICS = ["cpuload5"] + [o for _, o, _, _ in _GAUGES] + [
    f"{p}_{c}" for p in ("mgmt", "ctrl", "data") for c, _ in _COUNTERS
]
VM_METRICS = ["load5"] + [o for _, o, _, _ in _GAUGES] + [
    f"{p}_{c}" for p in ("ctrl", "data") for c, _ in _COUNTERS
]


def decimal_avg(c: str | Column) -> Column:
    """Mean of a numeric column computed in decimal arithmetic, so half-up
    rounding sees the exact mean of the recorded values."""
    x = F.col(c) if isinstance(c, str) else c
    return F.avg(x.cast("decimal(38,12)"))


def _avg(c: str, factor: float, decimals: int, name: str) -> Column:
    a = decimal_avg(c)
    if factor != 1:
        a = a * F.lit(Decimal(str(factor)))
    return F.round(a, decimals).cast("double").alias(name)


def time_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end`` (both inclusive; nulls never qualify)."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def run_range(df: DataFrame, column: str, as_of, lookback_minutes: int = 6, delay_minutes: int = 1) -> DataFrame:
    """The run's range ``[as_of - lookback, as_of - delay]`` on a timestamp column."""
    a = F.lit(as_of).cast("timestamp")
    return df.filter(
        F.col(column).between(a - F.make_interval(mins=F.lit(lookback_minutes)),
                              a - F.make_interval(mins=F.lit(delay_minutes)))
    )


def stamp(df: DataFrame, as_of, name: str = "processing_time") -> DataFrame:
    """Add the run's processing time, a parameter (never the clock)."""
    return df.withColumn(name, F.lit(as_of).cast("timestamp"))


def _windowed(samples: DataFrame, entity: str, aggs: list[Column], window_seconds: int) -> DataFrame:
    """Group by an epoch-aligned tumbling ``window`` of ``ts`` (usable with a
    watermark in a stream) and the entity."""
    w = F.window("ts", f"{window_seconds} seconds")
    g = samples.groupBy(w.alias("_w"), entity).agg(*aggs)
    return g.select(F.col("_w.start").alias("window_start"), *[c for c in g.columns if c != "_w"])


def summarize_hosts(samples: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Rounded averages per box and epoch-aligned window (nulls ignored)."""
    aggs = [_avg("load5", 1, 4, "cpuload5")] + [_avg(i, f, d, o) for i, o, f, d in _GAUGES] + [
        _avg(f"{p}_{c}", 1, d, f"{p}_{c}") for p in ("mgmt", "ctrl", "data") for c, d in _COUNTERS
    ]
    return _windowed(samples, "box", aggs, window_seconds)


def summarize_vms(samples: DataFrame, window_seconds: int = 300) -> DataFrame:
    """As ``summarize_hosts`` per VM: no management plane, ``control_*`` named ``ctrl_*``."""
    aggs = [_avg("load5", 1, 4, "load5")] + [_avg(i, f, d, o) for i, o, f, d in _GAUGES] + [
        _avg(f"{src}_{c}", 1, d, f"{dst}_{c}") for src, dst in (("control", "ctrl"), ("data", "data"))
        for c, d in _COUNTERS
    ]
    return _windowed(samples, "vmid", aggs, window_seconds)


def parse_probe_time(probe_time: Column) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` text (UTC) to a timestamp; null when it does not parse."""
    return parse_utc(probe_time, "yyyy/MM/dd HH:mm:ss")


def summarize_latency(probes: DataFrame, size_minutes: int = 10, slide_minutes: int = 5) -> DataFrame:
    """Mean latency per source, destination and sliding window (2 decimals).

    Each probe is expanded into the ``size/slide`` windows that hold it with
    Spark's sliding ``window``; windows start on epoch multiples of the slide.
    """
    p = probes.withColumn("_t", parse_probe_time(F.col("probe_time"))).filter(
        F.col("_t").isNotNull() & F.col("latency").isNotNull()
    )
    w = F.window("_t", f"{size_minutes} minutes", f"{slide_minutes} minutes")
    return (
        p.groupBy(w.alias("w"), "source", "destination")
        .agg(F.round(decimal_avg("latency"), 2).cast("double").alias("latency"), F.count("latency").alias("probes"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source",
            "destination",
            "latency",
            "probes",
        )
    )


def site_networks(sites: DataFrame, rens: DataFrame) -> DataFrame:
    """siteID -> (RENID, intID); RENID only when the REN is listed."""
    s = sites.select(F.col("siteID").alias("_site"), F.col("RENID").alias("_ren")).distinct()
    r = rens.select(F.col("RENID"), F.col("intID")).distinct()
    return s.join(r, s["_ren"] == r["RENID"], "left").select("_site", "RENID", "intID")


def enrich_hosts(summary: DataFrame, boxes: DataFrame, sites: DataFrame, rens: DataFrame,
                 box_col: str = "box") -> DataFrame:
    """Add boxtype, site and NIC names of the box, then RENID and intID of its site."""
    b = boxes.select(
        F.col("boxname").alias("_boxname"), "boxtype", "site", "nic_management", "nic_control", "nic_data"
    )
    out = summary.join(b, summary[box_col] == b["_boxname"], "left").drop("_boxname")
    nets = site_networks(sites, rens)
    return out.join(F.broadcast(nets), out["site"] == nets["_site"], "left").drop("_site")


def prefix_layer(df: DataFrame, prefix: str, metrics: list[str], id_col: str, id_name: str,
                 keep: tuple[str, ...] = ("window_start", "boxtype", "site", "RENID", "intID")) -> DataFrame:
    """Rename a summary into the integrated layout: id column renamed, metric
    columns prefixed, ``keep`` columns unchanged, everything else dropped."""
    cols = [F.col(id_col).alias(id_name)] + [F.col(m).alias(prefix + m) for m in metrics]
    return df.select(*[c for c in keep if c == "window_start" and c in df.columns], *cols,
                     *[c for c in keep if c != "window_start" and c in df.columns])
