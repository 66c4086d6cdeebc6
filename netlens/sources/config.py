"""Parsers for the configuration and tag files.

Every file arrives as rows ``(file, line_no, line)``; parsing stays in Spark
so the same code serves a folder of files read with ``read.text``.  The files
are small and their size does not grow with the telemetry, which is what makes
broadcasting the parsed tables safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import field, is_json_object, to_double, to_int, trimmed_split


def config_lines(config: DataFrame, name: str) -> DataFrame:
    """Lines of one file, trailing CR/spaces removed, empty lines dropped."""
    return (
        config.filter((F.col("file") == name) | F.col("file").startswith(name + "."))
        .select("file", "line_no", F.trim(F.regexp_replace("line", "\r$", "")).alias("line"))
        .filter(F.col("line") != "")
    )


def _csv(config: DataFrame, name: str, header: bool = False) -> DataFrame:
    lines = config_lines(config, name)
    if header:
        lines = _without_header(lines)
    return lines.withColumn("parts", trimmed_split("line"))


def _without_header(lines: DataFrame) -> DataFrame:
    """Drop each file's first non-empty line (its header)."""
    first = F.min("line_no").over(Window.partitionBy("file"))
    return lines.withColumn("_first", first).filter(F.col("line_no") != F.col("_first")).drop("_first")


def tenant_tags(config: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Distinct tenant tags (vlanid int, tenantid, tenantname, subnet); lines
    without an integer VLAN are dropped."""
    t = _csv(config, "tenant_tags.csv").select(
        "line_no",
        to_int(field(F.col("parts"), 0)).alias("vlanid"),
        field(F.col("parts"), 1).alias("tenantid"),
        field(F.col("parts"), 2).alias("tenantname"),
        field(F.col("parts"), 3).alias("subnet"),
    ).filter(F.col("vlanid").isNotNull())
    if keep_line_no:
        return t
    return t.drop("line_no").distinct()


def app_rules(config: DataFrame) -> DataFrame:
    """Distinct application rules (protocolid, tagids, appport, tenantids)."""
    return _csv(config, "app_rules.csv").select(
        to_int(field(F.col("parts"), 0)).alias("protocolid"),
        to_int(field(F.col("parts"), 1)).alias("tagids"),
        to_int(field(F.col("parts"), 2)).alias("appport"),
        field(F.col("parts"), 3).alias("tenantids"),
    ).distinct()


def app_names(config: DataFrame) -> DataFrame:
    """Distinct application names (tagid, appclassids, appclassname, appids, appname)."""
    return _csv(config, "app_names.csv").select(
        to_int(field(F.col("parts"), 0)).alias("tagid"),
        to_int(field(F.col("parts"), 1)).alias("appclassids"),
        field(F.col("parts"), 2).alias("appclassname"),
        to_int(field(F.col("parts"), 3)).alias("appids"),
        field(F.col("parts"), 4).alias("appname"),
    ).distinct()


def blacklist(config: DataFrame) -> DataFrame:
    """Distinct listed addresses (ipaddress)."""
    return config_lines(config, "blacklist.csv").select(F.col("line").alias("ipaddress")).distinct()


def thresholds(config: DataFrame) -> DataFrame:
    """Threshold rows (metric, limit double) from the headed thresholds file."""
    return (
        _csv(config, "thresholds.csv", header=True)
        .select(field(F.col("parts"), 0).alias("metric"), to_double(field(F.col("parts"), 1)).alias("limit"))
        .filter(F.col("limit").isNotNull())
    )


def metric_registry(config: DataFrame) -> DataFrame:
    """Metric type registry (line_no, namespace, match, type).  The pattern may
    itself hold commas, so the last two fields are split off from the right."""
    lines = _without_header(config_lines(config, "metric_registry.csv"))
    pat = r"^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$"
    return lines.select(
        "line_no",
        F.trim(F.regexp_extract("line", pat, 1)).alias("namespace"),
        F.lower(F.regexp_extract("line", pat, 2)).alias("match"),
        F.lower(F.regexp_extract("line", pat, 3)).alias("type"),
    ).filter(F.col("namespace") != "")


_JSONL = {
    "backbones": "mainID string, name string",
    "int_networks": "intID string, mainID string, name string",
    "rens": "RENID string, intID string, name string",
    "sites": "siteID string, RENID string, name string",
    "expected_bridges": "type string, bridge string, topologyorder int",
    "controllers": (
        "controllerIP string, controllerName string, controllerType string, "
        "controllerStatus string, controllerSoftware string"
    ),
}


def jsonl(config: DataFrame, name: str) -> DataFrame:
    """Parse one JSON-lines inventory file with its declared schema; unparseable lines are skipped."""
    ddl = _JSONL[name]
    lines = config_lines(config, name).filter(is_json_object(F.col("line")))
    return lines.select("line_no", F.from_json("line", ddl).alias("j")).select("line_no", "j.*")


def distinct_jsonl(config: DataFrame, name: str) -> DataFrame:
    return jsonl(config, name).drop("line_no").distinct()
