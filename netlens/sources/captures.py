"""Capture files and tag files read straight from folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators.captures import parse_capture_lines
from netlens.sources.tables import read_lines


def read_capture_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(packets, rejects) of every headerless capture file under ``path``
    (``<plane>/<box>/<yyyyMMdd-HHmm>.csv``).  An empty folder gives empty tables."""
    lines = read_lines(spark, path, "capture_file")
    return parse_capture_lines(lines)


def read_config_folder(spark: SparkSession, path: str) -> DataFrame:
    """Configuration and tag files under ``path`` as ``(file, line_no, line)``
    rows, the input of ``netlens.sources.config``."""
    lines = read_lines(spark, path, "_file")
    return lines.select(F.regexp_extract("_file", r"([^/]+)$", 1).alias("file"), "line_no", "line")
