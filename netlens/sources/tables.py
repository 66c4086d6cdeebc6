"""Readers for the landed telemetry tables and for earlier stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (column pruning and
    predicate pushdown reach the Parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load an earlier stage's output (written by ``sinks.write_stage``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_lines(spark: SparkSession, path: str, file_col: str = "file") -> DataFrame:
    """Text files under ``path`` as ``(file, line_no, line)`` rows.

    Line numbers follow each file's order: ids grow with the read position,
    and the rank inside a file (one file per group) turns them into 1-based
    line numbers.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.input_file_name().alias("_path"), F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    names = raw.withColumn(file_col, F.regexp_extract("_path", r"([^/]+/[^/]+/[^/]+)$", 1))
    ranked = names.withColumn("line_no", F.row_number().over(Window.partitionBy("_path").orderBy("_pos")))
    return ranked.select(file_col, F.col("line_no").cast("int").alias("line_no"), "line")
