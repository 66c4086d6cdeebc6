"""Exports of document collections and search indexes: one JSON document per line, rows under ``_source``.

Nothing is guessed and nothing is lost: integers stay exact over 64 bits, doubles to the last bit, NaN and
infinities included, text keeps every character, and a member that is missing is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from netlens.functions.timefn import rfc3339_ts

TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
BROKEN = "_broken"


def to_documents(rows: DataFrame) -> DataFrame:
    """(value) one document for each row; null columns are left out, times are RFC 3339 in UTC."""
    source = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    return rows.select(F.to_json(F.struct(source.alias("_source")), TIMES).alias("value"))


def from_documents(lines: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of export lines (value).

    A document's members become the columns of ``schema``; others are ignored.  A line is rejected with a
    reason when it is no document or when a value does not fit its column: a fraction or a text for an
    integer, a number for a text, a time without a zone.  Blank lines are skipped.
    """
    text = [f for f in schema if isinstance(f.dataType, (StringType, TimestampType))]
    declared = StructType([StructField(f.name, StringType() if f in text else f.dataType) for f in schema])
    document = StructType([StructField("_source", declared), StructField(BROKEN, StringType())])
    parsed = lines.filter(F.trim("value") != "").select(
        "value", F.from_json("value", document, {"columnNameOfCorruptRecord": BROKEN}).alias("d"),
        F.try_parse_json("value").alias("v"))

    def value(field: StructField) -> Column:
        found = F.col("d._source").getField(field.name)
        return rfc3339_ts(found) if isinstance(field.dataType, TimestampType) else found

    reason = F.when(F.col("v").isNull(), F.lit("not JSON")).when(F.col("d._source").isNull(), F.lit("no _source"))
    for field in text:
        kind = F.schema_of_variant(F.try_variant_get("v", f"$._source['{field.name}']", "variant"))
        wrong = ~kind.isin("STRING", "VOID")
        if isinstance(field.dataType, TimestampType):
            wrong |= F.col("d._source").getField(field.name).isNotNull() & value(field).isNull()
        reason = reason.when(wrong, F.lit(f"does not fit: {field.name}"))
    reason = reason.when(F.col(f"d.{BROKEN}").isNotNull(), F.lit("a number does not fit"))
    checked = parsed.withColumn("reason", reason)
    rows = checked.filter("reason is null").select(*(value(f).alias(f.name) for f in schema))
    return rows, checked.filter("reason is not null").select("value", "reason")


def load_documents(spark: SparkSession, path: str, schema: StructType, rejects: str) -> DataFrame:
    """The rows of the export at ``path``; lines that do not fit are filed at ``rejects`` with a reason."""
    rows, rejected = from_documents(spark.read.text(path), schema)
    rejected.write.mode("overwrite").parquet(rejects)
    return rows
