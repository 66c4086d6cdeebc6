"""Sinks: stage tables, document indexes, time-series points, current tables
with history, and rejects.

All writes are idempotent for what they replace: stage tables overwrite only
the partitions present in the data (dynamic partition overwrite), current
tables are replaced whole, documents take the place of those with their id.
Document stores and search indexes are reached through ``format`` and
``options`` (any Spark data source), Parquet folders otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from netlens.functions.timefn import utc_date
from netlens.session import stored
from netlens.streaming.runs import read_or_empty, replace_partitions


def write_stage(df: DataFrame, path: str, partition_by: list[str] | str = "window_start", as_of=None,
                stamp_col: str = "processing_time") -> None:
    """Replace the stage's partitions present in ``df`` (other partitions stay),
    optionally stamping every row with the run's processing time."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if as_of is not None:
        df = df.withColumn(stamp_col, F.lit(as_of).cast("timestamp"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def document_id(*cols: str):
    """Stable document id: SHA-256 of the key columns (nulls as empty text)."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256)


def write_documents(df: DataFrame, target: str, key: list[str], day: str | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Write documents with an ``_id`` derived from ``key``; a document takes the place of one with its id.

    A document store does that by itself.  A Parquet target is kept in parts by the UTC date of the
    timestamp column ``day``, which belongs to the key, or else by a hash of the id; only the parts that
    ``df`` falls into are read, merged and written again.
    """
    documents = df.withColumn("_id", document_id(*key))
    if fmt != "parquet":
        documents.write.mode("append").format(fmt).options(**(options or {})).save(target)
        return
    part = utc_date(F.col(day)).cast("string") if day else F.pmod(F.xxhash64("_id"), F.lit(64)).cast("string")
    new = stored(documents.withColumn("part", part).dropDuplicates(["_id"]), "documents")
    parts = [r.part for r in new.select("part").distinct().collect()]
    old = read_or_empty(df.sparkSession, target, new.schema).filter(F.col("part").isin(parts))
    merged = new.unionByName(old.join(new.select("_id"), "_id", "left_anti"))
    replace_partitions(stored(merged, "documents"), target, "part")


def write_points(points: DataFrame, path: str, partition_by: list[str], run_id: str) -> None:
    """Store time-series points by the given columns (e.g. database and date, or measurement family
    and date) and run.  A rerun replaces its own points; those of other runs stay."""
    write_stage(points.withColumn("run_id", F.lit(run_id)), path, [*partition_by, "run_id"])


def replace_current(current: DataFrame, path: str) -> None:
    """Replace a current table whole (an entity missing from it disappears)."""
    current.write.mode("overwrite").parquet(path)


def append_history(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``rows`` to a history; with ``partition_by`` a rerun replaces its own partitions."""
    if partition_by:
        write_stage(rows, path, partition_by)
    else:
        rows.write.mode("append").parquet(path)


def append_events(events: DataFrame, path: str, order: list[str]) -> None:
    """Add the events that the log at ``path`` lacks, with ids that go on from its greatest one."""
    log = read_or_empty(events.sparkSession, path, StructType([*events.schema, StructField("event_id", LongType())]))
    same = reduce(and_, (events[c].eqNullSafe(log[c]) for c in events.columns))
    last = log.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
    append_history(with_event_ids(events.join(log, same, "left_anti"), order, last), path)


def write_rejects(rejects: DataFrame, path: str, run_id: str) -> None:
    """Rejects of one run, in a partition of their own (a rerun replaces it)."""
    write_stage(rejects.withColumn("run_id", F.lit(run_id)), path, "run_id")


def with_event_ids(df: DataFrame, order: list[str], start_after: int = 0) -> DataFrame:
    """Increasing event ids in ``order``.  The rows are range-partitioned and
    sorted (a distributed sort), and each partition's ids lie above the
    previous partition's, so ids follow the order without a single-task
    numbering; ``start_after`` continues an existing log."""
    return df.orderBy(*order).withColumn("event_id", F.monotonically_increasing_id() + F.lit(start_after + 1))
