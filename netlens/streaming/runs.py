"""Where streaming runs keep their state, and how a landed table is read as a stream.

Run folders live under the session's shared checkpoint folder
(``spark.checkpoint.dir``); each run takes a fresh sub-folder, so nothing is
ever cleared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.session import ensure_checkpoint_dir
from netlens.sources.schemas import TABLES


@dataclass
class StreamOutput:
    """Where a streaming job writes: its result table, side tables and checkpoint."""

    folder: str

    @property
    def result(self) -> str:
        return f"{self.folder}/result"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def side(self, name: str) -> str:
        return f"{self.folder}/{name}"


def gathered(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` with those of one partition in few tasks, so that a write has a file or two a partition, not one a task."""
    return rows.hint("rebalance", *map(F.col, by))


def replace_partitions(rows: DataFrame, path: str, *by: str, format: str = "parquet") -> None:
    """Write ``rows``, replacing exactly the partitions they fall into, whatever the session's setting."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(format).save(path)


def start_stream(rows: DataFrame, each: Callable[[DataFrame, int], None], out: StreamOutput, available_now: bool = True,
                 mode: str = "append") -> StreamingQuery:
    """Run ``each(batch, batch_id)`` on what is there now, or every minute, going on where the last run stopped."""
    w = rows.writeStream.outputMode(mode).option("checkpointLocation", out.checkpoint).foreachBatch(each)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def checkpoint_root(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (conf or ensure_checkpoint_dir(spark)).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/netlens-runs/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table (or a folder of its files) as a file stream with the declared schema."""
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Files of one table arriving in a folder, as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
