"""Windows of a stream that a batch operator computes once they are closed.

A streaming aggregation can neither hold a flow's packets in time order, nor count the late rows of each
window, nor give its last windows up when the input ends.  So rows are staged by five-minute bucket, and a
window's buckets are read back when the watermark (the greatest event time minus a delay) has passed its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from netlens.functions.columns import FIVE_MINUTES_US, bucket_start_us
from netlens.streaming.runs import StreamOutput, gathered, read_or_empty, replace_partitions, start_stream

MINUTE_US = 60_000_000


class WindowStream:
    """Results of ``summarize(rows)``, which has a row's ``window_start``, for each window of a stream.

    ``event_us`` is a row's event time in epoch microseconds; rows without one are left out.  A window is
    ``span`` five-minute buckets long and starts at each of them.  Every window stands once in
    ``out.result``.  A row that comes after the window was closed is counted in the side table ``late``
    (window_us, rows, batch_id) and changes nothing.

    ``drain()`` adds the windows that are still open.  They stay open: if the stream goes on, later rows
    take part, and the new result takes the place of the old one.

    Between micro-batches only the greatest event time and the buckets of open windows are kept, in two
    slots that take turns, so that a batch repeated after a stop finds what the batch before it left.
    """

    STATE = "batch_id long, newest long, buckets array<long>, slot int"

    def __init__(self, spark: SparkSession, out: StreamOutput, schema: StructType, event_us: Column,
                 summarize: Callable[[DataFrame], DataFrame], delay_minutes: int = 20, span: int = 1):
        self.spark, self.out, self.schema, self.event_us, self.summarize = spark, out, schema, event_us, summarize
        self.delay_us, self.width = delay_minutes * MINUTE_US, span * FIVE_MINUTES_US

    def _state(self, before: int | None = None) -> tuple[int | None, set[int]]:
        """(greatest event time, buckets of open windows) after the last batch, or the last one ``before``."""
        rows = read_or_empty(self.spark, self.out.side("state"), self.STATE).collect()
        last = max((r for r in rows if before is None or r.batch_id < before), key=lambda r: r.batch_id, default=None)
        return (last.newest, set(last.buckets)) if last else (None, set())

    def _windows(self, buckets: set[int]) -> set[int]:
        """The starts of all windows that hold a part of ``buckets``."""
        return {b - before for b in buckets for before in range(0, self.width, FIVE_MINUTES_US)}

    def _write(self, windows: set[int], buckets: set[int]) -> None:
        needed = sorted(b for b in buckets if self._windows({b}) & windows)
        if not needed:
            return
        folder = self.out.side("staged")
        rows = self.spark.read.schema(self.schema).option("basePath", folder).parquet(
            *(f"{folder}/bucket_us={b}" for b in needed)).select(self.schema.names)
        start = F.unix_micros("window_start")
        results = self.summarize(rows).withColumn("window_us", start).filter(F.col("window_us").isin(sorted(windows)))
        replace_partitions(gathered(results, "window_us"), self.out.result, "window_us")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        newest, buckets = self._state(batch_id)
        rows = batch.withColumn("event_us", self.event_us).filter("event_us is not null").withColumn(
            "bucket_us", bucket_start_us("event_us", FIVE_MINUTES_US))
        found = rows.groupBy("bucket_us").agg(F.count("*").alias("rows"), F.max("event_us").alias("newest")).collect()
        closed = -(1 << 63) if newest is None else newest - self.delay_us
        late = [(w, r.rows, batch_id) for r in found for w in self._windows({r.bucket_us}) if w + self.width <= closed]
        late_rows = self.spark.createDataFrame(late, "window_us long, rows long, batch_id long")
        replace_partitions(late_rows, self.out.side("late"), "batch_id")
        staged = rows.filter(F.col("bucket_us") + self.width > closed).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(gathered(staged.drop("event_us"), "bucket_us"), self.out.side("staged"), "bucket_us", "batch_id")

        buckets |= {r.bucket_us for r in found if r.bucket_us + self.width > closed}
        newest = max([r.newest for r in found] + [newest] * (newest is not None), default=None)
        if newest is None:
            return
        passed = newest - self.delay_us
        self._write({w for w in self._windows(buckets) if closed < w + self.width <= passed}, buckets)
        still_open = sorted(b for b in buckets if b + self.width > passed)
        state = self.spark.createDataFrame([(batch_id, newest, still_open, batch_id % 2)], self.STATE)
        replace_partitions(state, self.out.side("state"), "slot")

    def drain(self) -> None:
        """Write the windows that the watermark has not passed yet, as far as their rows have come."""
        newest, buckets = self._state()
        self._write({w for w in self._windows(buckets) if w + self.width > newest - self.delay_us}, buckets)

    def start(self, rows: DataFrame, available_now: bool = True) -> StreamingQuery:
        return start_stream(rows, self.process, self.out, available_now)
