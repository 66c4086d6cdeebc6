"""Compute columns from a text column in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a worker turns into Python objects at once; a longer text comes alone.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that hold up to ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


_made: dict = {}
_job: list[str] = []


def kept_in_worker(make: Callable) -> Callable:
    """Make a large tool once for each worker process and arguments, and keep it while tasks of one job follow."""

    @wraps(make)
    def kept(*args):
        if (make, args) not in _made:
            _made[make, args] = make(*args)
        return _made[make, args]

    return kept


def begin_task(job: str) -> None:
    """Say what a task does: workers outlive jobs, and the tools that another job left are let go first."""
    if _job != [job]:
        _job[:] = [job]
        _made.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)  # otherwise the process keeps what it has freed


def with_text_columns(docs: DataFrame, make: Callable[[], Callable], fields: str, keep: list[str] | None = None,
                      text: str = "text", also: tuple[str, ...] = (),
                      limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with new columns computed from its ``text`` column, row by row.

    ``make()`` runs once per task and returns a function from a list of texts (null as "") to one
    list or Arrow array per new column; it also gets a list of the values of each column in ``also``.
    ``keep`` names the columns that stay (all by default); one with the name of a new column, in any
    case, gives way to it.  Up to ``limit`` bytes of text are computed at once.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    needed = docs.select(*dict.fromkeys([f"`{f.name}`" for f in kept] + [f"`{c}`" for c in (text, *also)]))
    schema = StructType([*kept, *added])
    arrow = to_arrow_schema(schema)

    job = f"{make.__module__}.{make.__qualname__}"

    def run(batches):
        begin_task(job)
        compute = make()
        for rows in text_slices(batches, text, limit):
            new = compute([t or "" for t in rows.column(text).to_pylist()],
                          *(rows.column(c).to_pylist() for c in also))
            columns = [rows.column(f.name) for f in kept]
            columns += [c if isinstance(c, pa.Array) else pa.array(c, arrow.field(f.name).type)
                        for f, c in zip(added, new, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return needed.mapInArrow(run, schema)
