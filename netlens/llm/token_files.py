"""Token ids in block-compressed files.

Ids are cut into blocks of 128.  A block keeps its smallest id and, for each id, the difference to
it in a fixed number of bits: as many as nine tenths of its differences need.  The bits above that
width of the few larger differences stand in a list of exceptions.  A file row holds the blocks of
some consecutive documents, where each block starts, and where the row starts in the whole token
stream, so a reader can seek to any token.  The rows are stored as Parquet in any file system that
Spark writes to, and are committed as one.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netlens.llm.batches import begin_task, text_slices
from netlens.llm.encoding import library_encoder, tokenizer_path
from netlens.session import scratch_path

BLOCK = 128
#: Share of a block's differences that its width has room for.
FITTING = 0.9
END = 2
ROW = "part int, first long, doc_ids array<long>, lengths array<long>, payload binary, block_starts binary"


def _slots(width: int):
    """For each of 32 values in a column of ``width`` 32-bit words: the first word and bit."""
    return [divmod(i * width, 32) for i in range(32)]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 numbers below 2**width as rows of 4 * width words."""
    lanes = values.reshape(-1, 32, 4).astype(np.uint64)
    words = np.zeros((len(lanes), width + 1, 4), np.uint64)
    for i, (word, bit) in enumerate(_slots(width)):
        shifted = lanes[:, i] << np.uint64(bit)
        words[:, word] |= shifted & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= shifted >> np.uint64(32)
    return words[:, :width].astype("<u4").reshape(len(lanes), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    wide = np.zeros((len(words), width + 1, 4), np.uint64)
    wide[:, :width] = words.reshape(-1, width, 4)
    values = np.empty((len(words), 32, 4), np.uint32)
    for i, (word, bit) in enumerate(_slots(width)):
        both = wide[:, word] | wide[:, word + 1] << np.uint64(32)
        values[:, i] = both >> np.uint64(bit) & np.uint64((1 << width) - 1)
    return values.reshape(-1, BLOCK)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """(payload, block starts) of uint32 ids.  The last block is filled up with its last id.

    A block: smallest id (4 bytes), width and number of exceptions (1 byte each), two empty bytes,
    4 * width words, then for each exception its place (1 byte) and its high bits (4 bytes).
    """
    if not len(ids):
        return b"", np.zeros(1, "<u4").tobytes()
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(1)
    over = blocks - least[:, None]
    fitting = np.partition(over, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint32)
    high = (over.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype("<u4")
    row, place = np.nonzero(high)
    exceptions = np.bincount(row, minlength=len(blocks))
    listed = np.zeros(len(row), [("place", "u1"), ("high", "<u4")])
    listed["place"], listed["high"] = place, high[row, place]
    heads = np.zeros(len(blocks), [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("empty", "<u2")])
    heads["least"], heads["width"], heads["exceptions"] = least, widths, exceptions
    packed: list = [b""] * len(blocks)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        low = over[at] & np.uint32((1 << int(width)) - 1)
        for i, words in zip(at, _pack(low, int(width)), strict=True):
            packed[i] = words.tobytes()
    heads, listed, ends = heads.tobytes(), listed.tobytes(), [0, *np.cumsum(exceptions).tolist()]
    parts = [heads[8 * i:8 * i + 8] + packed[i] + listed[5 * a:5 * b] for i, (a, b) in enumerate(pairwise(ends))]
    return b"".join(parts), np.cumsum([0, *map(len, parts)]).astype("<u4").tobytes()


def unpack_ids(payload: bytes, block_starts: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of blocks that pack_ids made."""
    starts = np.frombuffer(block_starts, "<u4").astype(np.int64)
    raw = np.frombuffer(payload, np.uint8)
    if not len(raw):
        return np.zeros(0, "<u4")
    least = raw[starts[:-1, None] + np.arange(4)].copy().view("<u4")[:, 0]
    widths = raw[starts[:-1] + 4].astype(np.int64)
    over = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        words = raw[starts[at, None] + 8 + np.arange(16 * width)].copy().view("<u4")
        over[at] = _unpack(words, int(width))
    exceptions = raw[starts[:-1] + 5].astype(np.int64)
    row = np.repeat(np.arange(len(widths)), exceptions)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = starts[row] + 8 + 16 * widths[row] + 5 * nth
    high = raw[at[:, None] + 1 + np.arange(4)].copy().view("<u4")[:, 0] if len(row) else np.zeros(0, np.uint32)
    over[row, raw[at]] |= (high.astype(np.uint64) << widths[row].astype(np.uint64)).astype(np.uint32)
    return (over + least[:, None]).reshape(-1)[:count].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Write the ids of all ``docs`` (doc_id, text; null texts are empty) to ``path``.

    Ids are those of the tokenizers library, with ``end`` behind each document, in ascending order of
    doc_id (null first; rows of one id by their text).  An empty table gives files without rows.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    schema = to_arrow_schema(StructType.fromDDL(ROW))

    def encode(batches):
        begin_task("token files")
        encoder, part, first = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        stop = np.array([end], "<u4").tobytes()
        for rows in text_slices(batches, "text"):
            ids = encoder([t or "" for t in rows.column("text").to_pylist()])
            lengths = [len(x) // 4 + 1 for x in ids]
            stream = np.frombuffer(stop.join([*ids, b""]), "<u4")
            row = part, first, rows.column("doc_id").to_pylist(), lengths, *pack_ids(stream)
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)],
                                             schema=schema)
            first += len(stream)

    ordered.mapInArrow(encode, ROW).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files at ``path``; ids are little-endian uint32.

    ``start`` counts the ids of all documents before it.  The sizes of the parts, one for each task
    that wrote, give each part's start.
    """
    rows = spark.read.schema(ROW).parquet(path)
    totals = rows.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    sizes = sorted(totals.groupBy("part").agg(F.sum("n")).collect())
    starts = dict(zip((part for part, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))

    def decode(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids = unpack_ids(row.payload, row.block_starts, int(np.sum(row.lengths)))
                ends = np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": begins + starts[row.part] + row.first,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]})

    return rows.mapInPandas(decode, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each lies and its checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
