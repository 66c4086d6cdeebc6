"""Pack whole documents into training sequences of a fixed number of tokens.

How sequences are filled depends only on how many pieces there are of each length.  The plan is made from
these counts, which are as few as a sequence has tokens, however large the corpus: a sequence is filled with
the longest pieces that fit, then its shortest piece gives way to two others that leave a smaller gap, and
the same sequence is repeated as often as the counts allow.  Every piece then finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm.batches import begin_task, text_slices
from netlens.llm.encoding import library_encoder, tokenizer_path
from netlens.session import stored

SIZE = 1024
END = 2
PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, part int, nth long"


def fill(counts: np.ndarray, size: int) -> tuple[list[int], np.ndarray]:
    """(lengths in one sequence, how many of each length were taken at the same time).

    ``counts[n]`` is the number of unpacked pieces of length n.  The longest piece that fits comes next;
    then, as long as that leaves a smaller gap, the shortest piece is exchanged for two unpacked ones.
    """
    left, taken = counts.copy(), np.zeros_like(counts)
    most, lengths, gap = taken.copy(), [], size

    def take(length: int, number: int = 1) -> None:
        left[length] -= number
        taken[length] += number
        np.maximum(most, taken, out=most)

    while len(fitting := np.flatnonzero(left[:gap + 1])):
        lengths.append(int(fitting[-1]))
        take(lengths[-1])
        gap -= lengths[-1]
    while gap:
        shortest, room = lengths[-1], gap + lengths[-1]
        first = np.flatnonzero(left[:room])
        longest = np.maximum.accumulate(np.where(left[:room] > 0, np.arange(room), 0))
        second = longest[room - first]
        twins = (second == first) & (left[first] < 2)
        second[twins] = longest[second[twins] - 1]
        both = np.where(second > 0, first + second, 0)
        if not len(first) or both.max() <= shortest:
            break
        pair = int(first[both.argmax()]), int(second[both.argmax()])
        take(lengths.pop(), -1)
        for length in pair:
            take(length)
        lengths = sorted([*lengths, *pair], reverse=True)
        gap = room - sum(pair)
    return lengths, most


def plan_sequences(counts: np.ndarray, size: int = SIZE) -> list[tuple[int, int, int, int, list[int]]]:
    """Where the pieces of each length go: (length, first rank, first sequence, sequences, offsets).

    The pieces of a length from ``first rank`` on fill ``sequences`` alike sequences, one at each of
    ``offsets`` in every sequence.
    """
    counts, ranks, plan, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while counts.any():
        lengths, most = fill(counts, size)
        used = np.bincount(lengths, minlength=len(counts))
        need = np.flatnonzero(used)
        times = int(((counts[need] - most[need]) // used[need]).min()) + 1
        offsets = np.cumsum([0, *lengths])
        for length in need.tolist():
            places = [int(at) for at, n in zip(offsets, lengths, strict=False) if n == length]
            plan.append((length, int(ranks[length]), sequence, times, places))
        counts -= used * times
        ranks += used * times
        sequence += times
    return plan


def encoded_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END) -> DataFrame:
    """The ids of each document with ``end`` behind them, cut into pieces of up to ``size``, written once.

    Only the first piece may be shorter.  ``nth`` counts the pieces of a length within a ``part``.
    """

    def encode(batches):
        begin_task("packing")
        encoder, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        seen, stop = np.zeros(size + 1, np.int64), np.array([end], "<u4").tobytes()
        for rows in text_slices(batches, "text"):
            columns = [[] for _ in range(8)]
            texts = encoder([t or "" for t in rows.column("text").to_pylist()])
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                ids += stop
                total, at = len(ids) // 4, 0
                for piece in range(-(-total // size)):
                    length = (total - 1) % size + 1 if piece == 0 else size
                    own = ids[4 * at:4 * (at + length)]
                    for column, value in zip(columns, (doc_id, piece, at, length, crc32(own), own, part, seen[length]),
                                             strict=True):
                        column.append(value)
                    seen[length] += 1
                    at += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = [field.split()[0] for field in PIECE.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECE), "pieces")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END) -> DataFrame:
    """The place of every piece of ``docs`` (doc_id, text) in a sequence of at most ``size`` tokens.

    Returns doc_id, piece, start (ids of the document before the piece), length, ids_crc32, ids
    (little-endian uint32), sequence_id and offset.  Only documents that are longer than a sequence are
    cut.  A null or empty text is packed as its end id; repeated rows are packed each; an empty table
    gives no rows.
    """
    pieces = encoded_pieces(docs, tokenizer, size, end)
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(counts, size), "length int, first long, sequence long, times long, places array<int>")
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    here = (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["first"]) & (
        ranked["rank"] < plan["first"] + plan["times"] * F.size("places"))
    nth = ranked["rank"] - plan["first"]
    return ranked.join(F.broadcast(plan), here).select(
        "doc_id", "piece", "start", ranked["length"].cast("long").alias("length"), "ids_crc32", "ids",
        (plan["sequence"] + F.floor(nth / F.size("places"))).alias("sequence_id"),
        F.get("places", (nth % F.size("places")).cast("int")).cast("long").alias("offset"))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids) of each sequence: the ids of its pieces in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    rows = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    joined = F.aggregate("pieces.ids", F.lit(b""), lambda all, ids: F.concat(all, ids))
    return rows.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), joined.alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
    return packed.drop("ids")
