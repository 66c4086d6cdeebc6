"""Hard negatives: vectors of another label that score almost as high as an anchor's own kind.

All rows are dealt into shards of bounded size and the anchors into groups; each pair of shard and group is
searched in a task of its own.  There the rows are packed into an R-tree (sort-tile-recursive).  The box of
a node bounds every component, so it bounds the inner product with an anchor from both sides.  Boxes are
visited from the highest bound down, and those outside the wanted scores or below the worst kept one are
passed over, which loses no row.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.vectors import integer_vectors
from netlens.session import stored

#: Rows in a shard and anchors in a group, about.
SHARD = 65_536
GROUP = 65_536
LEAF = 256
FANOUT = 16
#: Beyond any score.
FAR = 1 << 62


def tiled(points: np.ndarray, rows: np.ndarray, leaf: int, dimension: int = 0) -> list[np.ndarray]:
    """``rows`` of ``points`` in leaf order: sorted and cut into slabs by one dimension after the other."""
    pages = -(-len(rows) // leaf)
    if pages <= 1 or dimension == points.shape[1]:
        return [rows]
    slabs = int(np.ceil(pages ** (1 / (points.shape[1] - dimension)) - 1e-9))
    length = leaf * -(-pages // slabs)
    rows = rows[points[rows, dimension].argsort(kind="stable")]
    return [x for at in range(0, len(rows), length) for x in tiled(points, rows[at:at + length], leaf, dimension + 1)]


class BoxTree:
    """An R-tree over integer vectors, sorted by label first.

    ``levels`` holds, from the leaves up, (lowest, highest) components and labels of each node's box;
    node i covers the nodes from i * FANOUT on below it, a leaf the rows from i * LEAF on.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = vectors[:, (-vectors.var(0)).argsort(kind="stable")]
        by_label = labels.argsort(kind="stable")
        cuts = np.flatnonzero(np.diff(labels[by_label])) + 1
        order = np.concatenate([x for rows in np.split(by_label, cuts) for x in tiled(spread, rows, LEAF)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], np.ascontiguousarray(vectors[order])
        low = high = self.vectors
        first = last = self.labels
        self.levels, step = [], LEAF
        while len(low) > 1 or not self.levels:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            self.levels.append((low, high, first, last))
            step = FANOUT

    def search(self, anchor: int, vector: np.ndarray, label: int, same: bool, k: int,
               windows: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """For each window (least, greatest score): the first ``k`` rows in it as (score, -id), highest first.

        Only rows with the anchor's label, or only others, count, and never the anchor itself.
        """
        above, below = np.maximum(vector, 0), np.minimum(vector, 0)
        found = [[] for _ in windows]
        floors, tops = np.array(windows, np.float64).T
        queue, top = [], len(self.levels) - 1

        def open_nodes(level: int, start: int, stop: int) -> None:
            low, high, first, last = (x[start:stop] for x in self.levels[level])
            most = high @ above + low @ below
            useful = (first <= label) & (label <= last) if same else (first != label) | (last != label)
            useful &= most >= floors.min()
            if tops.max() < FAR:
                useful &= low @ above + high @ below <= tops.max()
            for i in np.flatnonzero(useful).tolist():
                heappush(queue, (-most[i], level, start + i))

        open_nodes(top, 0, len(self.levels[top][0]))
        while queue and -queue[0][0] >= floors.min():
            _, level, node = heappop(queue)
            if level:
                open_nodes(level - 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            scores = self.vectors[rows] @ vector
            fits = (scores >= floors[:, None]) & (scores <= tops[:, None])
            fits &= ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            for window, row in zip(*(x.tolist() for x in fits.nonzero()), strict=True):
                kept, item = found[window], (int(scores[row]), -int(self.ids[node * LEAF + row]))
                if len(kept) < k:
                    heappush(kept, item)
                elif item > kept[0]:
                    heapreplace(kept, item)
                if len(kept) == k:
                    floors[window] = kept[0][0]
        return [sorted(kept, reverse=True) for kept in found]


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros; as floats, which hold their products exactly."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.float64)
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def best_in_shards(rows: DataFrame, anchors: DataFrame, shards: int, groups: int, same: bool, k: int) -> DataFrame:
    """Up to ``k`` rows for each anchor, window (place in ``windows``) and shard."""
    spread_rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    spread_anchors = anchors.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[] for _ in range(4)]
        if left.num_rows and right.num_rows:
            width = max(int(np.diff(t.column("components").combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
            ids, labels = (left.column(c).to_numpy() for c in ("vec_id", "label"))
            tree = BoxTree(ids, labels, matrix(left.column("components"), width))
            asked = zip(right.column("anchor_id").to_pylist(), matrix(right.column("components"), width),
                        right.column("label").to_pylist(), right.column("windows").to_pylist(), strict=True)
            for anchor, vector, label, windows in asked:
                bounds = [(w["least"], w["most"]) for w in windows]
                for place, kept in enumerate(tree.search(anchor, vector, label, same, k, bounds)):
                    for score, negated in kept:
                        for column, value in zip(out, (anchor, place, -negated, score), strict=True):
                            column.append(value)
        types = pa.int64(), pa.int32(), pa.int64(), pa.int64()
        return pa.table([pa.array(c, t) for c, t in zip(out, types, strict=True)],
                        names=["anchor_id", "place", "vec_id", "score"])

    return spread_rows.groupBy("shard", "group").cogroup(spread_anchors.groupBy("shard", "group")).applyInArrow(
        search, "anchor_id long, place int, vec_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95) -> DataFrame:
    """Hard negatives for the rows of ``rows`` (vec_id, embedding, label) that ``anchors`` selects.

    Vectors are compared by the inner product of their integer components (256-fold, rounded down); a
    shorter vector counts as filled up with zeros.  Higher scores come first, then smaller ids.  The
    positives of an anchor are its first other rows of the same label.  For each of them the first rows of
    other labels whose score is ``least`` to ``most`` percent of the positive's are returned: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or component, or a non-finite one, take no part.  Rows that share an id
    count each, but never as neighbours of that id, and an anchor id is searched once, with its smallest
    row.  Anchors without positives or negatives, and an empty table, give no rows.
    """
    whole = integer_vectors(rows.select("vec_id", "embedding", "label", anchors.alias("asked"))).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    kept = stored(whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                               "components", "asked", F.monotonically_increasing_id().alias("place")), "vectors")
    total, asked = kept.agg(F.count("*"), F.count_if("asked")).first()
    shards = max(-(-total // SHARD), min(rows.sparkSession.sparkContext.defaultParallelism, -(-total // LEAF)), 1)
    groups = max(-(-asked // GROUP), 1)
    points = kept.select("vec_id", "label", "components", F.pmod("place", F.lit(shards)).cast("int").alias("shard"))
    queries = kept.filter("asked").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "components")).alias("q")).select("anchor_id", "q.label", "q.components")

    def window(low, high):
        return F.struct(low.cast("long").alias("least"), high.cast("long").alias("most"))

    anywhere = queries.withColumn("windows", F.array(window(F.lit(-FAR), F.lit(FAR))))
    near = stored(ranked(best_in_shards(points, anywhere, shards, groups, True, positives), positives), "positives")
    windows = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near")).withColumn(
        "windows", F.transform("near", lambda p: window(F.ceil(p["score"] * least / 100), F.floor(p["score"] * most / 100))))
    far = ranked(best_in_shards(points, queries.join(windows.drop("near"), "anchor_id"), shards, groups, False, negatives),
                 negatives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
