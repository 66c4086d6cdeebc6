"""Centroid clustering of integer vectors by bit planes.

A vector of up to 64 integers is kept as one 64-bit word for each bit of its numbers: word p holds bit p
of every component.  The inner product of two vectors is then a weighted sum of the ones that pairs of
their words have in common, so distances are exact integers, and ties between centroids are real ties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.vectors import integer_vectors
from netlens.session import stored

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
#: Vectors compared with all centroids at once.
BLOCK = 2048


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """Rows of 64 integers as rows of words, one for each bit of the widest number, its sign bit last."""
    ends = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    width = max(max(ends[1], -ends[0] - 1).bit_length(), 0) + 1
    bits = vectors[:, None, :] >> np.arange(width)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers behind ``to_planes``."""
    words = np.ascontiguousarray(planes, "<u8")
    bits = np.unpackbits(words.view(np.uint8).reshape(*words.shape, 8), axis=2, bitorder="little")
    vectors = np.zeros((len(words), COMPONENTS), np.int64)
    for place in range(words.shape[1] - 1):
        vectors += bits[:, place].astype(np.int64) << place
    return vectors - (bits[:, -1].astype(np.int64) << (words.shape[1] - 1))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of vectors given as planes in the last axis; the other axes are broadcast."""
    wide, high = a.shape[-1], b.shape[-1]
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    for place in range(wide + high - 1):
        ones = np.zeros(total.shape, np.int32)
        for i in range(max(0, place - high + 1), min(wide, place + 1)):
            common = np.bitwise_count(a[..., i] & b[..., place - i])
            if (i == wide - 1) == (place - i == high - 1):
                ones += common
            else:
                ones -= common
        total += ones.astype(np.int64) << place
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and the squared distance to it."""
    lengths = inner_products(centroids, centroids)
    clusters, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(planes), BLOCK):
        block = planes[at:at + BLOCK]
        apart = lengths - 2 * inner_products(block[:, None], centroids[None])
        best = apart.argmin(1)
        clusters.append(best)
        distances.append(apart[np.arange(len(block)), best] + inner_products(block, block))
    return np.concatenate(clusters), np.concatenate(distances)


def plane_groups(batch: pa.RecordBatch):
    """(row numbers, planes) of the rows of a batch, by the number of their planes."""
    words = batch.column("planes").to_pylist()
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(words[i] for i in rows), "<u8").reshape(len(rows), -1)


def packed_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, planes) of the rows whose vector has exactly 64 finite components, written once."""

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("components").flatten().to_numpy(zero_copy_only=False)
                planes = [row.tobytes() for row in to_planes(flat.reshape(-1, COMPONENTS))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(planes, pa.binary())],
                                                 names=["vec_id", "planes"])

    whole = integer_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), size=COMPONENTS)
    return stored(whole.select("vec_id", "components").mapInArrow(pack, "vec_id long, planes binary"), "bit-planes")


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """For each cluster with vectors: its number, how many it has, and the sum of each component."""

    def add(batches):
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            for _, planes in plane_groups(batch):
                clusters, _ = nearest(planes, to_planes(centroids))
                order = clusters.argsort(kind="stable")
                found, starts = np.unique(clusters[order], return_index=True)
                counts += np.bincount(clusters, minlength=len(centroids))
                sums[found] += np.add.reduceat(from_planes(planes[order]), starts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    parts = vectors.select("planes").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]) for i in range(COMPONENTS)]
    return parts.groupBy("cluster").agg(F.sum("n"), F.array(*totals)).collect()


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Assign every vector of ``rows`` (vec_id, embedding) to one of ``clusters`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of seed and id.  In each of ``rounds``
    rounds every centroid becomes the rounded-down mean of the vectors nearest to it; one without
    vectors stays.  Only the centroids and one sum for each travel between the tasks and the driver.

    Returns vec_id, cluster, distance (squared), centroid (array), cluster_inertia and inertia.  Vectors
    that do not have 64 finite components give no row; repeated rows count each; with fewer vectors than
    ``clusters`` there are fewer centroids; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    vectors = packed_vectors(rows)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "planes").limit(clusters).collect()
    centroids = np.concatenate([np.zeros((0, COMPONENTS), np.int64)]
                               + [from_planes(np.frombuffer(r.planes, "<u8")[None]) for r in first])
    for _ in range(rounds):
        for cluster, n, sums in cluster_sums(vectors, centroids):
            centroids[cluster] = np.array(sums) // n

    def assign(batches):
        for batch in batches:
            for rows, planes in plane_groups(batch):
                found, distances = nearest(planes, to_planes(centroids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(found, pa.int32()), pa.array(distances)],
                    names=["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, c, sums[i], sum(sums.values())) for i, c in enumerate(centroids.tolist()) if i in sums]
    described = spark.createDataFrame(about, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings, each centroid given by its digest."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
