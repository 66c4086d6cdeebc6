"""Connected components of an edge list of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.session import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with ``m``, the least v of its u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component = the smallest node id reachable.

    Alternates two steps on the edge list until it stops changing: every node links its larger
    neighbours to its least neighbour, then every node links its smaller neighbours to the least.
    Both keep the components and shorten every path, so long chains end after a number of rounds
    that grows with the logarithm of their length; the loop has no round limit.  Each round is
    written to the shared checkpoint folder.  Edges with a null end are ignored; a loop (a node
    linked to itself) gives a component of one node.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    links = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    loops = links.filter("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    current, before = links.filter("u != v"), None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        small = _least_neighbour(large.distinct())
        current = stored(
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(), "links")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    found = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
