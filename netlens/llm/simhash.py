"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in up to four bits agree on at least one of any five blocks of
bits.  So fingerprints are dealt into shards that agree on a block, each shard becomes a BK-tree
whose children are keyed by their distance to the parent, and a search follows only the edges within
the radius.  A shard with too many fingerprints is split again by blocks of its other bits, so trees
stay small at any size of the corpus and in dense groups of near copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import with_text_columns
from netlens.operators.components import connected_components
from netlens.session import stored

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one tree, at least 16; a larger shard is split.
TREE_SIZE = 1024
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words.

    A-Z count as a-z; words end at ASCII white space.  Each shingle, repeats included, votes with its
    XXH64; a text of fewer words is one shingle.  A bit is set if over half of the hashes have it.
    """
    split = text.encode().lower().split()
    if not split:
        return 0
    line = b" ".join(split)
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[words - 1:] if len(split) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip((ends - lengths).tolist(), last.tolist())], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def blocks(mask: int, count: int) -> list[int]:
    """``mask`` joined with each of ``count`` blocks of the other bits, as signed numbers."""
    free = [b for b in range(64) if not mask >> b & 1]
    cut = [free[len(free) * i // count:len(free) * (i + 1) // count] for i in range(count)]
    masks = [(mask & ALL_BITS) | sum(1 << b for b in block) for block in cut]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def tree_links(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect whatever is connected, fewer than there are fingerprints."""
    first, *others = fingerprints.astype(np.int64).view(np.uint64).tolist()
    children: dict[int, dict[int, int]] = {first: {}}
    group = {first: first}

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    for new in others:
        group[new] = new
        open_nodes = [first]
        while open_nodes:
            node = open_nodes.pop()
            distance = (new ^ node).bit_count()
            if distance <= radius and (a := top(new)) != (b := top(node)):
                group[a] = b
                links.append((new, node))
            open_nodes += [c for d, c in children[node].items() if distance - radius <= d <= distance + radius]
        node = first
        while (below := children[node].get(distance := (new ^ node).bit_count())) is not None:
            node = below
        children[node][distance] = new
        children[new] = {}
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b) links between distinct ``fingerprint`` values that differ in up to ``radius`` bits.

    Every connected group of fingerprints is connected by the links; not every pair is listed.
    """

    def search(frames):
        for frame in frames:
            found = [link for shard in frame["shard"] for link in tree_links(shard, radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    todo, masks, trees = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], []
    while masks:
        split = {m: blocks(m, radius + 1) for m in masks}
        nested = F.create_map(*[x for m, s in split.items() for x in (F.lit(m), F.array(*map(F.lit, s)))])
        dealt = todo.select("fingerprint", F.explode(nested[F.col("mask")]).alias("mask")).withColumn(
            "agreed", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = stored(dealt.groupBy("mask", "agreed").count().filter(F.col("count") > TREE_SIZE), "large-shards")
        masks = [m for m, in large.select("mask").distinct().collect()]
        small = dealt
        if masks:
            small = dealt.join(large, ["mask", "agreed"], "left_anti")
            todo = stored(dealt.join(large, ["mask", "agreed"], "left_semi").select("fingerprint", "mask"), "shards")
        shards = small.groupBy("mask", "agreed").agg(F.collect_list("fingerprint").alias("shard"))
        trees.append(stored(shards.filter(F.size("shard") > 1).select("shard").mapInPandas(search, "a long, b long"),
                            "fingerprint-links"))
    links = trees[0]
    for more in trees[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest doc_id that links of
    up to ``radius`` differing bits lead to, the row's own included.  Null and blank texts have
    fingerprint zero and link like any other.  Rows without a doc_id are listed but name no group;
    a group of only such rows has a null component_id.
    """

    def make():
        return lambda texts: [[fingerprint(t, words) for t in texts]]

    marked = stored(with_text_columns(docs, make, "fingerprint long", keep=["doc_id"]), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(fingerprint_links(firsts, radius), "a", "b")
    grouped = stored(firsts.join(linked, firsts["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "groups")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; a row without one stays.
    """
    others = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
