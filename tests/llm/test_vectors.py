"""Clustering and hard negatives against plain Python over small made-up vectors."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from netlens.llm import hard_negatives
from netlens.llm.centroids import cluster_vectors, from_planes, inner_products, to_planes
from netlens.llm.hard_negatives import BoxTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def made_up_vectors(count, size, seed, labels=4):
    """Rows around a few centres, with copies, ties, nulls, other lengths and a column named like a result."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(labels)]
    rows = [(i, [round(c + draw.gauss(0, 0.4), 1) for c in draw.choice(centres)], draw.randrange(labels), "x")
            for i in range(count)]
    rows += [(count + i, rows[i % 7][1], i % labels, None) for i in range(30)]
    odd = [None, [], [0.5] * (size - 1), [0.5] * (size - 1) + [None], [math.nan] * size, [0.5] * (size - 1) + [math.inf]]
    return rows + [(count + 30 + i, vector, 1, "x") for i, vector in enumerate(odd)]


def integers(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def test_planes_keep_integers_and_their_products():
    draw = np.random.default_rng(1)
    for a_limit, b_limit in ((1, 1), (3, 200), (70_000, 5), (1 << 20, 1 << 20)):
        a, b = draw.integers(-a_limit, a_limit, (50, 64)), draw.integers(-b_limit, b_limit, (9, 64))
        assert (from_planes(to_planes(a)) == a).all()
        assert (inner_products(to_planes(a)[:, None], to_planes(b)[None]) == a @ b.T).all()


def plain_clusters(rows, clusters, rounds, seed):
    kept = {i: v for i, e, *_ in rows if (v := integers(e)) and len(v) == 64}
    first = sorted(kept, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        for k, vectors in members.items():
            centres[k] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    return {i: (*nearest(v)[::-1], centres[nearest(v)[1]]) for i, v in kept.items()}


def test_clusters_match_plain_means(spark):
    rows = made_up_vectors(300, 64, seed=1)
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=6, rounds=3).collect()
    want = plain_clusters(rows, 6, 3, 2)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
    inertia = Counter()
    for cluster, distance, _ in want.values():
        inertia[cluster] += distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == inertia.total() for r in got)


def test_clusters_of_few_repeated_and_no_vectors(spark):
    rows = spark.createDataFrame([(None, [0.5] * 64, 1, "x"), (7, [0.5] * 64, 1, "x"), (7, [0.5] * 64, 1, "x")], SCHEMA)
    assert sorted((r.cluster, r.distance, r.inertia) for r in cluster_vectors(rows).collect()) == [(0, 0, 0)] * 3
    assert cluster_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("same", [True, False])
def test_tree_finds_what_a_full_scan_finds(same):
    draw = np.random.default_rng(3)
    for size, labels in ((1, 1), (300, 2), (6000, 5), (3000, 2000)):
        vectors = draw.integers(-9, 9, (size, 6)).astype(float)
        ids, kinds = draw.permutation(size), draw.integers(0, labels, size)
        tree = BoxTree(ids, kinds, vectors)
        for anchor in range(0, size, size // 20 + 1):
            query, label = vectors[ids == anchor][0], kinds[ids == anchor][0]
            windows = [(-hard_negatives.FAR, hard_negatives.FAR), (10, 60), (50, 55), (9, 3)]
            found = tree.search(anchor, query, label, same, 4, windows)
            scores = vectors @ query
            for (low, high), kept in zip(windows, found, strict=True):
                fits = (scores >= low) & (scores <= high) & ((kinds == label) == same) & (ids != anchor)
                assert kept == sorted(zip(scores[fits], -ids[fits], strict=True), reverse=True)[:4]


def plain_negatives(rows, step):
    kept = {i: (v, label) for i, e, label, _ in rows if (v := integers(e)) is not None and label is not None}
    found = set()
    for anchor, (vector, label) in kept.items():
        if anchor % step:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, (v, _) in kept.items() if i != anchor)
        for positive, i in [x for x in order if kept[x[1]][1] == label][:5]:
            fits = [(s, j) for s, j in order if kept[j][1] != label and -50 * positive <= -100 * s <= -95 * positive][:3]
            found.update((anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits, 1))
    return found


def test_hard_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD", 100)
    monkeypatch.setattr(hard_negatives, "GROUP", 20)
    rows = made_up_vectors(500, 5, seed=5) + [(900, [0.1] * 5, None, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(rows, 10)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
