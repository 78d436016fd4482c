"""Centroid clustering against a plain version that computes every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from salesmart.llm.centroids import cluster, embedding_clusters, nearest


def plain_clusters(rows: list[tuple], clusters: int = 16, rounds: int = 3) -> list[tuple]:
    """vec_id, cluster, distance and centroid of usable vectors, in exact integers."""
    usable = [
        (i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    usable.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in usable[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for v, k in ((v, assign(v)[1]) for _, v in usable) if k == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(i, assign(v)[1], assign(v)[0], centroids[assign(v)[1]]) for i, v in usable]


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:3]))


def test_clusters_of_all_embeddings(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    want = plain_clusters(rows)
    total = sum(r[2] for r in want)
    of_cluster = {k: sum(r[2] for r in want if r[1] == k) for k in range(16)}
    digest = {r[1]: hashlib.sha256(",".join(map(str, r[3])).encode()).hexdigest() for r in want}
    got = embedding_clusters(spark, sf0001)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert by_id(map(tuple, got.collect())) == by_id((i, k, d, of_cluster[k], total, digest[k]) for i, k, d, _ in want)


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    same = [0.5] * 64
    rows = [(1, same), (1, same), (2, None), (3, []), (4, [1.0] * 63), (5, [None] * 64), (6, [math.nan] + [0.0] * 63),
            (7, [math.inf] * 64), (None, [-0.3] * 64), *((k, rng.normal(size=64).tolist()) for k in range(8, 40))]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, cluster int, vector int")
    got = [(r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster(table).collect()]
    assert by_id(got) == by_id(plain_clusters(rows))
    few = [(r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster(table.where("vec_id < 10")).collect()]
    assert by_id(few) == by_id(plain_clusters([r for r in rows if r[0] is not None and r[0] < 10]))
    assert cluster(table.where("vec_id = 6")).count() == 0
    assert cluster(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")).count() == 0


def test_bounds_skip_distances_and_never_the_nearest():
    rng = np.random.default_rng(7)
    centres = rng.integers(-4000, 4000, (16, 64))
    vectors = centres[rng.integers(0, 16, 5000)] + rng.integers(-300, 300, (5000, 64))
    pivots = centres[:4]
    to_pivots = np.sqrt(((vectors[:, None] - pivots) ** 2).sum(2).astype(float))
    best, squares, computed = nearest(vectors, to_pivots, centres, pivots)
    every = ((vectors[:, None] - centres) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (squares == every.min(1)).all()
    assert computed < every.size / 2
