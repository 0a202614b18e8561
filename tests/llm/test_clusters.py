"""Clusters against a search of all centroids with Python's own integers. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from silverline.llm import queries
from silverline.llm.clusters import LARGEST, CentroidTree, clustered


def plain(rows, clusters=16, rounds=3, size=64):
    kept = [
        (i, [max(-LARGEST, min(LARGEST, math.floor(64 * x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == k]
            if members:
                centroids[k] = [sum(c) // len(members) for c in zip(*members)]
    return sorted(((-1 if i is None else i), *nearest(v)) for i, v in kept), centroids


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")


def test_tree_finds_the_nearest_and_the_smaller_number_of_equals():
    rng = np.random.default_rng(3)
    for count, spread in [(1, 5), (2, 2), (16, 2), (40, 3), (40, 1000)]:
        centroids = rng.integers(-spread, spread, (count, 4))
        vectors = rng.integers(-spread, spread, (500, 4))
        square = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, best = CentroidTree(centroids).nearest(vectors)
        assert (number == square.argmin(axis=1)).all() and (best == square.min(axis=1)).all()


def test_clusters_of_odd_rows(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [(k, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for k in range(400)]
    rows += [(500 + k, rows[5][1]) for k in range(200)]
    rows += [(5, rows[5][1]), (5, rows[6][1]), (None, rows[7][1]), (900, None), (901, []), (902, [0.0] * 63)]
    rows += [(903, [0.0] * 63 + [None]), (904, [math.inf] * 64), (905, [math.nan] * 64), (906, [1e300] * 64), (907, [-0.0] * 64)]
    found, centroids = clustered(frame(spark, rows).repartition(7))
    got = sorted(((-1 if r.vec_id is None else r.vec_id), r.distance, r.cluster) for r in found.collect())
    want, final = plain(rows)
    assert got == want and centroids.tolist() == final


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(k, [float(k)] * 64) for k in range(3)]
    found, centroids = clustered(frame(spark, rows))
    assert len(centroids) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    assert clustered(frame(spark, [(1, None)]))[0].collect() == []
    assert clustered(frame(spark, []))[0].collect() == []


def test_cluster_columns(spark, scratch):
    rng = random.Random(4)
    rows = [(k, [rng.random() for _ in range(64)]) for k in range(100)]
    frame(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    want, centroids = plain(rows)
    for r, (vec_id, distance, cluster) in zip(queries.clustered_vectors(spark, scratch).orderBy("vec_id").collect(), want):
        assert (r.vec_id, r.distance, r.cluster) == (vec_id, distance, cluster)
        assert r.inertia == sum(d for _, d, _ in want)
        assert r.cluster_inertia == sum(d for _, d, k in want if k == cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
