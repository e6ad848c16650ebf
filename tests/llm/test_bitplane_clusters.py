"""Clustering on bit planes against plain integer arithmetic, on built vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tallyline.llm import bitplane_clusters, queries


def _expected(rows: list[tuple], k: int = 8, rounds: int = 10) -> list[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in e]) for i, e in rows if e and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)]
    hashed = lambda i: (i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [v for _, v in sorted(kept, key=lambda r: hashed(r[0]))[:k]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1] for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = [sum(d for c, d in found if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (c, d) in zip(kept, found)]


def _clusters(spark, folder: str, rows: list[tuple]) -> list[tuple]:
    # The extra columns bear names that the operator uses itself.
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS cluster", "3 AS e")
    vectors.write.parquet(f"{folder}/embeddings.parquet")
    return sorted(map(tuple, queries.embedding_clusters(spark, folder).collect()), key=repr)


def test_clusters_equal_plain_arithmetic(spark, scratch):
    draw = random.Random(5)
    centres = [[draw.uniform(-2, 2) for _ in range(64)] for _ in range(12)]
    rows = [(i, np.float32([x + draw.gauss(0, 0.5) for x in centres[i % 12]]).tolist()) for i in range(300)]
    rows += [(300, [0.0] * 64), (301, [0.0] * 64), (300, [0.0] * 64), (None, [1.0] * 64)]  # ties, a repeated row, no id
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [math.nan] * 64), (405, [math.inf] + [0.0] * 63)]
    assert _clusters(spark, scratch, rows) == sorted(_expected(rows), key=repr)


def test_few_and_no_vectors(spark, scratch):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    assert _clusters(spark, f"{scratch}/two", rows) == sorted(_expected(rows), key=repr)
    assert _clusters(spark, f"{scratch}/none", [(1, None)]) == []


def test_huge_components_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="too large"):
        bitplane_clusters.cluster_vectors(vectors)


def test_planes_hold_the_whole_range():
    vectors = np.array([[-(1 << 27), (1 << 27) - 1] * 32, [-1, 0] * 32], np.int64)
    planes = bitplane_clusters.pack(vectors, 28)
    assert bitplane_clusters.dot(planes, planes[::-1].copy()).tolist() == [int(vectors[0] @ vectors[1])] * 2
    assert bitplane_clusters.plane_sums(planes).tolist() == vectors.sum(0).tolist()
