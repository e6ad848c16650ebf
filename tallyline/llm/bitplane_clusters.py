"""Centroid clustering of embeddings with exact integer arithmetic on bit planes.

Components are scaled and rounded down to integers. Bit ``i`` of all 64
components of a vector makes its plane ``i``, one 64-bit word. The dot product
of two vectors is then a weighted sum of the number of bits that each pair of
their planes shares, so distances are exact and don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sinks.workdir import stored

WIDTH = 64
# Scaled components of up to this many bits, sign included, keep squared distances within 64-bit integers.
MOST_BITS = 28


class Clusters(NamedTuple):
    """``members``: id, cluster and distance of every vector; ``centroids``: one list of integers per cluster."""

    members: DataFrame
    centroids: list[list[int]]


def pack(vectors: np.ndarray, bits: int) -> np.ndarray:
    """The planes of integer vectors: one row per vector, one word per bit of the two's complement."""
    planes = vectors[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def weights(bits: int) -> np.ndarray:
    """What a bit of each plane counts. The top plane holds the signs."""
    return np.array([1 << i for i in range(bits - 1)] + [-(1 << bits - 1)], np.int64)


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of the vectors in ``planes``, each with its row of ``other`` or with a single row."""
    weight = weights(planes.shape[1])
    total = np.zeros(len(planes), np.int64)
    for i, w in enumerate(weight):
        for j, v in enumerate(weight):
            total += w * v * np.bitwise_count(planes[:, i] & other[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest of the ``centroids`` (planes too), the first of equally close ones, and its squared distance."""
    own = dot(planes, planes)
    distance = np.stack([own - 2 * dot(planes, c) + dot(c[None], c)[0] for c in centroids])
    return distance.argmin(0), distance.min(0)


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, component by component, from the number of bits set in each plane."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return weights(planes.shape[1]) @ bits.sum(0, dtype=np.int64).reshape(-1, WIDTH)


def _pack_rows(scale: int, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            planes = pack(np.floor(values * scale).astype(np.int64).reshape(-1, WIDTH), bits)
            ends = pa.py_buffer(np.arange(len(planes) + 1, dtype=np.int32) * 8 * bits)
            packed = pa.Array.from_buffers(pa.binary(), len(planes), [None, ends, pa.py_buffer(np.ascontiguousarray(planes))])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "planes"])

    return run


def _planes(column: pa.Array, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, bits)


def _sum_members(centroids: np.ndarray) -> Callable:
    """The size and the component sums of each cluster within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _planes(batch.column(0), centroids.shape[1])
            cluster = nearest(planes, centroids)[0]
            for k in np.unique(cluster):
                sums[k] += plane_sums(planes[cluster == k])
            sizes += np.bincount(cluster, minlength=len(centroids))
        columns = [range(len(centroids)), sizes, sums.tolist()]
        types = (pa.int32(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["cluster", "size", "sums"])

    return run


def _assign(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_planes(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3", vec_id: str = "vec_id", embedding: str = "embedding") -> Clusters:
    """Cluster the vectors of 64 finite components around ``k`` centroids; all other rows are left out.

    A component x counts as floor(``scale`` * x). The first centroids are the
    vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256
    digests. Each of the ``rounds`` moves every centroid to the rounded-down
    mean of its vectors; one without vectors stays. Of equally close centroids
    the first wins. Fewer than ``k`` vectors make fewer centroids, and an empty
    table makes none. Repeated rows count each time, and a null id comes last
    in the choice of centroids. Components too large for exact 64-bit distances
    fail the job.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("e")).where((F.size("e") == WIDTH) & F.forall("e", finite))
    low, high = kept.agg(F.min(F.array_min("e")), F.max(F.array_max("e"))).first()
    most = max(abs(low or 0.0), abs(high or 0.0)) * scale
    bits = int(most + 1).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"components of up to {most / scale:g} are too large for exact 64-bit distances")

    id_type = kept.schema["id"].dataType.simpleString()
    packed = stored(kept.mapInArrow(_pack_rows(scale, bits), f"id {id_type}, planes binary"), "bit-planes")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(drawn.asc_nulls_last(), "planes").limit(k).select("planes").collect()
    centroids = np.array([np.frombuffer(r["planes"], np.uint64) for r in first]).reshape(-1, bits)
    for _ in range(rounds if len(centroids) else 0):
        parts = packed.select("planes").mapInArrow(_sum_members(centroids), "cluster int, size long, sums array<long>")
        sums = parts.select("cluster", "size", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(F.sum("sum").alias("sum"), F.sum("size").alias("size"))
        means = np.array([plane_sums(c[None]) for c in centroids])
        for r in sums.where("size > 0").collect():  # at most 64 rows a cluster
            means[r["cluster"], r["at"]] = r["sum"] // r["size"]
        centroids = pack(means, bits)
    members = packed.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long")
    return Clusters(members.withColumnRenamed("id", vec_id), [plane_sums(c[None]).tolist() for c in centroids])


def describe_clusters(found: Clusters) -> DataFrame:
    """The members with cluster_inertia and inertia, sums of distances, and centroid_sha256, a digest of the centroid."""
    members = stored(found.members, "cluster-members")
    sums = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    by_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return members.withColumns(
        {
            "cluster_inertia": by_cluster([sums.get(i, 0) for i in range(len(digests))], "long"),
            "inertia": F.lit(sum(sums.values())).cast("long"),
            "centroid_sha256": by_cluster(digests, "string"),
        }
    )
