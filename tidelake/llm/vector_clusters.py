"""Clusters of vectors around centroids, on integers, so that every run agrees to the last digit.

Distances from every vector to a few fixed pivots are computed once and stored. In each round,
the triangle inequality turns them into a lower bound on the distance to every centroid:
``|d(vector, pivot) - d(centroid, pivot)|``. Only centroids whose bound doesn't exceed the
best distance so far are measured exactly (LAESA).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import stored

# A component x becomes the integer floor(SCALE * x).
SCALE = 256
PIVOTS = 8
# Above the rounding error of square roots of any distance that a bigint holds.
_SLACK = 1e-5


def squared(difference: np.ndarray) -> np.ndarray:
    """Sum of squares along the last axis."""
    return np.einsum("...i,...i->...", difference, difference)


def spread_pivots(candidates: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the candidates, each the farthest from those before it."""
    chosen = [0]
    nearest = squared(candidates - candidates[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(candidates - candidates[chosen[-1]]))
    return candidates[chosen]


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every pivot."""
    return np.stack([squared(vectors - p) for p in pivots], axis=1)


def nearest_centroids(vectors: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, its squared distance, and how many distances were computed.

    ``known`` holds the vectors' squared distances to the pivots. Of equally near centroids, the
    one with the smallest number wins.
    """
    here, there = np.sqrt(known), np.sqrt(to_pivots(centroids, pivots))
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(here[:, p, None] - there[None, :, p]), out=bound)
    best = bound.argmin(axis=1)
    distance = squared(vectors - centroids[best])
    reach = np.sqrt(distance) + _SLACK
    measured = len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= reach) & (best != number))
        found = squared(vectors[rows] - centroid)
        measured += len(rows)
        better = (found < distance[rows]) | (found == distance[rows]) & (number < best[rows])
        rows, found = rows[better], found[better]
        best[rows], distance[rows], reach[rows] = number, found, np.sqrt(found) + _SLACK
    return best, distance, measured


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.int64()))


def integer_vectors(df: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    """(key, units): vectors of exactly ``width`` components, none null, infinite or NaN, as integers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return df.where((F.size(vector) == width) & F.coalesce(whole, F.lit(False))).select(F.col(key).alias("key"), units.alias("units"))


def cluster_vectors(vectors: DataFrame, key: str, vector: str, *, width: int, clusters: int, rounds: int, order: Column) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    The first ``clusters`` vectors by ``order``, an expression over ``key``, are the first
    centroids. In each round every vector joins its nearest centroid, and centroids move to the
    floor of their vectors' mean; one without vectors stays. A last assignment follows. Rows
    whose vector is null, has another length or holds null, NaN or infinite components are left
    out; repeated rows count each time. With fewer vectors than ``clusters`` there are fewer
    clusters, with none there are no rows. Components are exact up to about a million.
    """
    units = integer_vectors(vectors, key, vector, width)
    first = units.orderBy(order, "units").limit(clusters).collect()
    centroids = np.array([r["units"] for r in first], dtype=np.int64).reshape(-1, width)
    result = "key {}, cluster int, distance bigint".format(units.schema["key"].dataType.simpleString())
    if not len(centroids):
        empty = units.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).where("false")
        return _with_totals(empty, key, centroids)
    pivots = spread_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["key"], b["units"], _lists(to_pivots(_matrix(b["units"], width), pivots))], ["key", "units", "pivots"])

    schema = f"key {units.schema['key'].dataType.simpleString()}, units array<bigint>, pivots array<bigint>"
    table = stored(units.mapInArrow(measure, schema), "pivot-table")

    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, distance, _ = nearest_centroids(_matrix(b["units"], width), _matrix(b["pivots"], len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([b["key"], pa.array(best, pa.int32()), pa.array(distance, pa.int64())], ["key", "cluster", "distance"])

    return _with_totals(stored(table.mapInArrow(assign, result), "vector-clusters"), key, centroids)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each task sends one row of sums for each cluster."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), dtype=np.int64)
        for b in batches:
            vectors = _matrix(b["units"], width)
            best, _, _ = nearest_centroids(vectors, _matrix(b["pivots"], len(pivots)), centroids, pivots)
            for number in np.unique(best):
                mine = vectors[best == number]
                total[number, :-1] += mine.sum(axis=0)
                total[number, -1] += len(mine)
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), _lists(total[used])], ["cluster", "sums"])

    parts = table.mapInArrow(sums, "cluster int, sums array<bigint>")
    moved = centroids.copy()
    for number, *total in parts.groupBy("cluster").agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]).collect():
        moved[number] = [x // total[-1] for x in total[:-1]]
    return moved


def _with_totals(assigned: DataFrame, key: str, centroids: np.ndarray) -> DataFrame:
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [
        F.struct(F.lit(inertia.get(i, 0)).cast("bigint").alias("inertia"), F.lit(hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()).alias("sha"))
        for i, c in enumerate(centroids)
    ] or [F.struct(F.lit(0).cast("bigint").alias("inertia"), F.lit("").alias("sha"))]
    mine = F.get(F.array(*facts), F.col("cluster"))
    return assigned.select(
        F.col("key").alias(key), "cluster", "distance", mine["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), mine["sha"].alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the 64-component embeddings, after five rounds."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    order = F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")), 256)
    return cluster_vectors(embeddings, "vec_id", "embedding", width=64, clusters=40, rounds=5, order=order)
