import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidelake.llm.vector_clusters import cluster_vectors, nearest_centroids, spread_pivots, to_pivots


def plain(rows, width, clusters, rounds):
    """Every distance computed, in Python integers."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]
    assign = lambda: [min((apart(v, c), i) for i, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == i]
            if mine:
                centroids[i] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    total = lambda i=None: sum(d for d, c in found if i in (None, c))
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((k, c, d, total(c), total(), sha(centroids[c])) for (k, _), (d, c) in zip(kept, found))


def clustered(spark, rows, **options):
    df = spark.createDataFrame(rows, "id bigint, v array<float>")
    order = F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")), 256)
    return sorted(tuple(r) for r in cluster_vectors(df, "id", "v", order=order, **options).collect())


def test_clusters_equal_those_of_a_plain_version(spark):
    draw = random.Random(5)
    rows = [(i, [float(np.float32(draw.gauss(i % 7, 0.4))) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(60)]  # one vector many times
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]), (504, [math.nan] * 6), (505, [math.inf] * 6), (506, [-4000.5] * 6)]
    assert clustered(spark, rows, width=6, clusters=12, rounds=4) == plain(rows, 6, 12, 4)


def test_fewer_vectors_than_clusters_and_none_at_all(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-0.001, 2.0])]
    assert clustered(spark, rows, width=2, clusters=5, rounds=2) == plain(rows, 2, 5, 2)
    assert clustered(spark, [(1, None)], width=2, clusters=5, rounds=2) == []


def test_pivots_spare_distances_in_separate_groups():
    draw = np.random.default_rng(1)
    centres = draw.integers(-9000, 9000, (20, 8))
    vectors = centres[draw.integers(0, 20, 500)] + draw.integers(-20, 20, (500, 8))
    pivots = spread_pivots(centres, 8)
    best, distance, measured = nearest_centroids(vectors, to_pivots(vectors, pivots), centres, pivots)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 0.2 * every.size
