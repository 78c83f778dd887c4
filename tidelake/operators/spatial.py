"""Exact spatial joins on the sphere without comparing all pairs.

Points are bucketed on a grid over their 3D coordinates. A chord never exceeds the
great-circle distance, and two points whose cells differ by two or more along an axis are
more than one cell size apart, so a point's 3x3x3 block of cells holds every point within
one cell size of it. That bound makes the grid joins exact:

* ``nearest_neighbours`` starts with small cells and doubles them only for points whose
  k-th candidate is not yet proven nearest, so dense areas resolve on fine cells and
  sparse ones on coarse cells, and each probe only meets its own neighbourhood.
* ``proximity_components`` links points within a distance. Points sharing a cell small
  enough to be a clique are joined as a star (no pairs), and pairs are formed only across
  nearby cells.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidelake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz
from tidelake.operators.components import connected_components


def _with_xyz(points: DataFrame) -> DataFrame:
    x, y, z = unit_xyz(F.col("lat"), F.col("lon"))
    return points.select("code", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def _cell(size_km: float):
    return [F.floor(F.col(a) / F.lit(size_km)).cast("long").alias(f"c{a}") for a in ("x", "y", "z")]


def _offsets(reach: int, half: bool = False) -> list[tuple[int, int, int]]:
    offs = list(itertools.product(range(-reach, reach + 1), repeat=3))
    if half:
        offs = [o for o in offs if o > (0, 0, 0)]
    return offs


def _explode_offsets(df: DataFrame, offs: list) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offs])
    return df.select("*", F.inline(arr)).select(
        *[c for c in df.columns if c not in ("cx", "cy", "cz")],
        (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cz") + F.col("dz")).alias("cz"),
    )


def _start_size(pts: DataFrame, n: int, k: int) -> float:
    """A first cell size from the data: the spacing k points would have if the points were
    spread evenly over the two widest extents of their bounding box, quartered so that
    dense areas still start on fine cells."""
    b = pts.agg(*[F.max(c) - F.min(c) for c in ("x", "y", "z")]).first()
    extents = sorted(float(v or 0.0) for v in b)
    area = max(extents[1] * extents[2], 1.0)
    return max(1.0, math.sqrt(area * k / max(n, 1)) / 4)


def nearest_neighbours(points: DataFrame, k: int = 3, start_km: float | None = None) -> DataFrame:
    """(code, rank, neighbour, distance_km) for the ``k`` nearest other points of each point.

    ``points`` has ``code``, ``lat``, ``lon``. Ties in distance go to the smaller code.
    Each round's candidates are checkpointed once; only unresolved points go on to the
    next, coarser round.
    """
    pts = _with_xyz(points).checkpoint()
    n = pts.count()
    size = start_km or _start_size(pts, n, k)
    pending = pts.select("code")
    done = []
    while True:
        grid = pts.select("code", "lat", "lon", *_cell(size))
        probes = _explode_offsets(grid.join(pending, "code", "left_semi"), _offsets(1))
        cand = probes.alias("p").join(grid.alias("q"), ["cx", "cy", "cz"]).where(F.col("p.code") != F.col("q.code"))
        cand = cand.select(
            F.col("p.code").alias("code"), F.col("q.code").alias("neighbour"),
            haversine_km(F.col("p.lat"), F.col("p.lon"), F.col("q.lat"), F.col("q.lon")).alias("distance_km"),
        )
        w = Window.partitionBy("code").orderBy("distance_km", "neighbour")
        top = cand.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).checkpoint()
        covers_all = size >= 2 * EARTH_RADIUS_KM
        stats = top.groupBy("code").agg(F.count("*").alias("n"), F.max("distance_km").alias("kth"))
        proven = stats if covers_all else stats.where((F.col("n") == k) & (F.col("kth") <= size))
        done.append(top.join(proven.select("code"), "code", "left_semi"))
        if covers_all:
            break
        pending = pending.join(proven.select("code"), "code", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("code", "rank", "neighbour", "distance_km")


def proximity_edges(points: DataFrame, within_km: float) -> DataFrame:
    """Edges (src, dst) that connect exactly the points lying within ``within_km`` of each other.

    Cells have edge ``within_km / 2``; their diagonal chord is 0.87 ``within_km`` and the
    matching arc is shorter than ``within_km``, so all points of one cell are mutually
    linked and are tied to the cell's smallest code. Other pairs come from cells at most
    two apart per axis, each unordered cell pair once.
    """
    size = within_km / 2.0
    chord = size * math.sqrt(3)
    assert 2 * EARTH_RADIUS_KM * math.asin(min(1.0, chord / (2 * EARTH_RADIUS_KM))) <= within_km
    pts = _with_xyz(points).select("code", "lat", "lon", *_cell(size)).checkpoint()
    heads = pts.groupBy("cx", "cy", "cz").agg(F.min("code").alias("head"))
    star = pts.join(heads, ["cx", "cy", "cz"]).where(F.col("code") != F.col("head")).select(
        F.col("head").alias("src"), F.col("code").alias("dst")
    )
    shifted = _explode_offsets(pts, _offsets(2, half=True))
    pairs = shifted.alias("p").join(pts.alias("q"), ["cx", "cy", "cz"]).where(
        haversine_km(F.col("p.lat"), F.col("p.lon"), F.col("q.lat"), F.col("q.lon")) <= F.lit(within_km)
    ).select(F.col("p.code").alias("src"), F.col("q.code").alias("dst"))
    return star.unionByName(pairs)


def proximity_components(points: DataFrame, within_km: float) -> DataFrame:
    """(code, component, component_size): groups linked transitively by distance ``<= within_km``.

    ``component`` is the smallest code in the group.
    """
    edges = proximity_edges(points, within_km)
    comp = connected_components(points.select(F.col("code").alias("id")), edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("code"), "component", "component_size")
