"""Splitting a sort order into many ranges of about equal weight, with SQL functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges that an order is split into; far more than tasks, so that each holds a small share.
RANGES = 2048
# Sampled keys for each range. More make the ranges more even.
OVERSAMPLE = 8


def sampled_splitters(df: DataFrame, key: Column, weight: Column, tie: Column, ranges: int = RANGES) -> list[int]:
    """Boundaries between ranges of about equal total weight, from a weighted sample of keys.

    A row is drawn with a chance in proportion to its weight, decided by a hash of ``tie``, so
    reruns agree. About ``ranges * OVERSAMPLE`` keys come to the driver, whatever the input.
    """
    total = df.agg(F.sum(weight)).first()[0] or 0
    if not total:
        return []
    chance = (F.xxhash64(tie, F.lit("splitters")) / F.lit(2.0**64)) + 0.5
    sample = sorted(r[0] for r in df.where(chance * F.lit(float(total)) < weight * ranges * OVERSAMPLE).select(key).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters not above ``key``: looked up in a coarse list, then in one fine list."""
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters)) + 1
    fine = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    literal = lambda values: F.expr("array(" + ",".join(f"{v}L" if v > -(2**63) else "(-9223372036854775807L - 1)" for v in values) + ")")
    lists = F.array(*(literal(x) for x in fine))
    below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    coarse = below(literal([x[0] for x in fine]))
    return F.when(coarse == 0, 0).otherwise((coarse - 1) * step + below(F.element_at(lists, F.greatest(coarse, F.lit(1)))))
