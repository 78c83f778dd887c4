"""Plain pandas/Python versions of report queries, for comparison on small tables."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq

import brute


def parsed(data_dir, feed: str, types: list[str], names: list[str]) -> pd.DataFrame:
    """Valid rows of a CSV feed with lineage, parsed by the plain-Python rules."""
    t = pq.read_table(f"{data_dir}/{feed}.parquet").to_pandas()
    out = []
    for r in t.itertuples():
        if r.line_no <= 1:
            continue
        p = brute.parse_csv_line(r.line, types)
        if p is None or p[1] is not None:
            continue
        out.append([r.file_name, r.line_no, r.landed_at, *p[0]])
    return pd.DataFrame(out, columns=["file_name", "line_no", "landed_at", *names])


def latest(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.sort_values(["landed_at", "file_name", "line_no"])
    return df.groupby(keys, dropna=False, as_index=False).tail(1)


def deltas(df: pd.DataFrame, key: str, order: str, src: str) -> pd.Series:
    out = pd.Series(index=df.index, dtype="object")
    for _, g in df.sort_values(order).groupby(key):
        prev = None
        for idx, v in zip(g.index, g[src]):
            if v is None or (isinstance(v, float) and math.isnan(v)):
                out[idx] = None
                continue
            out[idx] = int(v) if prev is None else int(v) - prev
            prev = int(v)
    return out


def haversine(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))
