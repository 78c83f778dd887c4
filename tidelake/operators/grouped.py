"""Per-group pandas functions run by ``applyInPandas``.

Each takes one group (one place's series, bounded by the calendar) and returns its rows.
The module is shipped to Python workers by value, so workers need nothing installed
beyond numpy and pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def doubling_days(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each day with a positive total, days back to the latest earlier day whose total
    times two is at most today's. Binary search over a sparse table of range minima:
    O(n log n) for one region's series."""
    pdf = pdf.sort_values("day").reset_index(drop=True)
    known = pdf["total"].notna().to_numpy()
    vals = np.where(known, pdf["total"].fillna(0).to_numpy(dtype="float64"), np.inf)
    days = pdf["day_num"].to_numpy(dtype="int64")
    n = len(vals)
    table = [vals]
    k = 1
    while (1 << k) <= n:
        prev = table[-1]
        half = 1 << (k - 1)
        table.append(np.minimum(prev[:-half], prev[half:]))
        k += 1

    def range_min(lo, hi):  # inclusive bounds
        j = (hi - lo + 1).bit_length() - 1
        return min(table[j][lo], table[j][hi - (1 << j) + 1])

    out_days, out_vals, out_dd = [], [], []
    for i in range(n):
        if not known[i] or vals[i] <= 0:
            continue
        target = vals[i] / 2.0
        result = None
        if i > 0 and range_min(0, i - 1) <= target:
            lo, hi = 0, i - 1  # largest j with min(vals[j..i-1]) <= target
            while lo < hi:
                mid = (lo + hi + 1) // 2
                if range_min(mid, i - 1) <= target:
                    lo = mid
                else:
                    hi = mid - 1
            result = int(days[i] - days[lo])
        out_days.append(pdf["day"].iloc[i])
        out_vals.append(int(vals[i]))
        out_dd.append(result)
    return pd.DataFrame({
        "region_code": pd.Series([pdf["region_code"].iloc[0]] * len(out_days), dtype="int32"),
        "day": out_days,
        "total_positive": pd.Series(out_vals, dtype="int32"),
        "doubling_days": pd.Series(out_dd, dtype="Int32"),
    })


def never_falling(values: np.ndarray) -> np.ndarray:
    """The series that never falls and has the least sum of squared differences from ``values``.

    Neighbouring blocks whose means fall are pooled until none do (pool adjacent violators).
    Sums of whole numbers stay exact, so a series without falls comes back as it is.
    """
    sums: list[float] = []
    sizes: list[int] = []
    for value in values.tolist():
        total, n = value, 1
        while sums and sums[-1] * n > total * sizes[-1]:
            total += sums.pop()
            n += sizes.pop()
        sums.append(total)
        sizes.append(n)
    return np.repeat([s / n for s, n in zip(sums, sizes)], sizes)


def complete_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """A place's cumulative reports (fips, day, cases) as one row for every day, without falls.

    Days without a report lie on the straight line between the reports around them.
    """
    pdf = pdf.sort_values("day")
    at = pdf["day"].to_numpy(dtype="int64")
    cases = pdf["cases"].to_numpy(dtype="int64")
    fitted = never_falling(cases)
    days = np.arange(at[0], at[-1] + 1)
    after = np.searchsorted(at, days)  # the report on the day or the next one
    before = np.maximum(after - (at[after] != days), 0)
    rise, span = fitted[after] - fitted[before], np.maximum(at[after] - at[before], 1)
    total = np.minimum(fitted[before] + rise * (days - at[before]) / span, fitted[after])
    reported = pd.array(np.zeros(len(days), dtype="int64"), dtype="Int64")
    reported[:] = pd.NA
    reported[at - at[0]] = cases
    return pd.DataFrame({
        "fips": pdf["fips"].iloc[0], "day": days, "reported": reported, "total": total, "new_cases": np.diff(total, prepend=0.0),
    })
