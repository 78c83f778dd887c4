"""Report versions, complete series and lagged correlation against plain versions, on rows made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd

from tidelake.operators.grouped import complete_series, never_falling
from tidelake.plans import counties, states

DAY = dt.date(2021, 3, 1)


def test_versions_open_only_where_figures_change(spark):
    draw = random.Random(3)
    moments = [dt.datetime(2021, 3, 1) + dt.timedelta(hours=h) for h in range(12)]
    rows = [(k, DAY, draw.choice([None, 1, 2]), draw.choice([None, 5]), draw.choice(moments), draw.choice("ab"), n) for n, k in enumerate(draw.choices([1, 2, 3, None], k=150))]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "fips int, date date, cases int, deaths int, landed_at timestamp_ntz, file_name string, line_no int")
    got = counties.report_versions(df, ["fips", "date"], ["cases", "deaths"]).select("fips", "cases", "deaths", "valid_from", "valid_to").collect()
    want = []
    for fips in {r[0] for r in rows}:
        last = {}
        for r in sorted((r for r in rows if r[0] == fips), key=lambda r: r[4:]):
            last[r[4]] = (r[2], r[3])
        opened = [(at, v) for (at, v), before in zip(sorted(last.items()), [None, *[v for _, v in sorted(last.items())]]) if v != before]
        want += [(fips, *v, at, after) for (at, v), after in zip(opened, [at for at, _ in opened[1:]] + [None])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_series_without_falls_is_nearer():
    draw = np.random.default_rng(2)
    for n in range(1, 9):
        for _ in range(30):
            values = draw.integers(0, 9, n)
            means = lambda i, j: values[i : j + 1].mean()
            best = [max(min(means(j, k) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]
            assert np.allclose(never_falling(values), best)
    assert never_falling(np.array([1, 4, 4, 9])).tolist() == [1, 4, 4, 9]


def test_missing_days_lie_on_a_line():
    pdf = pd.DataFrame({"fips": [7] * 4, "day": [10, 16, 13, 17], "cases": [4, 8, 10, 12]})
    out = complete_series(pdf)
    assert out["day"].tolist() == list(range(10, 18))
    assert np.allclose(out["total"], [4, 17 / 3, 22 / 3, 9, 9, 9, 9, 12]) and np.allclose(out["new_cases"].cumsum(), out["total"])
    assert [None if pd.isna(x) else int(x) for x in out["reported"]] == [4, None, None, 10, None, None, 8, 12]


def test_complete_series_keeps_sums(spark, data_dir):
    rows = counties.county_complete_series(spark, str(data_dir / "sf0.001")).toPandas()
    assert (rows["new_cases"] >= 0).all()
    known = rows[rows["reported"].notna()].groupby("fips")[["reported", "total"]].sum()
    assert len(known) and np.allclose(known["reported"], known["total"])
    for _, county in rows.sort_values("date").groupby("fips"):
        assert (pd.to_datetime(county["date"]).diff().dropna() == pd.Timedelta(days=1)).all()


def test_lagged_correlation_equals_that_of_ranks(spark):
    draw = random.Random(8)
    rows = [(p, DAY + dt.timedelta(days=d), draw.choice([None, -3, *range(9)]), draw.choice([None, *range(6)])) for p in "ab" for d in range(40) if d % 7]
    rows += [("c", DAY + dt.timedelta(days=d), 5, d) for d in range(3)] + [("d", DAY, None, 1)]
    df = spark.createDataFrame(rows, "state string, date date, x bigint, y bigint")
    got = {(r.state, r.lag_days): (r.pairs, r.correlation) for r in states.lagged_rank_correlation(df, "state", "date", "x", "y", 28).collect()}
    known = {(p, d): (x, y) for p, d, x, y in rows}
    want = {}
    for place, lag in itertools.product("abcd", range(29)):
        pairs = [(x, known[place, d + dt.timedelta(days=lag)][1]) for (p, d), (x, _) in known.items() if p == place and (place, d + dt.timedelta(days=lag)) in known]
        pairs = pd.DataFrame([p for p in pairs if None not in p], columns=["x", "y"])
        if len(pairs):
            want[place, lag] = len(pairs), pairs["x"].rank().corr(pairs["y"].rank()) if pairs["x"].nunique() > 1 and pairs["y"].nunique() > 1 else None
    assert got.keys() == want.keys()
    for key, (n, value) in want.items():
        assert got[key][0] == n and (got[key][1] is None if value is None else math.isclose(got[key][1], value, abs_tol=1e-12))
