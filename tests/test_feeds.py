"""Ingest and reports on the given small tables (sf0.001 and the odd copy) against plain
Python versions of the same rules."""

import datetime as dt
import math

import brute
import brute_reports as br
import pyarrow.parquet as pq
import pytest

from tidelake.plans import cities, counties, registry, reports, states
from tidelake.plans.ingest import stored_schema, tagged_feed
from tidelake.sources import feeds

COUNTY_TYPES = ["date", "string", "string", "integer"] + ["integer"] * 6
COUNTY_NAMES = ["date", "country", "state", "fips", "cases", "deaths", "confirmed_cases", "confirmed_deaths", "probable_cases", "probable_deaths"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("spec", feeds.ALL_DATASETS, ids=lambda s: s.name)
def test_tagging_matches_rules(spark, folder, spec):
    stored = stored_schema(spark, folder, spec)
    fields = [(f.name, f.dataType.typeName()) for f in stored.data_fields]
    feed = pq.read_table(f"{folder}/{spec.feed}.parquet").to_pandas()
    expected = {}
    for r in feed.itertuples():
        if spec.fmt == "csv":
            if r.line_no <= 1:
                continue
            p = brute.parse_csv_line(r.line, [t for _, t in fields])
            if p is not None:
                expected[(r.file_name, r.line_no)] = (p[1], [_norm(v) for v in p[0]])
        else:
            for el, vals, bad in brute.parse_json_line(r.line, fields):
                expected[(r.file_name, r.line_no, el)] = (bad, [_norm(v) for v in vals])
    got = {}
    for row in tagged_feed(spark, folder, spec).collect():
        key = (row.file_name, row.line_no) if spec.fmt == "csv" else (row.file_name, row.line_no, row.element)
        verdict = row.Corrupted if spec.fmt == "csv" else row.corrupt
        got[key] = (verdict, [_norm(row[n]) for n, _ in fields])
    assert got == expected


def _county_reports(folder):
    rows = br.parsed(folder, "county_feed", COUNTY_TYPES, COUNTY_NAMES)
    rows = rows[rows["date"].notna() & rows["fips"].notna()]
    return br.latest(rows, ["fips", "date"])


def test_county_daily_new_cases(spark, folder):
    rep = _county_reports(folder).copy()
    rep["new_cases"] = br.deltas(rep, "fips", "date", "cases")
    rep["new_deaths"] = br.deltas(rep, "fips", "date", "deaths")
    expected = {
        (int(r.fips), r.date): (r.cases, r.deaths, r.new_cases, r.new_deaths)
        for r in rep.itertuples()
    }
    expected = {k: tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in v) for k, v in expected.items()}
    got = {(r.fips, r.date): (r.cases, r.deaths, r.new_cases, r.new_deaths) for r in counties.county_daily_new_cases(spark, folder).collect()}
    assert got == expected


def test_county_rolling_window_is_calendar_based(spark, folder):
    daily = {(r.fips, r.date): r.new_cases for r in counties.county_daily_new_cases(spark, folder).collect()}
    for r in counties.county_rolling_7day_new_cases(spark, folder).collect():
        vals = [daily.get((r.fips, r.date - dt.timedelta(days=i))) for i in range(7)]
        vals = [v for v in vals if v is not None]
        assert r.days_present == len(vals)
        assert r.new_cases_7d == (sum(vals) if vals else None)


def test_county_reporting_gaps(spark, folder):
    rep = _county_reports(folder)
    expected = set()
    for fips, g in rep.groupby("fips"):
        ds = sorted(g["date"])
        for a, b in zip(ds, ds[1:]):
            if (b - a).days > 1:
                expected.add((int(fips), a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    got = {tuple(r) for r in counties.county_reporting_gaps(spark, folder).collect()}
    assert got == expected


def test_state_reporting_completeness(spark, folder):
    rep = _county_reports(folder)
    got = {(r.state, r.date): (r.reporting, r.known) for r in counties.state_reporting_completeness(spark, folder).collect()}
    for (state, date), (reporting, known) in list(got.items())[:200]:
        g = rep[rep["state"] == state] if state is not None else rep[rep["state"].isna()]
        assert reporting == g[g["date"] == date]["fips"].nunique()
        assert known == g[g["date"] <= date]["fips"].nunique()


def test_approx_counts_within_bounds(spark, folder):
    rows = br.parsed(folder, "county_feed", COUNTY_TYPES, COUNTY_NAMES)
    rows = rows[rows["state"].notna()]
    exact = rows.groupby("state")["fips"].nunique()
    for r in counties.approx_distinct_counties_per_state(spark, folder).collect():
        assert abs(r.approx_counties - exact[r.state]) <= 0.05 * exact[r.state]
        assert r.rows == int((rows["state"] == r.state).sum())


def test_quantile_ranks_within_bounds(spark, folder):
    daily = counties.county_daily_new_cases(spark, folder).toPandas()
    rep = counties.county_reports(spark, folder).toPandas()
    state_of = rep.sort_values("date").groupby("fips").tail(1).set_index("fips")["state"]
    daily = daily[daily["new_cases"].notna()].copy()
    daily["state"] = daily["fips"].map(state_of)
    for r in counties.approx_new_case_quantiles_per_state(spark, folder).collect():
        vals = sorted(daily[daily["state"] == r.state]["new_cases"].astype(int))
        n = len(vals)
        assert r.n == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_schema_registry(spark, folder):
    rows = registry.schema_registry_fields(spark, folder).collect()
    rejected = [r for r in rows if not r.accepted]
    assert all(r.position == 0 and r.field_name is None for r in rejected)
    assert any(r.dataset == "cities" for r in rejected)
    county = sorted((r.position, r.field_name) for r in rows if r.dataset == "covid_us_counties")
    assert county[1] == (2, "country") and county[-1][1] == "Corrupted"
    changes = {(r.dataset, r.field_name): r.change for r in registry.schema_version_changes(spark, folder).collect()}
    assert changes[("covid_us", "deaths")] == "added"


def test_city_population(spark, folder):
    latest = {r.city: r for r in cities.city_population_latest(spark, folder).collect()}
    for r in cities.city_population_trend(spark, folder).collect():
        assert r.last_date == latest[r.city].date_collected and r.first_date < r.last_date
        assert r.change == r.last_population - r.first_population


def test_national_vs_states(spark, folder):
    for r in states.national_vs_state_reconciliation(spark, folder).collect():
        if r.national_cases is not None and r.states_cases is not None:
            assert r.cases_difference == r.national_cases - r.states_cases
        assert r.states >= 0


@pytest.mark.parametrize("report", [reports.county_reports, reports.county_place_rows])
def test_reports_of_a_larger_feed_lie_in_more_tasks(spark, data_dir, monkeypatch, report):
    folder = str(data_dir / "sf0.001")
    lines = spark.read.parquet(f"{folder}/county_feed.parquet").count()
    monkeypatch.setattr(feeds, "TASK_LINES", lines // 20)
    assert report(spark, folder).rdd.getNumPartitions() >= 20


@pytest.mark.parametrize("report", [reports.county_reports, reports.county_place_rows])
def test_tasks_that_sort_reports_hold_fewer_lines_than_tasks_that_parse(spark, data_dir, monkeypatch, report):
    folder = str(data_dir / "sf0.001")
    lines = spark.read.parquet(f"{folder}/county_feed.parquet").count()
    monkeypatch.setattr(feeds, "TASK_LINES", lines // 20)
    assert report(spark, folder).rdd.getNumPartitions() >= 4 * 20
