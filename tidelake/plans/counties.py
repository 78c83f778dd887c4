"""County reports: daily changes, trailing windows, weeks, milestones and data checks.

Every job starts from the deduplicated county reports (one per fips and date). Windows are
partitioned by fips, whose series has at most one row per day; groupings by state go
through partial aggregation first, so a state holding a large share of lines is combined
on the map side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.grouped import complete_series
from tidelake.operators.series import (
    day_number,
    latest_per_key,
    month_start,
    previous_non_null,
    sum_or_null,
    trailing_days,
    week_start,
    with_deltas,
)
from tidelake.plans.ingest import valid_feed_rows
from tidelake.plans.reports import county_place_rows, county_reports, county_rows
from tidelake.sources.feeds import COUNTIES, STATES


def daily_new_cases(reports: DataFrame) -> DataFrame:
    """Cumulative county reports → daily new cases and deaths per fips."""
    out = with_deltas(reports, ["fips"], "date", {"new_cases": "cases", "new_deaths": "deaths"})
    return out.select("fips", "date", "cases", "deaths", "new_cases", "new_deaths")


def daily_new_cases_by_state(reports: DataFrame) -> DataFrame:
    """Daily new cases and deaths per fips, with the state written on the county's latest report.

    The window lies over the partitioning that the reports already have, so nothing is read or shuffled again.
    """
    located = reports.withColumn("state", F.max_by("state", "date").over(Window.partitionBy("fips")))
    out = with_deltas(located, ["fips"], "date", {"new_cases": "cases", "new_deaths": "deaths"})
    return out.select("state", "fips", "date", "new_cases", "new_deaths")


def county_daily_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily new cases and deaths per county after removing repeated and superseded lines."""
    return daily_new_cases(county_reports(spark, sf_dir))


def county_rolling_7day_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seven-day trailing sum, count and mean of daily new cases per county."""
    daily = county_daily_new_cases(spark, sf_dir)
    out = trailing_days(daily, ["fips"], "date", "new_cases", 7, "new_cases_7d")
    return out.select(
        "fips", "date", "new_cases_7d", "days_present",
        (F.col("new_cases_7d") / F.col("days_present")).alias("avg_7d"),
    )


def weekly_totals(daily: DataFrame) -> DataFrame:
    return (
        daily.withColumn("week_start", week_start(F.col("date")))
        .groupBy("fips", "week_start")
        .agg(
            sum_or_null(F.col("new_cases")).alias("new_cases"),
            sum_or_null(F.col("new_deaths")).alias("new_deaths"),
            F.count("*").cast("int").alias("reports"),
            F.max_by("cases", "date").alias("last_cases"),
        )
    )


def county_weekly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ISO-weekly new cases and deaths per county, with the week's last cumulative count."""
    return weekly_totals(county_daily_new_cases(spark, sf_dir))


def county_first_case_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First report, first case and first death date of every county."""
    return county_reports(spark, sf_dir).groupBy("fips").agg(
        F.min("date").alias("first_report_date"),
        F.min(F.when(F.col("cases") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("deaths") > 0, F.col("date"))).alias("first_death_date"),
    )


def county_peak_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest daily new cases of every county and the earliest day it occurred."""
    daily = county_daily_new_cases(spark, sf_dir).where(F.col("new_cases").isNotNull())
    best = F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date")))
    return daily.groupBy("fips").agg(best.alias("_b")).select(
        "fips", F.col("_b.date").alias("peak_date"), (-F.col("_b.neg")).alias("peak_new_cases")
    )


def county_cumulative_decreases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a county's cumulative cases or deaths fell below the previous report."""
    reports = county_reports(spark, sf_dir)
    stacked = reports.select(
        "fips", "date",
        F.inline(F.array(
            F.struct(F.lit("cases").alias("measure"), F.col("cases").alias("value")),
            F.struct(F.lit("deaths").alias("measure"), F.col("deaths").alias("value")),
        )),
    ).where(F.col("value").isNotNull())
    prev = previous_non_null(F.col("value"), ["fips", "measure"], F.col("date"))
    return (
        stacked.select("*", prev.alias("previous"))
        .where(F.col("previous").isNotNull() & (F.col("value") < F.col("previous")))
        .select(
            "fips", "date", "measure", "previous", "value",
            (F.col("previous").cast("bigint") - F.col("value").cast("bigint")).alias("drop"),
        )
    )


def county_reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of missing report days between consecutive reports of each county."""
    dates = county_reports(spark, sf_dir).select("fips", "date")
    nxt = F.lead("date").over(Window.partitionBy("fips").orderBy("date"))
    return (
        dates.select("fips", "date", nxt.alias("next"))
        .where(F.datediff("next", "date") > 1)
        .select(
            "fips",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("next", 1).alias("gap_end"),
            (F.datediff("next", "date") - 1).cast("int").alias("days"),
        )
    )


def county_case_fatality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest cumulative cases and deaths of every county and deaths per case."""
    latest = county_reports(spark, sf_dir).groupBy("fips").agg(
        F.max(F.struct("date", "cases", "deaths")).alias("_l")
    )
    cases, deaths = F.col("_l.cases"), F.col("_l.deaths")
    return latest.select(
        "fips", F.col("_l.date").alias("date"), cases.alias("cases"), deaths.alias("deaths"),
        F.when(cases > 0, deaths.cast("double") / cases.cast("double")).alias("fatality_ratio"),
    )


def late_report_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per state and delivery delay in days (landing day minus report date)."""
    rows = county_rows(spark, sf_dir).where(F.col("date").isNotNull())
    lag = F.datediff(F.to_date("landed_at"), F.col("date")).cast("int")
    return rows.groupBy("state", lag.alias("lag_days")).agg(F.count("*").alias("rows"))


def _median_of(arr):
    """Median of a sorted non-empty array column (mean of the middle two for an even size)."""
    n = F.size(arr)
    lo = F.element_at(arr, ((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(arr, (n / 2).cast("int") + 1)
    return (lo.cast("double") + hi.cast("double")) / 2


def county_anomaly_scores(spark: SparkSession, sf_dir: str, days: int = 28, min_values: int = 7) -> DataFrame:
    """Robust z-score of each county day's new cases against the previous four weeks.

    The baseline window holds at most ``days`` values per row, so gathering it is bounded.
    """
    daily = county_daily_new_cases(spark, sf_dir).where(F.col("new_cases").isNotNull())
    w = Window.partitionBy("fips").orderBy(day_number(F.col("date"))).rangeBetween(-days, -1)
    base = daily.select("fips", "date", "new_cases", F.array_sort(F.collect_list("new_cases").over(w)).alias("_b"))
    base = base.where(F.size("_b") >= min_values).withColumn("baseline_median", _median_of(F.col("_b")))
    dev = F.array_sort(F.transform("_b", lambda x: F.abs(x.cast("double") - F.col("baseline_median"))))
    base = base.withColumn("mad", _median_of(dev))
    score = F.when(F.col("mad") != 0, (F.col("new_cases") - F.col("baseline_median")) / (F.lit(1.4826) * F.col("mad")))
    return base.select("fips", "date", "new_cases", "baseline_median", "mad", score.alias("score"))


def county_identity_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County codes reported under more than one county name or state."""
    rows = county_rows(spark, sf_dir).where(F.col("fips").isNotNull())
    # Counted by name first: two distinct counts multiply the rows that they get.
    named = rows.groupBy("fips", "country", "state").agg(F.count("*").alias("rows"))
    agg = named.groupBy("fips").agg(
        F.count_distinct("country").alias("names"),
        F.count_distinct("state").alias("states"),
        F.sum("rows").alias("rows"),
    )
    return agg.where((F.col("names") > 1) | (F.col("states") > 1))


def state_rollup(place_rows: DataFrame) -> DataFrame:
    return place_rows.groupBy("state", "date").agg(
        sum_or_null(F.col("cases")).alias("county_cases"),
        sum_or_null(F.col("deaths")).alias("county_deaths"),
        F.count("*").alias("reports"),
    )


def state_rollup_from_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County reports summed to state totals per day (Unknown-county rows included)."""
    return state_rollup(county_place_rows(spark, sf_dir))


def state_reporting_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each state's known counties that reported on each day.

    A county becomes known on its first report for that state; the running count of known
    counties is a window over one row per state and date. Reports that name no state are left out.
    """
    reports = county_reports(spark, sf_dir).select("state", "fips", "date").where(F.col("state").isNotNull())
    first = F.min("date").over(Window.partitionBy("fips", "state"))
    days = reports.withColumn("_new", (F.col("date") == first).cast("bigint")).groupBy("state", "date").agg(
        F.count("*").alias("reporting"), F.sum("_new").alias("_new_known")
    )
    known = F.sum("_new_known").over(Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("state", "date", "reporting", known.alias("known")).select(
        "state", "date", "reporting", "known", (F.col("reporting") / F.col("known")).alias("share")
    )


def top_counties_per_state_week(spark: SparkSession, sf_dir: str, top: int = 5) -> DataFrame:
    """The counties with the most new cases in each state and week.

    ``row_number() <= top`` lets Spark keep a partial top-k per partition before the shuffle.
    """
    daily = daily_new_cases_by_state(county_reports(spark, sf_dir)).withColumn("week_start", week_start(F.col("date")))
    weekly = daily.groupBy("fips", "state", "week_start").agg(sum_or_null(F.col("new_cases")).alias("new_cases"))
    weekly = weekly.where(F.col("new_cases").isNotNull())
    w = Window.partitionBy("state", "week_start").orderBy(F.col("new_cases").desc(), F.col("fips").asc())
    return (
        weekly.select("state", "week_start", "fips", "new_cases", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("state", "week_start", F.col("rank").cast("int").alias("rank"), "fips", "new_cases")
    )


def state_month_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly new cases and deaths by state with state subtotals and a grand total."""
    daily = daily_new_cases_by_state(county_reports(spark, sf_dir)).withColumn("month", month_start(F.col("date")))
    rolled = daily.rollup("state", "month").agg(
        sum_or_null(F.col("new_cases")).alias("new_cases"),
        sum_or_null(F.col("new_deaths")).alias("new_deaths"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "state_month").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "month", "new_cases", "new_deaths")


def approx_distinct_counties_per_state(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact valid rows and a HyperLogLog++ estimate of distinct counties per state."""
    rows = county_rows(spark, sf_dir).where(F.col("state").isNotNull())
    return rows.groupBy("state").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("fips", rsd).cast("double").alias("approx_counties"),
    )


def approx_new_case_quantiles_per_state(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of county daily new cases per state.

    ``percentile_approx`` merges per-partition sketches, so a large state never gathers its
    values in one place; rank error is at most 1/accuracy of n.
    """
    daily = daily_new_cases_by_state(county_reports(spark, sf_dir)).where(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("state").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "state", "n",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )


def county_complete_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each county's cumulative cases for every day, without falls or gaps.

    Falls are smoothed by isotonic regression and missing days interpolated. A county's series
    has one row a day, so it fits a task whatever the volume of deliveries.
    """
    reports = county_reports(spark, sf_dir).where("cases >= 0").select("fips", day_number(F.col("date")).alias("day"), "cases")
    kind = reports.schema["fips"].dataType.simpleString()
    full = reports.groupBy("fips").applyInPandas(complete_series, f"fips {kind}, day int, reported int, total double, new_cases double")
    return full.select("fips", F.date_from_unix_date("day").alias("date"), "reported", "total", "new_cases")


def report_versions(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Every version of a report, with the time from which and until which it was the newest.

    ``rows`` has the keys, the values, and ``landed_at``, ``file_name`` and ``line_no``. Of rows
    that landed at once, the greatest file name and line number count. A row whose values all
    equal those before it opens no version; null equals null.
    """
    rows = latest_per_key(rows.select(*keys, *values, "landed_at", "file_name", "line_no"), [*keys, "landed_at"], order=("file_name", "line_no"))
    in_order = Window.partitionBy(*keys).orderBy("landed_at")
    same = F.lag(F.struct(*values)).over(in_order).eqNullSafe(F.struct(*values))
    opened = rows.select(*keys, *values, F.col("landed_at").alias("valid_from"), same.alias("_same")).where(~F.col("_same")).drop("_same")
    return opened.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))


def us_report_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All versions of the county and state reports, so that past figures can be read again."""
    levels = []
    for level, spec in (("county", COUNTIES), ("state", STATES)):
        rows = valid_feed_rows(spark, sf_dir, spec).where(F.col("date").isNotNull() & F.col("fips").isNotNull())
        levels.append(rows.select(F.lit(level).alias("level"), "fips", "date", "cases", "deaths", "landed_at", "file_name", "line_no"))
    versions = report_versions(levels[0].unionByName(levels[1]), ["level", "fips", "date"], ["cases", "deaths"])
    return versions.select("level", "fips", "date", "valid_from", "valid_to", "cases", "deaths")
