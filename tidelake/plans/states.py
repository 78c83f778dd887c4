"""State and national reports: daily changes, rankings, growth and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.series import day_number, sum_or_null, trailing_days, week_start, with_deltas
from tidelake.plans.counties import state_rollup
from tidelake.plans.reports import county_place_rows, national_reports, state_reports


def _diff(a: str, b: str):
    return F.col(a).cast("bigint") - F.col(b).cast("bigint")


def state_daily_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily new cases and deaths per state from the state feed's cumulative counts."""
    out = with_deltas(state_reports(spark, sf_dir), ["state"], "date", {"new_cases": "cases", "new_deaths": "deaths"})
    return out.select("state", "date", "fips", "cases", "deaths", "new_cases", "new_deaths")


def state_rolling_7day_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seven-day trailing sum, count and mean of daily new cases per state."""
    out = trailing_days(state_daily_new_cases(spark, sf_dir), ["state"], "date", "new_cases", 7, "new_cases_7d")
    return out.select(
        "state", "date", "new_cases_7d", "days_present",
        (F.col("new_cases_7d") / F.col("days_present")).alias("avg_7d"),
    )


def state_weekly_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    daily = state_daily_new_cases(spark, sf_dir).where(F.col("new_cases").isNotNull())
    return daily.groupBy("state", week_start(F.col("date")).alias("week_start")).agg(
        F.sum("new_cases").alias("weekly_new_cases")
    )


def state_rank_by_weekly_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank of every state by new cases within each ISO week (ties share the lowest rank)."""
    weekly = state_weekly_new_cases(spark, sf_dir)
    w = Window.partitionBy("week_start").orderBy(F.col("weekly_new_cases").desc())
    return weekly.select("week_start", "state", "weekly_new_cases", F.rank().over(w).cast("int").alias("rank"))


def state_weekly_growth_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Week-over-week growth of each state's new cases."""
    weekly = state_weekly_new_cases(spark, sf_dir)
    w = Window.partitionBy("state").orderBy("week_start")
    prev_week, prev_val = F.lag("week_start").over(w), F.lag("weekly_new_cases").over(w)
    prev = F.when(F.datediff(F.col("week_start"), prev_week) == 7, prev_val)
    out = weekly.select("state", "week_start", "weekly_new_cases", prev.alias("previous_week_new_cases"))
    growth = F.when(
        F.col("previous_week_new_cases") > 0,
        F.col("weekly_new_cases") / F.col("previous_week_new_cases") - 1,
    )
    return out.select("*", growth.alias("growth_rate"))


def state_vs_county_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's reported totals against the sum of its county reports, day by day."""
    states = state_reports(spark, sf_dir).select(
        "state", "date", F.col("cases").alias("state_cases"), F.col("deaths").alias("state_deaths")
    )
    counties = state_rollup(county_place_rows(spark, sf_dir)).drop("reports")
    j = states.join(counties, ["state", "date"], "full_outer")
    return j.select(
        "state", "date", "state_cases", "county_cases", _diff("state_cases", "county_cases").alias("cases_difference"),
        "state_deaths", "county_deaths", _diff("state_deaths", "county_deaths").alias("deaths_difference"),
    )


def national_daily(reports: DataFrame) -> DataFrame:
    out = with_deltas(reports.withColumn("_all", F.lit(0)), ["_all"], "date", {"new_cases": "cases", "new_deaths": "deaths"})
    return out.drop("_all")


def national_daily_new_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily national new cases and deaths with a seven-day mean of new cases.

    The national series has one row per day, so its single window partition stays small.
    """
    daily = national_daily(national_reports(spark, sf_dir))
    w = Window.orderBy(day_number(F.col("date"))).rangeBetween(-6, 0)
    return daily.select("date", "cases", "deaths", "new_cases", "new_deaths", F.avg("new_cases").over(w).alias("avg_7d"))


def national_vs_state_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National daily totals against the sum of that day's state reports."""
    nat = national_reports(spark, sf_dir).select(
        "date", F.col("cases").alias("national_cases"), F.col("deaths").alias("national_deaths")
    )
    st = state_reports(spark, sf_dir).groupBy("date").agg(
        sum_or_null(F.col("cases")).alias("states_cases"),
        sum_or_null(F.col("deaths")).alias("states_deaths"),
        F.count("*").alias("states"),
    )
    j = nat.join(st, "date", "full_outer")
    return j.select(
        "date", "national_cases", "states_cases", _diff("national_cases", "states_cases").alias("cases_difference"),
        "national_deaths", "states_deaths", _diff("national_deaths", "states_deaths").alias("deaths_difference"),
        F.coalesce(F.col("states"), F.lit(0)).alias("states"),
    )


def lagged_rank_correlation(df: DataFrame, place: str, day: str, leading: str, following: str, lags: int) -> DataFrame:
    """Spearman's correlation of ``leading`` with ``following`` 0 to ``lags`` days later, for each place.

    Only days on which both are known make a pair. Equal values share the mean of their ranks.
    Ranks are doubled to stay whole, so all sums are exact. The correlation is null where one
    side has a single value throughout.
    """
    known = df.select(place, F.col(day).alias("day"), leading, following)
    later = known.where(F.col(following).isNotNull()).select(
        place, F.col(following).alias("y"), F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag_days"), F.col("day").alias("_day")
    ).select(place, "y", "lag_days", F.date_sub("_day", F.col("lag_days")).alias("day"))
    pairs = known.where(F.col(leading).isNotNull()).select(place, "day", F.col(leading).alias("x")).join(later, [place, "day"])

    def ranks(value: str):
        # Twice the mean rank of equal values: the first of their ranks plus the last.
        same = F.count("*").over(Window.partitionBy(place, "lag_days", value))
        return 2 * F.rank().over(Window.partitionBy(place, "lag_days").orderBy(value)) + same - 1

    ranked = pairs.select(place, "lag_days", ranks("x").cast("bigint").alias("x"), ranks("y").cast("bigint").alias("y"))
    total = lambda c: F.sum(c).cast("decimal(38,0)")
    sums = ranked.groupBy(place, "lag_days").agg(
        F.count("*").alias("pairs"), *[total(c).alias(n) for n, c in (("x", F.col("x")), ("y", F.col("y")), ("xx", F.col("x") * F.col("x")), ("yy", F.col("y") * F.col("y")), ("xy", F.col("x") * F.col("y")))]
    )
    spread = lambda both, a, b: (F.col("pairs") * F.col(both) - F.col(a) * F.col(b)).cast("double")
    xx, yy = spread("xx", "x", "x"), spread("yy", "y", "y")
    return sums.select(place, "lag_days", "pairs", F.when((xx > 0) & (yy > 0), spread("xy", "x", "y") / F.sqrt(xx) / F.sqrt(yy)).alias("correlation"))


def state_case_death_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How closely each state's new deaths follow its new cases, at delays of up to four weeks."""
    return lagged_rank_correlation(state_daily_new_cases(spark, sf_dir), "state", "date", "new_cases", "new_deaths", 28)
