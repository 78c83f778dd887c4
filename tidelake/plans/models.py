"""Descriptive and predictive models over the report series, trained with Spark.

* ``county_curve_clusters``: k-means over each county's weekly new-case curve scaled to
  its own peak, so counties group by the shape of their epidemic, not its size.
* ``county_case_forecast``: per-county damped log-linear trend of the 7-day mean of new
  cases over the last four weeks, fitted with the ``regr_slope``/``regr_intercept``
  aggregates (one grouped pass, no per-county loop), projected 14 days ahead.
* ``region_icu_forecast``: one linear model per horizon, pooled over regions, predicting
  the change in intensive-care occupancy from the past week's change in occupancy and in
  new cases.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.series import day_number
from tidelake.plans.counties import daily_new_cases, weekly_totals
from tidelake.plans.italy import _region_daily
from tidelake.plans.reports import county_reports, region_reports


def curve_vectors(weekly: DataFrame) -> DataFrame:
    """(fips, features): each county's weekly new cases on a shared week axis, scaled to 0..1."""
    bounds = weekly.agg(F.min("week_start").alias("w0"), F.max("week_start").alias("w1")).first()
    w0, w1 = F.lit(bounds["w0"]), F.lit(bounds["w1"])
    indexed = weekly.select(
        "fips", (F.datediff("week_start", w0) / 7).cast("int").alias("i"),
        (F.datediff(w1, w0) / 7).cast("int").alias("n"),
        F.greatest(F.coalesce(F.col("new_cases"), F.lit(0)), F.lit(0)).cast("double").alias("v"),
    )
    per = indexed.groupBy("fips", "n").agg(F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.col("n")), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    per = per.select("fips", dense.alias("curve"))
    peak = F.array_max("curve")
    scaled = F.when(peak > 0, F.transform("curve", lambda x: x / peak)).otherwise(F.col("curve"))
    return per.select("fips", array_to_vector(scaled).alias("features"), peak.alias("peak"), F.aggregate("curve", F.lit(0.0), lambda a, x: a + x).alias("total"))


def county_curve_clusters(spark: SparkSession, sf_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster counties by the shape of their weekly new-case curves.

    The curve of a county has one value per calendar week, so each row is bounded by the
    calendar and gathering it per county is safe; k-means itself is distributed.
    """
    reports = county_reports(spark, sf_dir)
    # Read for the week axis, the curves and the peak weeks, so the feed is parsed for it only once.
    weekly = weekly_totals(daily_new_cases(reports)).select("fips", "week_start", "new_cases").checkpoint()
    weekly = weekly.repartition(weekly.rdd.getNumPartitions(), "fips")  # as the reports are; the first centres depend on it
    vecs = curve_vectors(weekly).checkpoint()
    n = vecs.count()
    if n == 0:
        return vecs.select("fips", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("cluster_size"),
                           F.lit(None).cast("date").alias("peak_week_start"), F.lit(0).cast("bigint").alias("total_new_cases"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("fips", F.col("cluster").cast("int").alias("cluster"), F.col("total").cast("bigint").alias("total_new_cases"))
    peak_week = weekly.where(F.col("new_cases").isNotNull()).groupBy("fips").agg(
        F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("week_start").alias("w"))).alias("_p")
    ).select("fips", F.col("_p.w").alias("peak_week_start"))
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return assigned.join(sizes, "cluster").join(peak_week, "fips", "left").select(
        "fips", "cluster", "cluster_size", "peak_week_start", "total_new_cases"
    )


def trend_forecast(
    daily: DataFrame, key: str, date_col: str, value: str, fit_days: int = 28, horizon: int = 14, damping: float = 1.0
) -> DataFrame:
    """Damped log-linear trend of the trailing 7-day mean, projected ``horizon`` days past
    each series' last date.

    The slope is fitted over the last ``fit_days`` days, each mean placed at the centre of
    its window (three days back) so the trend is not biased by the lag of a trailing mean.
    The forecast starts from the last 7-day mean and follows ``damping`` times that slope:
    1 follows the fitted trend, 0 carries the last mean forward.

    Returns (key, base_date, forecast_date, horizon_days, predicted, slope_per_day).
    """
    w7 = Window.partitionBy(key).orderBy(day_number(F.col(date_col))).rangeBetween(-6, 0)
    smooth = daily.where(F.col(value).isNotNull()).select(
        key, date_col, day_number(F.col(date_col)).alias("x"),
        F.avg(F.greatest(F.col(value).cast("double"), F.lit(0.0))).over(w7).alias("m7"),
    )
    last = smooth.groupBy(key).agg(F.max("x").alias("x_last"))
    recent = smooth.join(last, key).where(F.col("x") > F.col("x_last") - fit_days)
    centre = (F.col("x") - 3).cast("double")
    fit = recent.groupBy(key, "x_last").agg(
        F.regr_slope(F.log1p("m7"), centre).alias("slope"),
        F.regr_intercept(F.log1p("m7"), centre).alias("intercept"),
        F.max_by("m7", "x").alias("m_last"),
    )
    steps = F.sequence(F.lit(1), F.lit(horizon))
    out = fit.select(key, "x_last", "slope", "intercept", "m_last", F.explode(steps).alias("h"))
    steps_from_centre = (F.col("h") + 3).cast("double")
    trend = F.expm1(F.log1p("m_last") + F.lit(damping) * F.col("slope") * steps_from_centre)
    predicted = F.greatest(F.coalesce(trend, F.col("m_last")), F.lit(0.0))
    return out.select(
        key, F.date_from_unix_date("x_last").alias("base_date"),
        F.date_from_unix_date((F.col("x_last") + F.col("h")).cast("int")).alias("forecast_date"),
        F.col("h").cast("int").alias("horizon_days"), predicted.alias("predicted"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_day"),
    )


def county_case_forecast(spark: SparkSession, sf_dir: str, horizon: int = 14, damping: float = 0.25) -> DataFrame:
    """Forecast each county's daily new cases for the next two weeks from its recent trend.

    Daily county counts are noisy, so the four-week trend is damped to a quarter: on the
    given tables an undamped trend forecast was worse on held-out fortnights than carrying
    the last 7-day mean forward, and the damped one is on par with it.
    """
    daily = daily_new_cases(county_reports(spark, sf_dir))
    fc = trend_forecast(daily, "fips", "date", "new_cases", horizon=horizon, damping=damping)
    return fc.select("fips", "base_date", "forecast_date", "horizon_days",
                     F.col("predicted").alias("predicted_new_cases"), F.col("slope_per_day").alias("growth_per_day"))


def _icu_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    daily = _region_daily(region_reports(spark, sf_dir)).select("region_code", "day", "icu", "hospitalized", "new_positive")
    x = day_number(F.col("day"))
    w = Window.partitionBy("region_code").orderBy(x)
    w7 = w.rangeBetween(-6, 0)
    feats = daily.select(
        "region_code", "day", x.alias("x"), F.col("icu").cast("double").alias("icu"),
        F.col("hospitalized").cast("double").alias("hospitalized"),
        F.sum(F.col("new_positive").cast("double")).over(w7).alias("cases_7d"),
    )
    past = feats.select("region_code", (F.col("x") + 7).alias("x"), F.col("icu").alias("icu_prev"), F.col("cases_7d").alias("cases_prev"))
    return feats.join(past, ["region_code", "x"], "left")


def region_icu_forecast(
    spark: SparkSession, sf_dir: str, horizons: tuple[int, ...] = (7, 14), as_of: str | None = None
) -> DataFrame:
    """Forecast intensive-care occupancy per region 7 and 14 days past its latest report.

    For each horizon a linear model, pooled over regions, predicts the change in
    occupancy from its change over the past week and the change in weekly new cases; the
    forecast is today's occupancy plus that change, never below zero. Training pairs each
    report day with the occupancy ``h`` days later by a join on day number (no per-region
    loop). ``as_of`` (a date) hides later reports, for evaluation on held-out days.
    """
    feats = _icu_features(spark, sf_dir)
    if as_of is not None:
        feats = feats.where(F.col("day") <= F.lit(as_of).cast("date"))
    # One row per region and day: small, and read once per training iteration, so it is
    # materialized rather than re-derived from the feed each time.
    feats = feats.select(
        "*", (F.col("icu") - F.col("icu_prev")).alias("icu_change"),
        (F.col("cases_7d") - F.col("cases_prev")).alias("cases_change"),
    ).checkpoint()
    cols = ["icu_change", "cases_change"]
    complete = feats.dropna(subset=["icu", *cols])
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    latest = complete.groupBy("region_code").agg(F.max("x").alias("x")).join(complete, ["region_code", "x"])
    outs = []
    for h in horizons:
        target = feats.select("region_code", (F.col("x") - h).alias("x"), F.col("icu").alias("future"))
        pairs = complete.join(target, ["region_code", "x"]).where(F.col("future").isNotNull())
        train = assembler.transform(pairs.withColumn("label", F.col("future") - F.col("icu"))).checkpoint()
        if train.limit(1).count() == 0:
            continue
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
        pred = model.transform(assembler.transform(latest)).select(
            "region_code", F.date_from_unix_date("x").alias("base_day"),
            F.date_from_unix_date((F.col("x") + h).cast("int")).alias("forecast_day"),
            F.lit(h).alias("horizon_days"), F.col("icu").alias("icu_now"),
            F.greatest(F.col("icu") + F.col("prediction"), F.lit(0.0)).alias("forecast_icu"),
        )
        outs.append(pred)
    if not outs:
        return spark.createDataFrame([], "region_code int, base_day date, forecast_day date, horizon_days int, icu_now double, forecast_icu double")
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
