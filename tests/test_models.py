"""Models and the lake inventory, checked on rows the tests build and on held-out data."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidelake.plans import inventory, models
from tidelake.sources import feeds


def test_trend_forecast_recovers_exponential_growth(spark):
    # Made-up daily series for the test: one county doubling every 10 days, one flat.
    start = dt.date(2021, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), int(100 * 2 ** (i / 10))) for i in range(60)]
    rows += [(2, start + dt.timedelta(days=i), 50) for i in range(60)]
    daily = spark.createDataFrame(rows, "fips int, date date, new_cases bigint")
    train = daily.where(F.col("date") < F.lit(start + dt.timedelta(days=46)))
    fc = {(r.fips, r.forecast_date): r.predicted for r in models.trend_forecast(train, "fips", "date", "new_cases").collect()}
    actual = {(f, d): v for f, d, v in rows}
    errors = [abs(fc[k] - actual[k]) / actual[k] for k in fc if k in actual]
    assert len(fc) == 28 and max(errors) < 0.15
    naive = [abs(actual[(1, start + dt.timedelta(days=45))] - actual[(1, d)]) / actual[(1, d)]
             for (f, d) in fc if f == 1]
    assert sum(e for (k, e) in zip(fc, errors) if k[0] == 1) < sum(naive)


def test_county_forecast_on_held_out_days(spark, data_dir):
    from tidelake.plans import counties
    from pyspark.sql import Window
    daily = counties.county_daily_new_cases(spark, str(data_dir / "sf0.01")).checkpoint()
    cut = daily.agg(F.max("date")).first()[0] - dt.timedelta(days=14)
    train = daily.where(F.col("date") <= F.lit(cut))
    fc = models.trend_forecast(train, "fips", "date", "new_cases", damping=0.25).where(F.col("base_date") == F.lit(cut))
    w = Window.partitionBy("fips").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    last_mean = train.where(F.col("new_cases").isNotNull()).select(
        "fips", "date", F.avg(F.greatest(F.col("new_cases").cast("double"), F.lit(0.0))).over(w).alias("m7")
    ).where(F.col("date") == F.lit(cut)).select("fips", "m7")
    truth = daily.where(F.col("date") > F.lit(cut)).select("fips", F.col("date").alias("forecast_date"), "new_cases")
    j = fc.join(truth, ["fips", "forecast_date"]).join(last_mean, "fips").where(F.col("new_cases").isNotNull())
    r = j.agg(F.avg(F.abs(F.col("predicted") - F.col("new_cases"))).alias("model"),
              F.avg(F.abs(F.col("m7") - F.col("new_cases"))).alias("flat")).first()
    print("held-out MAE damped trend", r.model, "flat 7-day mean", r.flat)
    assert r.model <= 1.05 * r.flat


def test_curve_clusters_separate_shapes(spark):
    # Made-up weekly curves for the test: early peaks and late peaks at different sizes.
    week0 = dt.date(2021, 1, 4)
    rows = []
    for fips in range(10):
        scale = 10 + fips * 7
        peak = 3 if fips < 5 else 17
        for w in range(20):
            rows.append((fips, week0 + dt.timedelta(weeks=w), int(scale * math.exp(-((w - peak) ** 2) / 4))))
    weekly = spark.createDataFrame(rows, "fips int, week_start date, new_cases bigint")
    from pyspark.ml.clustering import KMeans
    vecs = models.curve_vectors(weekly)
    labels = {r.fips: r.prediction for r in KMeans(k=2, seed=1).fit(vecs).transform(vecs).collect()}
    assert len({labels[f] for f in range(5)}) == 1 and len({labels[f] for f in range(5, 10)}) == 1
    assert labels[0] != labels[9]


def test_county_models_cover_every_county(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    clusters = models.county_curve_clusters(spark, folder).collect()
    forecast = models.county_case_forecast(spark, folder).collect()
    assert len({r.fips for r in clusters}) == len(clusters)
    assert {r.fips for r in forecast} == {r.fips for r in clusters}
    assert all(r.predicted_new_cases >= 0 for r in forecast)


def test_clusters_read_weekly_cases_and_not_the_feed_again(spark, data_dir):
    clusters = models.county_curve_clusters(spark, str(data_dir / "sf0.001"))
    assert clusters.count() > 0
    assert not [f for f in clusters.inputFiles() if "county_feed" in f]


def test_lake_inventory(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = inventory.lake_file_inventory(spark, folder).collect()
    raw = {(r.product, r.dataset): r.files for r in rows if r.zone == "raw"}
    for spec in feeds.ALL_DATASETS:
        files = feeds.read_feed(spark, folder, spec, spread=False).select("file_name").distinct().collect()
        segs = {(f.file_name.split("/")[0], f.file_name.split("/")[2]) for f in files}
        for seg in segs:
            assert raw[seg] == sum(1 for f in files if (f.file_name.split("/")[0], f.file_name.split("/")[2]) == seg)
    written = {(r.zone, r.dataset) for r in rows if r.zone != "raw"}
    assert ("canonical", "covid_us_counties") in written and ("error", "covid_us_counties_err") in written
    assert all(r.files > 0 for r in rows)
