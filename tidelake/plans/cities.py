"""City population reports from the JSON city feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.plans.ingest import valid_feed_rows
from tidelake.sources.feeds import CITIES


def city_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid city rows with City, Population and DateCollected all present; city trimmed."""
    rows = valid_feed_rows(spark, sf_dir, CITIES, keep=("file_name", "line_no"))
    rows = rows.where(F.col("City").isNotNull() & F.col("Population").isNotNull() & F.col("DateCollected").isNotNull())
    return rows.select(F.trim("City").alias("city"), F.col("DateCollected").alias("date"), F.col("Population").alias("population"))


def city_population_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest collected population of every city (largest value on the latest date)."""
    agg = city_rows(spark, sf_dir).groupBy("city").agg(
        F.max(F.struct("date", "population")).alias("_l"), F.count("*").alias("samples")
    )
    return agg.select("city", F.col("_l.date").alias("date_collected"), F.col("_l.population").alias("population"), "samples")


def city_population_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population change of every city between its first and latest collection date."""
    agg = city_rows(spark, sf_dir).groupBy("city").agg(
        F.min(F.struct(F.col("date"), (-F.col("population").cast("bigint")).alias("neg"))).alias("_f"),
        F.max(F.struct("date", "population")).alias("_l"),
    )
    first_pop = (-F.col("_f.neg")).cast("int")
    out = agg.where(F.col("_f.date") != F.col("_l.date")).select(
        "city", F.col("_f.date").alias("first_date"), first_pop.alias("first_population"),
        F.col("_l.date").alias("last_date"), F.col("_l.population").alias("last_population"),
    )
    change = F.col("last_population").cast("bigint") - F.col("first_population").cast("bigint")
    return out.select(
        "*", change.alias("change"),
        F.when(F.col("first_population") != 0, change / F.col("first_population")).alias("change_ratio"),
    )
