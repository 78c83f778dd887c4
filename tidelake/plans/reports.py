"""Deduplicated report series built from the valid rows of each dataset's ingest.

A place's report for a day is the row from the latest-landed file, then the greatest file
name, then the greatest line number, so re-sent and corrected lines replace older ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.series import latest_per_key
from tidelake.plans.ingest import valid_feed_rows
from tidelake.sources.feeds import COUNTIES, NATIONAL, PROVINCES, REGIONS, STATES, feed_tasks

# A task that sorts rows holds them all, unlike one that parses lines, so it gets so many times fewer of them.
SORT_PARTS = 4


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def county_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All valid county rows with lineage (file_name, line_no, landed_at), repeats included."""
    return valid_feed_rows(spark, sf_dir, COUNTIES)


def county_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One report per fips and date (non-null both), with all reports of a county in one task.

    Windows and groups by fips need no further shuffle. The number of tasks grows with the feed,
    so what one of them sorts doesn't.
    """
    rows = county_rows(spark, sf_dir).where(F.col("date").isNotNull() & F.col("fips").isNotNull())
    return latest_per_key(rows.repartition(feed_tasks(spark, sf_dir, COUNTIES, SORT_PARTS), "fips"), ["fips", "date"])


def county_place_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per county place and date, with non-null date and state.

    The place is the fips, or the state when the fips is null (Unknown-county rows).
    """
    rows = county_rows(spark, sf_dir).where(F.col("date").isNotNull() & F.col("state").isNotNull())
    rows = rows.withColumn("_state_key", F.when(F.col("fips").isNull(), F.col("state")))
    keys = ["fips", "_state_key", "date"]
    return latest_per_key(rows.repartition(feed_tasks(spark, sf_dir, COUNTIES, SORT_PARTS), *keys), keys).drop("_state_key")


def state_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = valid_feed_rows(spark, sf_dir, STATES).where(F.col("date").isNotNull() & F.col("state").isNotNull())
    return latest_per_key(rows, ["state", "date"])


def national_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = valid_feed_rows(spark, sf_dir, NATIONAL).where(F.col("date").isNotNull())
    return latest_per_key(rows, ["date"], order=("landed_at", "line_no", "file_name"))


def province_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = valid_feed_rows(spark, sf_dir, PROVINCES).where(F.col("Date").isNotNull() & F.col("ProvinceCode").isNotNull())
    rows = rows.withColumn("day", utc_day(F.col("Date")))
    return latest_per_key(rows, ["ProvinceCode", "day"])


def region_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = valid_feed_rows(spark, sf_dir, REGIONS).where(F.col("Date").isNotNull() & F.col("RegionCode").isNotNull())
    rows = rows.withColumn("day", utc_day(F.col("Date")))
    return latest_per_key(rows, ["RegionCode", "day"])
