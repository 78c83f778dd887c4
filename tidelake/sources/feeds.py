"""Raw feed tables and the datasets they deliver.

A feed table holds delivered text files one physical line per row:
``file_name`` (``<product>/raw/<dataset file>/<file>``), ``line_no`` (1-based),
``line`` (without the line break) and ``landed_at`` (arrival time of the file).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ("file_name", "line_no", "line", "landed_at")
TASK_LINES = 1_000_000


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: where its lines come from and what it is published as."""

    name: str  # published name: table and canonical file
    product: str  # first path segment of its files
    feed: str  # feed table holding its delivered lines
    fmt: str  # "csv" (headed, bound by position) or "json" (one value per line)
    raw_name: str = ""  # file or folder of its delivered files, below <product>/raw
    schema_file: str = ""  # its schema document, beside them

    @property
    def error_name(self) -> str:
        return f"{self.name}_err"


COUNTIES = DatasetSpec("covid_us_counties", "us", "county_feed", "csv", "us-counties.csv", "us-counties-schema.json")
STATES = DatasetSpec("covid_us_states", "us", "state_feed", "csv", "us-states.csv", "us-states-schema.json")
NATIONAL = DatasetSpec("covid_us", "us", "national_feed", "csv", "us.csv", "us-schema.json")
PROVINCES = DatasetSpec("covid19_italy_province", "italy", "province_feed", "csv", "covid19_italy_province.csv", "covid19-italy-province-schema")
REGIONS = DatasetSpec("covid19_italy_region", "italy", "region_feed", "csv", "covid19_italy_region.csv", "covid19-italy-region-schema.json")
CITIES = DatasetSpec("cities", "test", "city_feed", "json", "cities.json", "cities-schema.json")

CSV_DATASETS = (COUNTIES, STATES, NATIONAL, PROVINCES, REGIONS)
ALL_DATASETS = CSV_DATASETS + (CITIES,)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def feed_tasks(spark: SparkSession, base_dir: str, spec: DatasetSpec, parts: int = 1) -> int:
    """Tasks that keep each at about ``TASK_LINES / parts`` lines of a feed, and at least one for every core."""
    lines = spark.read.parquet(table_path(base_dir, spec.feed)).count()  # from file footers
    return max(spark.sparkContext.defaultParallelism, math.ceil(lines * parts / TASK_LINES))


def read_feed(spark: SparkSession, base_dir: str, spec: DatasetSpec, spread: bool = True) -> DataFrame:
    """The feed table of a dataset, with only the columns ingest uses.

    Parsing lines is CPU-bound, so with ``spread`` a scan with fewer splits than the
    cluster has cores (a small table stored in few row groups) is spread over the default
    parallelism. What a task holds grows with its lines, so a large feed is spread over as
    many tasks as keep each at about ``TASK_LINES``, unless its scan has as many splits.
    Reads that only count lines pass ``spread=False``.
    """
    df = spark.read.parquet(table_path(base_dir, spec.feed)).select(*FEED_COLUMNS)
    if not spread:
        return df
    tasks = feed_tasks(spark, base_dir, spec)
    if df.rdd.getNumPartitions() < tasks:
        df = df.repartition(tasks, "file_name", "line_no")
    return df


def file_segments(file_name) -> tuple:
    """(product, dataset file) of a delivered file path, as columns."""
    parts = F.split(file_name, "/")
    return F.element_at(parts, 1), F.element_at(parts, 3)
