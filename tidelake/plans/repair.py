"""Quarantined records brought back: rewritten where their fault has one clear reading, and moved between zones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType, TimestampNTZType, TimestampType

from tidelake import lake
from tidelake.functions.text import field_text, parse_text_as, split_csv
from tidelake.operators.tagging import corrupt_rows, tag_csv_lines, valid_rows
from tidelake.plans.ingest import stored_schema, tag, zone_frames
from tidelake.plans.reports import utc_day
from tidelake.publishing import Output, Publisher
from tidelake.sources import feeds
from tidelake.sources.feeds import COUNTIES, CSV_DATASETS, DatasetSpec
from tidelake.sources.schemas import MARKER, StoredSchema

# Words that stand for a missing whole number, in any case.
MISSING_WORDS = ("na", "n/a", "-", "unknown")


def repaired_text(text: Column, dtype: DataType) -> Column:
    """A field's text with its one clear reading applied; null for a missing number.

    Whole numbers lose a closing point with zeros, decimals get a point for a comma, and a
    leading day written yyyyMMdd or d/M/yyyy becomes yyyy-MM-dd.
    """
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        return F.when(~F.lower(text).isin(*MISSING_WORDS), F.regexp_replace(text, r"\.0+$", ""))
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.replace(text, F.lit(","), F.lit("."))
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        slashed = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])"
        part = lambda i: F.lpad(F.regexp_extract(text, slashed, i), 2, "0")
        day = F.concat_ws("-", F.regexp_extract(text, slashed, 3), part(2), part(1))
        compact = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])", "$1-$2-$3")
        return F.when(text.rlike(slashed), F.concat(day, F.regexp_replace(text, slashed, ""))).otherwise(compact)
    return text


def repaired_lines(lines: DataFrame, schema: StructType, marker: str = MARKER) -> DataFrame:
    """CSV lines in which every field that fails its type is rewritten; readable fields keep their text.

    Lines with another number of fields than the schema stay as they are.
    """
    fields = [f for f in schema.fields if f.name != marker]
    rest = [c for c in lines.columns if c != "line"]
    split = lines.select(*rest, "line", split_csv(F.col("line")).alias("_raw"))
    # One projection per step, so that no value is computed again where it is used.
    texts = [field_text(F.trim(F.get("_raw", F.lit(i)))).alias(f"_t{i}") for i in range(len(fields))]
    split = split.select(*rest, "line", "_raw", *texts)
    values = [parse_text_as(F.col(f"_t{i}"), f.dataType).isNull().alias(f"_b{i}") for i, f in enumerate(fields)]
    split = split.select(*rest, "line", "_raw", *[f"_t{i}" for i in range(len(fields))], *values)

    def written(i: int, dtype: DataType) -> Column:
        new = repaired_text(F.col(f"_t{i}"), dtype)
        quoted = F.when(F.contains(new, F.lit(",")) | F.contains(new, F.lit('"')), F.concat(F.lit('"'), F.replace(new, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(new)
        return F.when(F.col(f"_t{i}").isNotNull() & F.col(f"_b{i}"), F.coalesce(quoted, F.lit(""))).otherwise(F.get("_raw", F.lit(i)))

    joined = F.concat_ws(",", *[written(i, f.dataType) for i, f in enumerate(fields)])
    return split.select(*rest, F.when(F.size("_raw") == len(fields), joined).otherwise(F.col("line")).alias("line"))


def zones(spec: DatasetSpec) -> tuple[Output, Output]:
    """A dataset's canonical and error tables."""
    return Output(spec.product, lake.CANONICAL, spec.name), Output(spec.product, lake.ERROR, spec.error_name)


def publish_zones(publisher: Publisher, lines: DataFrame, stored: StoredSchema, spec: DatasetSpec, **options) -> str:
    """Ingest lines as one run of the dataset's two tables."""
    tagged = lake.staged(tag(lines, stored, spec), f"tagged-{spec.name}")
    return publisher.publish(dict(zip(zones(spec), zone_frames(tagged, stored))), **options)


def repair_zone(publisher: Publisher, stored: StoredSchema, spec: DatasetSpec, **options) -> DataFrame:
    """Move repaired records from a dataset's error table to its canonical table.

    Both tables change in one run. A run that stops before its end changes neither; one that
    stops between the two is finished first by the next call. So no record is lost or doubled.
    Returns the error rows as parsed again, the marker null where a row is now valid.
    """
    spark = publisher.spark
    canonical, error = zones(spec)
    publisher.settle(canonical, error)
    names = [f.name for f in stored.data_fields]
    table = lambda output: spark.read.table(f"{publisher.database or spark.catalog.currentDatabase()}.{output.name}")
    errors = table(error).select("file_name", "line_no", F.col(MARKER).alias("line"), F.col(MARKER).alias("original"))
    # Staged in between: both parses in one stage would exceed what Spark can compile.
    rewritten = lake.staged(repaired_lines(errors, stored.schema), f"rewritten-{spec.name}")
    again = tag_csv_lines(rewritten, stored.schema, keep=("file_name", "line_no", "original"), header_lines=0)
    again = lake.staged(again, f"repaired-{spec.name}")
    left = corrupt_rows(again).withColumn(MARKER, F.col("original")).select("file_name", "line_no", *names, MARKER)
    publisher.publish({canonical: table(canonical).select(*names).unionByName(valid_rows(again).select(*names)), error: left}, **options)
    return again


def error_zone_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the five CSV datasets, then repair what their error zones hold; one row for each quarantined record."""
    publisher = Publisher(spark, lake.lake_root(spark, "error_zone_repair"))

    def one(spec: DatasetSpec) -> DataFrame:
        stored = stored_schema(spark, sf_dir, spec)
        publish_zones(publisher, feeds.read_feed(spark, sf_dir, spec), stored, spec)
        again = repair_zone(publisher, stored, spec)
        day, cases = ("date", "cases") if "cases" in again.columns else ("Date", "TotalPositiveCases")
        day = utc_day(F.col(day)) if isinstance(again.schema[day].dataType, TimestampType) else F.col(day)
        return again.select(F.lit(spec.name).alias("dataset"), "file_name", "line_no", F.col(MARKER).isNull().alias("repaired"), day.alias("day"), F.col(cases).alias("cases"))

    with ThreadPoolExecutor(len(CSV_DATASETS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, CSV_DATASETS))


class Stopped(RuntimeError):
    """Breaks off a run after its rows are written and before they are shown."""


def publish_without_gap(spark: SparkSession, sf_dir: str, first_until: str = "2021-06-01") -> DataFrame:
    """Ingest the counties three times, the second time stopping before the end; what the tables show after each run."""
    publisher = Publisher(spark, lake.lake_root(spark, "publish_without_gap"))
    stored, lines = stored_schema(spark, sf_dir, COUNTIES), feeds.read_feed(spark, sf_dir, COUNTIES)
    early = lines.where(F.col("landed_at").cast("timestamp_ntz") < F.lit(first_until).cast("timestamp_ntz"))

    def stop() -> None:
        raise Stopped

    shown = []
    for run, (part, hook) in enumerate(((early, None), (lines, stop), (lines, None)), 1):
        try:
            publish_zones(publisher, part, stored, COUNTIES, before_switch=hook)
        except Stopped:
            pass
        for output in zones(COUNTIES):
            table = spark.read.table(f"{spark.catalog.currentDatabase()}.{output.name}")
            shown.append((run, output.zone, *table.agg(F.count("*"), F.max("date")).first()))
    return spark.createDataFrame(shown, "run int, zone string, rows bigint, last_day date")
