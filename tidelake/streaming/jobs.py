"""Structured Streaming jobs over landing folders of feed lines.

A landing folder receives Parquet files of feed rows (file_name, line_no, line,
landed_at) as delivered files arrive. Each job reads it as a file stream, oldest files
first, and keeps a checkpoint so that a restart neither repeats nor skips a file.

Outputs are exactly-once without a transactional table format:

* appends go to a ``batch_id=<n>`` partition that is overwritten if the micro-batch is
  replayed after a failure, so a replay replaces rather than duplicates;
* keyed results (latest report per place and day) are merged into month partitions that
  the micro-batch touches, and derived totals are recomputed for those partitions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tidelake import lake
from tidelake.functions.text import strip_final_cr
from tidelake.operators.merge import upsert_partitions
from tidelake.operators.tagging import tag_csv_lines
from tidelake.plans.ingest import zone_frames
from tidelake.plans.reports import utc_day
from tidelake.sources.feeds import DatasetSpec
from tidelake.sources.schemas import MARKER, StoredSchema

FEED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampNTZType()),
])

LATE_AFTER_DAYS = 15


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of feed rows landing as Parquet files in ``landing``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch as its own partition, by the tasks that have its rows."""
    lake.write_parquet(df, f"{path}/batch_id={batch_id}")


def _run(writer, checkpoint: str) -> StreamingQuery:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_ingest_stream(
    spark: SparkSession, landing: str, stored: StoredSchema, spec: DatasetSpec, lake_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> tuple[str, str, str]:
    """Tag landing CSV lines and append valid and corrupt rows to their zones.

    Each micro-batch is parsed once, into a record of every line's verdict; the canonical zone
    gets the data fields of its valid rows, as in a batch ingest, and the error zone its corrupt
    rows. Runs until the files present at start are processed (available-now trigger); call again
    as more files land. Returns the paths of the canonical zone, the error zone and the record.
    """
    canonical = lake.zone_path(lake_root, spec.product, lake.CANONICAL, spec.name)
    error = lake.zone_path(lake_root, spec.product, lake.ERROR, spec.error_name)
    record = f"{lake_root.rstrip('/')}/{spec.product}/verdicts/{spec.name}"

    def each(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_csv_lines(batch, stored.schema)
        _append_batch(tagged, record, batch_id)
        valid, corrupt = zone_frames(spark.read.schema(tagged.schema).parquet(f"{record}/batch_id={batch_id}"), stored)
        _append_batch(corrupt, error, batch_id)
        _append_batch(valid, canonical, batch_id)

    _run(feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each), checkpoint)
    return canonical, error, record


def late_flag(date_col, landed_col):
    lag = F.datediff(F.to_date(landed_col), date_col)
    return lag.cast("int").alias("lag_days"), lag >= LATE_AFTER_DAYS


def run_state_totals_stream(
    spark: SparkSession, landing: str, stored: StoredSchema, out_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """State daily totals from landing county lines, ignoring reports 15+ days late.

    Each micro-batch (1) appends its late rows to a quarantine table, (2) merges its other
    rows into the kept-report table by place and date (latest landing wins) and (3)
    recomputes state totals for the months it touched. Late rows never enter the totals,
    so every report date that can still change lies within two weeks of the newest file.
    """
    kept = f"{out_root}/kept_reports"
    totals = f"{out_root}/state_daily_totals"
    late = f"{out_root}/late_reports"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = tag_csv_lines(batch, stored.schema, keep=("file_name", "line_no", "landed_at"))
        rows = rows.where(F.col(MARKER).isNull() & F.col("date").isNotNull()).drop(MARKER)
        lag, is_late = late_flag(F.col("date"), F.col("landed_at"))
        rows = rows.select("*", lag, is_late.alias("_late")).persist()
        try:
            _append_batch(
                rows.where("_late").select("file_name", "line_no", "date", "state", "fips", "landed_at", "lag_days"),
                late, batch_id,
            )
            on_time = rows.where(~F.col("_late") & F.col("state").isNotNull()).select(
                "fips", F.when(F.col("fips").isNull(), F.col("state")).alias("_state_key"), "date",
                F.trunc("date", "month").alias("month"), "state", "cases", "deaths", "landed_at", "file_name", "line_no",
            )
            if on_time.limit(1).count() == 0:
                return
            upsert_partitions(spark, kept, on_time, ["fips", "_state_key", "date", "month"], "month")
            months = on_time.select("month").distinct()
            fresh = spark.read.parquet(kept).join(months, "month", "left_semi").groupBy("month", "state", "date").agg(
                F.sum(F.col("cases").cast("bigint")).alias("cases"),
                F.sum(F.col("deaths").cast("bigint")).alias("deaths"),
                F.count("*").alias("reports"),
            )
            lake.write_parquet(fresh, totals, partition_by=["month"], dynamic=True)
        finally:
            rows.unpersist()

    _run(feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each), checkpoint)
    return {"totals": totals, "late": late, "kept": kept}


def quarantine_counts(lines: DataFrame, stored: StoredSchema, spec: DatasetSpec) -> DataFrame:
    """Per-line verdict counts of one feed as (dataset, landed_day, skipped, valid, corrupt)."""
    day = F.to_date("landed_at").alias("landed_day")
    skipped = lines.where((F.col("line_no") == 1) | (strip_final_cr(F.col("line")) == "")).select(
        day, F.lit(1).alias("skipped"), F.lit(0).alias("valid"), F.lit(0).alias("corrupt")
    )
    tagged = tag_csv_lines(lines, stored.schema, keep=("landed_at",)).select(
        day, F.lit(0).alias("skipped"),
        F.col(MARKER).isNull().cast("int").alias("valid"), F.col(MARKER).isNotNull().cast("int").alias("corrupt"),
    )
    return skipped.unionByName(tagged).select(F.lit(spec.name).alias("dataset"), "*")


def run_counter_stream(
    spark: SparkSession, landings: list[tuple[str, StoredSchema, DatasetSpec]], out: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Running skipped, valid and corrupt line counts per dataset and landing day.

    A native streaming aggregation: its state (one row per dataset and landing day) lives
    in the checkpoint, and every micro-batch replaces the output with the full table.
    """
    parts = [quarantine_counts(feed_stream(spark, path, max_files_per_trigger), stored, spec) for path, stored, spec in landings]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    counts = stream.groupBy("dataset", "landed_day").agg(
        F.sum("skipped").cast("bigint").alias("skipped"),
        F.sum("valid").cast("bigint").alias("valid_rows"),
        F.sum("corrupt").cast("bigint").alias("corrupt_rows"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        lake.write_parquet(batch, out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(each), checkpoint)
    return out


def run_region_totals_stream(
    spark: SparkSession, landing: str, stored: StoredSchema, out_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Running totals per region in which a re-sent report replaces the earlier one.

    Micro-batches merge reports into a kept-report table keyed by region and day, then
    recompute the totals of the regions they touched.
    """
    kept = f"{out_root}/kept_region_reports"
    totals = f"{out_root}/region_running_totals"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = tag_csv_lines(batch, stored.schema, keep=("file_name", "line_no", "landed_at"))
        rows = rows.where(F.col(MARKER).isNull() & F.col("Date").isNotNull() & F.col("RegionCode").isNotNull())
        rows = rows.select(
            F.col("RegionCode").alias("region_code"), utc_day(F.col("Date")).alias("day"),
            "NewPositiveCases", "TotalPositiveCases", "landed_at", "file_name", "line_no",
        ).persist()
        try:
            if rows.limit(1).count() == 0:
                return
            upsert_partitions(spark, kept, rows, ["region_code", "day"], "region_code")
            touched = rows.select("region_code").distinct()
            fresh = spark.read.parquet(kept).join(touched, "region_code", "left_semi").groupBy("region_code").agg(
                F.count("*").alias("days"),
                F.sum(F.col("NewPositiveCases").cast("bigint")).alias("new_positive_total"),
                F.max(F.struct("day", "TotalPositiveCases")).alias("_last"),
            ).select(
                "region_code", "days", "new_positive_total", F.col("_last.day").alias("last_day"),
                F.col("_last.TotalPositiveCases").alias("last_total_positive"),
            )
            lake.write_parquet(fresh.checkpoint(), totals, partition_by=["region_code"], dynamic=True)
        finally:
            rows.unpersist()

    _run(feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each), checkpoint)
    return totals
