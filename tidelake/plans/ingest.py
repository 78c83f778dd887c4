"""Ingest jobs: typed scan of a feed, quarantine split, and publication of both zones.

For each dataset the job loads the newest struct schema from the registry, tags every
line, and writes corrupt rows to ``<product>/error/<name>_err.parquet`` and valid rows (data
fields only) to ``<product>/canonical/<name>.parquet``, then registers both as external
tables. The error zone is written first and always, even when empty, so a failure between
the two writes never leaves stale errors beside fresh canonical data.

The plan is map-only. Each line is read and parsed once: the tagged rows are written to the
shared checkpoint folder, and both zones and the job's result are read from there. Nothing is
held in executor memory, and a lost executor costs a reread instead of a new parse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import lake
from tidelake.operators.tagging import corrupt_rows, tag_csv_lines, tag_json_lines, valid_rows
from tidelake.sources import feeds
from tidelake.sources.feeds import CITIES, COUNTIES, CSV_DATASETS, NATIONAL, PROVINCES, REGIONS, STATES, DatasetSpec
from tidelake.sources.schemas import MARKER, StoredSchema, latest_struct_schema, read_registry

REGISTRY_TABLE = "dataset_schemas"


def registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_registry(spark, feeds.table_path(sf_dir, REGISTRY_TABLE))


def stored_schema(spark: SparkSession, sf_dir: str, spec: DatasetSpec, version: int | None = None) -> StoredSchema:
    return latest_struct_schema(registry(spark, sf_dir), spec.name, version)


def tag(
    lines: DataFrame,
    stored: StoredSchema,
    spec: DatasetSpec,
    *,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    null_token: str | None = None,
    timestamp_format: str | None = None,
    with_reason: bool = False,
) -> DataFrame:
    """Tagged rows of one dataset's lines under its stored schema.

    Lines read from files have no numbers but a column ``first_line`` that marks their headers.
    """
    if spec.fmt == "csv":
        header = "first_line" if "first_line" in lines.columns else None
        return tag_csv_lines(lines, stored.schema, keep=keep, timestamp_format=timestamp_format, header=header, with_reason=with_reason)
    return tag_json_lines(lines, stored.schema, keep=keep, null_token=null_token, timestamp_format=timestamp_format)


def tagged_feed(
    spark: SparkSession,
    sf_dir: str,
    spec: DatasetSpec,
    *,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    version: int | None = None,
    null_token: str | None = None,
    with_reason: bool = False,
) -> DataFrame:
    """Tagged rows of a dataset straight from its feed table (lazy)."""
    stored = stored_schema(spark, sf_dir, spec, version)
    return tag(feeds.read_feed(spark, sf_dir, spec), stored, spec, keep=keep, null_token=null_token, with_reason=with_reason)


def valid_feed_rows(spark: SparkSession, sf_dir: str, spec: DatasetSpec, keep=("file_name", "line_no", "landed_at")) -> DataFrame:
    """Valid rows of a dataset with their lineage columns, marker dropped."""
    return valid_rows(tagged_feed(spark, sf_dir, spec, keep=keep)).drop(MARKER)


@dataclass
class Ingested:
    spec: DatasetSpec
    stored: StoredSchema
    tagged: DataFrame  # every record with its marker, as read back from the one parse
    canonical_path: str
    error_path: str
    canonical_table: str
    error_table: str


def zone_frames(tagged: DataFrame, stored: StoredSchema) -> tuple[DataFrame, DataFrame]:
    """(canonical, error) rows: data fields only, and malformed records with their origin and text."""
    data_cols = [f.name for f in stored.data_fields]
    origin = [c for c in ("file_name", "line_no", "element") if c in tagged.columns]
    return valid_rows(tagged).select(*data_cols), corrupt_rows(tagged).select(*origin, *data_cols, MARKER)


def ingest_dataset(
    spark: SparkSession,
    lines: DataFrame,
    stored: StoredSchema,
    spec: DatasetSpec,
    lake_root: str,
    *,
    database: str | None = None,
    view: bool = False,
    null_token: str | None = None,
    timestamp_format: str | None = None,
    on_write: Callable[[str], None] | None = None,
) -> Ingested:
    """Tag one dataset's lines and publish its error and canonical zones.

    ``timestamp_format`` is the form in which the files write times, where it isn't a usual one.
    """
    keep = tuple(c for c in ("file_name", "line_no") if c in lines.columns)
    tagged = lake.staged(tag(lines, stored, spec, keep=keep, null_token=null_token, timestamp_format=timestamp_format), f"tagged-{spec.name}")
    canonical_df, error_df = zone_frames(tagged, stored)
    error_path = lake.zone_path(lake_root, spec.product, lake.ERROR, spec.error_name)
    canonical_path = lake.zone_path(lake_root, spec.product, lake.CANONICAL, spec.name)
    for frame, path in ((error_df, error_path), (canonical_df, canonical_path)):
        lake.write_parquet(frame, path)
        if on_write:
            on_write(path)
    error_table = lake.publish_table(spark, spec.error_name, error_path, error_df.schema, database=database)
    canonical_table = lake.publish_table(spark, spec.name, canonical_path, canonical_df.schema, database=database)
    if view:
        lake.publish_view(spark.read.parquet(canonical_path), spec.name)
    return Ingested(spec, stored, tagged, canonical_path, error_path, canonical_table, error_table)


def check_unique_names(specs: Sequence[DatasetSpec]) -> None:
    """Refuse a run in which two outputs would share a table name, before any write."""
    seen: dict[str, str] = {}
    for spec in specs:
        for name in (spec.name, spec.error_name):
            lake.check_table_name(name)
            if name in seen:
                raise ValueError(f"table name {name!r} is used twice ({seen[name]} and {spec.name})")
            seen[name] = spec.name


def ingest_all(
    spark: SparkSession,
    sf_dir: str,
    lake_root: str,
    specs: Sequence[DatasetSpec] = CSV_DATASETS,
    *,
    database: str | None = None,
    on_write: Callable[[str], None] | None = None,
) -> list[Ingested]:
    """Ingest several datasets, each with its own schema, in one run.

    Names are checked and every schema is loaded before the first write. The datasets are
    independent, so their jobs are submitted from separate driver threads and share the
    cluster; within each dataset the error zone is still written before the canonical
    zone. With ``on_write`` (a hook called after every write) they run one at a time, in
    order, so the hook sees a single sequence of writes.
    """
    check_unique_names(specs)
    reg = registry(spark, sf_dir)
    stored = {s.name: latest_struct_schema(reg, s.name) for s in specs}

    def one(spec: DatasetSpec) -> Ingested:
        return ingest_dataset(
            spark, feeds.read_feed(spark, sf_dir, spec), stored[spec.name], spec, lake_root,
            database=database, view=True, on_write=on_write,
        )

    if on_write is not None or len(specs) < 2:
        return [one(s) for s in specs]
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        return list(pool.map(one, specs))


def zone_counts(spark: SparkSession, results: Sequence[Ingested]) -> DataFrame:
    """Rows stored per dataset and zone, read back from the lake (lazy)."""
    parts = []
    for r in results:
        for zone, path, name in ((lake.CANONICAL, r.canonical_path, r.spec.name), (lake.ERROR, r.error_path, r.spec.name)):
            parts.append(
                spark.read.parquet(path).groupBy().count().select(
                    F.lit(r.spec.product).alias("product"), F.lit(name).alias("dataset"),
                    F.lit(zone).alias("zone"), F.col("count").alias("rows"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Jobs over the feed tables in ``sf_dir``; each returns the tagged rows of its dataset.


def _ingest_job(spark: SparkSession, sf_dir: str, spec: DatasetSpec, job: str, null_token: str | None = None) -> DataFrame:
    lines = feeds.read_feed(spark, sf_dir, spec)
    return ingest_dataset(spark, lines, stored_schema(spark, sf_dir, spec), spec, lake.lake_root(spark, job), null_token=null_token).tagged


def ingest_us_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County feed → us/canonical/covid_us_counties and us/error/covid_us_counties_err."""
    return _ingest_job(spark, sf_dir, COUNTIES, "ingest_us_counties")


def ingest_us_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State feed → us/canonical/covid_us_states and us/error/covid_us_states_err."""
    return _ingest_job(spark, sf_dir, STATES, "ingest_us_states")


def ingest_us_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National feed → us/canonical/covid_us and us/error/covid_us_err."""
    return _ingest_job(spark, sf_dir, NATIONAL, "ingest_us_national")


def ingest_italy_provinces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Province feed → italy/canonical/covid19_italy_province and its error zone."""
    return _ingest_job(spark, sf_dir, PROVINCES, "ingest_italy_provinces")


def ingest_italy_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region feed → italy/canonical/covid19_italy_region and its error zone."""
    return _ingest_job(spark, sf_dir, REGIONS, "ingest_italy_regions")


def ingest_cities_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line-delimited JSON city feed → test/canonical/cities and test/error/cities_err."""
    return _ingest_job(spark, sf_dir, CITIES, "ingest_cities_json")


def json_null_token_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The city ingest with the opt-in rule that the JSON string NULL reads as null."""
    return _ingest_job(spark, sf_dir, CITIES, "json_null_token_cities", null_token="NULL")


def ingest_all_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the five CSV datasets of both products; valid and corrupt rows per dataset."""
    results = ingest_all(spark, sf_dir, lake.lake_root(spark, "ingest_all_products"))
    counts = zone_counts(spark, results)
    return (
        counts.groupBy("product", "dataset")
        .agg(
            F.sum(F.when(F.col("zone") == lake.CANONICAL, F.col("rows"))).alias("valid_rows"),
            F.sum(F.when(F.col("zone") == lake.ERROR, F.col("rows"))).alias("corrupt_rows"),
        )
    )


class StopRun(RuntimeError):
    """Raised to break off a run after a given number of writes."""


def ingest_rerun_after_stop(spark: SparkSession, sf_dir: str, stop_after_writes: int = 3) -> DataFrame:
    """Break off the multi-dataset ingest after some writes, run it again, read the lake back.

    Every write replaces its target whole, so the rerun leaves exactly what one clean run
    leaves, whichever write the first run stopped after.
    """
    root = lake.lake_root(spark, "ingest_rerun_after_stop")
    done = []

    def stop(path: str) -> None:
        done.append(path)
        if len(done) >= stop_after_writes:
            raise StopRun(f"stopped after writing {path}")

    try:
        ingest_all(spark, sf_dir, root, on_write=stop)
    except StopRun:
        pass
    results = ingest_all(spark, sf_dir, root)
    return zone_counts(spark, results).select("dataset", "zone", "rows")


def ingest_county_partitions(spark: SparkSession, sf_dir: str, second_batch_from: str = "2021-06-01") -> DataFrame:
    """Canonical county table partitioned by report date, refreshed for re-ingested dates only.

    The first write lays down every date. The second ingests only files landed on or after
    ``second_batch_from`` and overwrites partitions dynamically, so dates absent from that
    batch keep their first-ingest rows.
    """
    root = lake.lake_root(spark, "ingest_county_partitions")
    stored = stored_schema(spark, sf_dir, COUNTIES)
    data_cols = [f.name for f in stored.data_fields]
    path = lake.zone_path(root, COUNTIES.product, lake.CANONICAL, COUNTIES.name)
    lines = feeds.read_feed(spark, sf_dir, COUNTIES)

    first = valid_rows(tag(lines, stored, COUNTIES)).select(*data_cols)
    lake.write_parquet(first, path, partition_by=["date"])
    cutoff = F.lit(second_batch_from).cast("timestamp_ntz")
    late_files = lines.where(F.col("landed_at").cast("timestamp_ntz") >= cutoff)
    second = valid_rows(tag(late_files, stored, COUNTIES)).select(*data_cols)
    lake.write_parquet(second, path, partition_by=["date"], dynamic=True)
    lake.publish_table(spark, f"{COUNTIES.name}_by_date", path, first.schema, partition_by=["date"])
    return spark.read.parquet(path).select(*data_cols)


def canonical_county_upsert(spark: SparkSession, sf_dir: str, batches: int = 2) -> DataFrame:
    """Merge landed county files into one canonical table keyed by place and date.

    The key is (fips, date), or (state, date) for rows without a fips. Files are merged in
    landing order in ``batches`` landing windows, and the last window is merged a second
    time to show that a rerun leaves the table unchanged. Only the dates a window touches
    are rewritten.
    """
    from tidelake.operators.merge import upsert_partitions

    root = lake.workspace(spark, "canonical_county_upsert")
    target = lake.zone_path(root, COUNTIES.product, lake.CANONICAL, f"{COUNTIES.name}_merged")
    stored = stored_schema(spark, sf_dir, COUNTIES)
    data_cols = [f.name for f in stored.data_fields]
    lines = feeds.read_feed(spark, sf_dir, COUNTIES)
    rows = valid_rows(tag(lines, stored, COUNTIES, keep=("file_name", "line_no", "landed_at"))).drop(MARKER)
    rows = rows.where(F.col("date").isNotNull()).withColumn("_state_key", F.when(F.col("fips").isNull(), F.col("state")))
    bounds = feeds.read_feed(spark, sf_dir, COUNTIES, spread=False).agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if bounds["lo"] is None:
        return rows.select("date", "state", "fips", *[c for c in data_cols if c not in ("date", "state", "fips")], "file_name", "line_no")
    span = (bounds["hi"] - bounds["lo"]) / batches
    edges = [bounds["lo"] + span * i for i in range(1, batches)]
    windows = []
    lower = None
    for edge in edges + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lower))
        if edge is not None:
            cond = cond & (F.col("landed_at") < F.lit(edge))
        windows.append(cond)
        lower = edge
    # Partitioned by month: a key's date fixes its month, and a month per file keeps files large.
    rows = rows.withColumn("month", F.trunc("date", "month"))
    keys = ["fips", "_state_key", "date", "month"]
    for cond in windows + windows[-1:]:
        upsert_partitions(spark, target, rows.where(cond), keys, "month")
    table = spark.read.parquet(target)
    rest = [c for c in data_cols if c not in ("date", "state", "fips")]
    return table.select("date", "state", "fips", *rest, "file_name", "line_no")
