"""What the lake holds, by product, zone and dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import lake
from tidelake.plans.ingest import ingest_all, ingest_dataset, registry, zone_counts
from tidelake.sources import feeds
from tidelake.sources.feeds import ALL_DATASETS, CITIES, CSV_DATASETS
from tidelake.sources.files import relative_name
from tidelake.sources.schemas import latest_struct_schema


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty data files under ``root`` with their product, zone and dataset.

    Uses the binary-file listing without selecting ``content``, so no file is read.
    Directories and bookkeeping files (names starting with ``_`` or ``.``) are never listed.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    rel = F.regexp_extract(F.col("path"), r"/([^/]+)/(canonical|error|raw)/([^/]+)\.parquet/", 0)
    parts = F.split(F.regexp_replace(rel, r"^/|/$", ""), "/")
    return listing.where(rel != "").select(
        F.element_at(parts, 1).alias("product"), F.element_at(parts, 2).alias("zone"),
        F.regexp_replace(F.element_at(parts, 3), r"\.parquet$", "").alias("dataset"), "path", "length",
    )


def file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes of every data file under ``root``, with its product, zone and dataset.

    Rows are counted without reading any column: the scan takes them from the files' footers.
    """
    scan = spark.read.schema("unread string").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    counted = scan.groupBy(relative_name(spark, F.col("_metadata.file_path"), root).alias("file")).agg(F.count("*").alias("rows"))
    listed = data_files(spark, root).withColumn("file", F.substring("path", F.lit(len(lake.qualified(spark, root).rstrip("/")) + 2), F.length("path")))
    return listed.join(counted, "file", "left").select(
        "product", "zone", "dataset", "file", F.col("length").alias("bytes"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def lake_file_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and bytes of every file that an ingest of both products writes, to find small or uneven files."""
    root = lake.lake_root(spark, "lake_file_rows")
    ingest_all(spark, sf_dir, root, CSV_DATASETS)
    return file_rows(spark, root)


def raw_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered files per product and dataset folder, from the feed tables."""
    frames = []
    for spec in ALL_DATASETS:
        product, dataset = feeds.file_segments(F.col("file_name"))
        frames.append(feeds.read_feed(spark, sf_dir, spec, spread=False).select(product.alias("product"), dataset.alias("dataset"), "file_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("product", "dataset").agg(F.count_distinct("file_name").alias("files")).select(
        "product", F.lit(lake.RAW).alias("zone"), "dataset", "files"
    )


def lake_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw, canonical and error holdings after a full ingest of both products and the cities."""
    root = lake.lake_root(spark, "lake_file_inventory")
    results = ingest_all(spark, sf_dir, root, CSV_DATASETS)
    stored = latest_struct_schema(registry(spark, sf_dir), CITIES.name)
    results.append(ingest_dataset(spark, feeds.read_feed(spark, sf_dir, CITIES), stored, CITIES, root))
    counts = zone_counts(spark, results).where(F.col("rows") > 0).select(
        "product", "zone",
        F.when(F.col("zone") == lake.ERROR, F.concat("dataset", F.lit("_err"))).otherwise(F.col("dataset")).alias("dataset"),
    )
    files = data_files(spark, root).groupBy("product", "zone", "dataset").agg(F.count("*").alias("files"))
    written = counts.join(files, ["product", "zone", "dataset"], "left").select(
        "product", "zone", "dataset", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")
    )
    return raw_inventory(spark, sf_dir).unionByName(written)
