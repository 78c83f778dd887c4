"""Schema registry reports: the fields of every stored version, and changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.plans.ingest import registry
from tidelake.sources.schemas import parsed_registry


def schema_registry_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per field of every struct version; one rejected row per other version."""
    reg = parsed_registry(registry(spark, sf_dir))
    fields = reg.where(F.col("fields").isNotNull()).select(
        "schema_id", "product", "dataset", "version", F.posexplode("fields").alias("pos", "f")
    ).select(
        "schema_id", "product", "dataset", "version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("field_name"), F.col("f.type").alias("data_type"),
        F.col("f.nullable").alias("nullable"), F.col("f.metadata")["name"].alias("display_name"),
        F.lit(True).alias("accepted"),
    )
    rejected = reg.where(F.col("fields").isNull()).select(
        "schema_id", "product", "dataset", "version", F.lit(0).alias("position"),
        F.lit(None).cast("string").alias("field_name"), F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("boolean").alias("nullable"), F.lit(None).cast("string").alias("display_name"),
        F.lit(False).alias("accepted"),
    )
    return fields.unionByName(rejected)


def schema_version_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields added, removed, retyped or moved between consecutive struct versions."""
    reg = parsed_registry(registry(spark, sf_dir)).where(F.col("fields").isNotNull())
    w = Window.partitionBy("dataset").orderBy("version")
    pairs = reg.select("dataset", "version", F.lag("version").over(w).alias("older")).where(F.col("older").isNotNull())
    flat = reg.select("dataset", "version", F.posexplode("fields").alias("pos", "f")).select(
        "dataset", "version", "pos", F.col("f.name").alias("field_name"), F.col("f.type").alias("data_type")
    )
    new = pairs.join(flat, ["dataset", "version"])
    old = pairs.join(
        flat.select("dataset", F.col("version").alias("older"), F.col("pos").alias("old_pos"), "field_name", F.col("data_type").alias("old_type")),
        ["dataset", "older"],
    )
    j = new.join(old, ["dataset", "version", "older", "field_name"], "full_outer")
    change = (
        F.when(F.col("old_pos").isNull(), "added")
        .when(F.col("pos").isNull(), "removed")
        .when(F.col("data_type") != F.col("old_type"), "retyped")
        .when(F.col("pos") != F.col("old_pos"), "moved")
    )
    return j.select("dataset", "version", "field_name", change.alias("change")).where(F.col("change").isNotNull())
