"""Lake layout, writes and catalog publication.

Outputs live at ``<root>/<product>/<zone>/<name>.parquet`` where zone is ``canonical`` or
``error``. Every write replaces its target whole, so a rerun needs no cleanup. Tables are
external catalog tables over those paths; registering one only touches metadata.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CANONICAL = "canonical"
ERROR = "error"
RAW = "raw"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Session setting that names the lake's root, in place of a fresh folder for each run.
LAKE_ROOT_CONF = "spark.tidelake.lakeRoot"


def zone_path(root: str, product: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{product}/{zone}/{name}.parquet"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Where it is unset, a local session gets one under its warehouse
    folder, so that lineage can still be cut with ``checkpoint()``. On a cluster that folder
    may be local to one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidelake_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, in the shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/tidelake/{job}-{uuid.uuid4().hex[:12]}"


def lake_root(spark: SparkSession, job: str) -> str:
    """Where a job's zones lie: ``spark.tidelake.lakeRoot`` as it is, so that a rerun replaces them.

    Without that setting, each run gets a fresh folder of its own.
    """
    return spark.conf.get(LAKE_ROOT_CONF, None) or workspace(spark, job)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Several outputs can then be derived from one computation without holding it in memory,
    and a lost executor costs a reread.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as Spark reports the paths of the files below it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they have made themselves in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def check_table_name(name: str) -> str:
    """A published name must be a plain SQL identifier (``a-b`` is not)."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"{name!r} is not a valid table or view name")
    return name


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Replace the Parquet dataset at ``path`` (or, with ``dynamic``, only the partitions written)."""
    if partition_by:
        # Few files for each partition value, while a large one is spread over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        if not partition_by:
            raise ValueError("dynamic partition overwrite needs partition columns")
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def _external_table(spark: SparkSession, qualified_name: str) -> dict | None:
    """Location and columns of an external table, None where there is no table.

    A table whose files the catalog owns is refused: replacing it would delete them.
    """
    if not spark.catalog.tableExists(qualified_name.replace("`", "")):
        return None
    about = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0])
    if about.get("type") != "EXTERNAL":
        raise ValueError(f"{qualified_name} is not an external table")
    return about


def table_location(spark: SparkSession, name: str, database: str | None = None) -> str | None:
    """Where a published table's files lie, None where there is no such table."""
    about = _external_table(spark, f"`{database or spark.catalog.currentDatabase()}`.`{name}`")
    return about and about["location"]


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    *,
    database: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Create or replace an external Parquet table over ``path``.

    A table that already has these columns is pointed at ``path`` in one catalog change, so no
    query finds it missing. Otherwise it is dropped, which keeps its files, and created anew.
    The schema is given, so nothing is inferred from the files.
    """
    check_table_name(name)
    if database:
        check_table_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    else:
        database = spark.catalog.currentDatabase()
    # Qualified, so that a session view of the same name never stands in for the table.
    table = f"`{database}`.`{name}`"
    escaped = path.replace("'", "\\'")
    before = _external_table(spark, table)
    columns = [(f.name, f.dataType) for f in schema.fields]
    if before and not partition_by and not before.get("partition_columns") and columns == [(f.name, f.dataType) for f in spark.table(table).schema.fields]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped}'")
        return f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partition_by:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{escaped}'")
        spark.sql(f"MSCK REPAIR TABLE {table}")
    else:
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=schema)
    return f"{database}.{name}"


def publish_view(df: DataFrame, name: str) -> str:
    """Make a frame queryable by name in this session's SQL."""
    df.createOrReplaceTempView(check_table_name(name))
    return name
