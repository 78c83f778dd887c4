"""Keyed upsert into a date-partitioned Parquet table.

A batch of rows replaces stored rows with the same key when its ordering tuple is greater.
Only the partitions the batch touches are read and rewritten (dynamic partition
overwrite), so a daily batch costs its own days, not the whole table. The merged
partitions are stored beside the table before the write, since it replaces the files that
they come from; a rerun of the same batch reproduces the same rows, so merging is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidelake import lake
from tidelake.operators.series import LATEST_ORDER, latest_per_key


def upsert_partitions(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    order: Sequence[str] = LATEST_ORDER,
) -> None:
    """Merge ``batch`` into the table at ``target``; the greatest ``order`` wins per key.

    ``partition_col`` must be one of ``keys`` (or fixed by them, like the month of a date)
    so that a key never spans partitions.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the key")
    if not lake.path_exists(spark, target):
        lake.write_parquet(latest_per_key(batch, keys, order), target, partition_by=[partition_col], dynamic=True)
        return
    batch = lake.staged(batch, "merge-batch")  # read twice below, worked out once
    touched = batch.select(partition_col).distinct()
    stored = spark.read.parquet(target).join(touched, partition_col, "left_semi")
    merged = latest_per_key(stored.select(*batch.columns).unionByName(batch), keys, order)
    lake.write_parquet(lake.staged(merged, "merged-partitions"), target, partition_by=[partition_col], dynamic=True)
