"""Intermediate results kept in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidelake.lake import remove_folder, workspace

_made: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The files lie in the session's checkpoint folder, so a lost executor costs a reread and
    not a new run of everything before, and several readers share one computation.
    """
    path = workspace(df.sparkSession, name)
    _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded(folders: list[str]) -> Iterator[None]:
    """Add the folders that ``stored`` makes in here to ``folders``."""
    before = len(_made)
    try:
        yield
    finally:
        folders += _made[before:]
        del _made[before:]


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders recorded before, once nothing reads them any more, and forget them."""
    while folders:
        remove_folder(spark, folders.pop())


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Texts go to Python workers in batches of about ``size`` in here, for steps that hold several copies of a batch."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
