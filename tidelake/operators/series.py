"""Operators over dated cumulative series: dedup, deltas, trailing windows and weeks.

Dedup is an aggregation (``max`` of a struct led by the ordering columns), so Spark
combines partially on the map side before the shuffle and repeated lines collapse early.
Windows are partitioned by place: a place's series holds at most one row per day, so no
window partition grows with the volume of data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST_ORDER = ("landed_at", "file_name", "line_no")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (latest-landed file,
    then greatest file name, then greatest line number).

    Repeats are combined where the lines are read, so one row per key and task is shuffled.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(c) for c in rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in list(order) + rest])


def day_number(date_col: Column) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    return F.unix_date(date_col)


def previous_non_null(value: Column, partition: Sequence[str], order: Column) -> Column:
    """Value of the nearest earlier row (by ``order``) of the same partition with a non-null value."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(w)


def delta(value: Column, previous: Column) -> Column:
    """Change from the previous non-null value as a bigint; the value itself when there is
    none, null when the value is null. Negative changes stay."""
    v = value.cast("bigint")
    return F.when(v.isNull(), F.lit(None).cast("bigint")).when(previous.isNull(), v).otherwise(v - previous.cast("bigint"))


def with_deltas(df: DataFrame, partition: Sequence[str], order_col: str, measures: dict[str, str]) -> DataFrame:
    """Add ``out = delta(col)`` for each ``{out: col}`` over each partition's series."""
    order = F.col(order_col)
    cols = [delta(F.col(src), previous_non_null(F.col(src), partition, order)).alias(out) for out, src in measures.items()]
    return df.select("*", *cols)


def trailing_days(df: DataFrame, partition: Sequence[str], date_col: str, value: str, days: int, prefix: str) -> DataFrame:
    """Sum and count of non-null ``value`` over the ``days`` calendar days ending on each row's date.

    Adds ``<prefix>`` (sum, null when no value), ``days_present`` and ``avg_7d``-style mean
    columns named by the caller afterwards.
    """
    w = Window.partitionBy(*partition).orderBy(day_number(F.col(date_col))).rangeBetween(-(days - 1), 0)
    n = F.count(F.col(value)).over(w)
    s = F.sum(F.col(value).cast("bigint")).over(w)
    return df.select(
        "*",
        F.when(n > 0, s).alias(prefix),
        n.cast("int").alias("days_present"),
    )


def week_start(date_col: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", date_col).cast("date")


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def sum_or_null(col: Column) -> Column:
    """Sum of non-null values as bigint, null when there are none."""
    return F.sum(col.cast("bigint"))
