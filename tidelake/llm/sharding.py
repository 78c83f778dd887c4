"""Shards of near-equal size, cut from one sort order by sampled splitters.

Documents are ordered by a hash of their text, so copies lie side by side. A sample of keys,
drawn by size, gives boundaries that cut the order into many small ranges. A range that is
still overfull (a large group of copies) is subdivided. Sizes summed over the ranges then say
where each shard begins. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.ranges import RANGES, range_of, sampled_splitters
from tidelake.llm.storage import free_name, stored

SHARDS = 8
# A range is subdivided when it holds so many times its even share.
OVERFULL = 4


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus 1; a null text counts 1."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("bigint") + 1


def text_key(text: str = "text") -> Column:
    """Sort key that is the same for equal texts; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def shard_by_size(docs: DataFrame, shards: int = SHARDS, *, size: Column | None = None, key: Column | None = None,
                  doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` and ``key`` are by default those of the column ``text``. Shards get near-equal
    total sizes. Copies of a text share a shard unless they alone hold more than one
    part in ``RANGES`` of everything. Rows that are equal in all columns are placed one by one, like any others. Columns
    already named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    names = {n: free_name(docs, f"_{n}") for n in ("key", "size", "range", "part", "upto", "row", "first", "copies", "before", "rows_before", "total", "begin")}
    c = {n: F.col(name) for n, name in names.items()}
    keyed = docs.withColumns({names["key"]: text_key() if key is None else key, names["size"]: text_size() if size is None else size})
    splitters = sampled_splitters(keyed, c["key"], c["size"], F.struct(doc_id, names["key"]))
    keyed = keyed.withColumn(names["range"], range_of(c["key"], splitters))

    # At most RANGES rows: parts into which each range is divided.
    full = keyed.groupBy(c["range"]).agg(F.sum(c["size"]).alias("bytes"))
    share = F.sum("bytes").over(Window.partitionBy()) / RANGES
    parts = {r[0]: r[1] for r in full.select(names["range"], F.when(F.col("bytes") > OVERFULL * share, F.ceil(F.col("bytes") / share)).otherwise(1)).collect() if r[1] > 1}
    many = F.create_map(*(F.lit(x).cast("int") for pair in parts.items() for x in pair))[c["range"]] if parts else F.lit(1)
    # Only keys that hold more than a range's share alone are divided, fewer than RANGES of them. Others stay whole.
    crowded = keyed.where(c["range"].isin(list(parts))).groupBy(c["key"]).agg(F.sum(c["size"]).alias("bytes"))
    even = keyed.agg(F.sum(c["size"])).first()[0] / RANGES if parts else 0
    heavy = [r[0] for r in crowded.where(F.col("bytes") > even).select(names["key"]).collect()] if parts else []
    by = F.when(c["key"].isin(heavy), F.xxhash64(doc_id, F.lit("part"))).otherwise(F.xxhash64(c["key"], F.lit("part"))) if heavy else F.xxhash64(c["key"], F.lit("part"))
    keyed = keyed.withColumn(names["part"], F.pmod(by, F.coalesce(many, F.lit(1))))

    cell = Window.partitionBy(c["range"], c["part"])
    order = cell.orderBy(c["key"], F.col(doc_id)).rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy(c["range"], c["part"], c["key"])
    placed = keyed.withColumns({names["upto"]: F.sum(c["size"]).over(order), names["row"]: F.count(F.lit(1)).over(order)})
    placed = placed.withColumns({names["first"]: F.min(c["upto"] - c["size"]).over(group), names["copies"]: F.sum(c["size"]).over(group)})

    # A few thousand rows, by the choice of RANGES: what lies before each cell in the order.
    cells = keyed.groupBy(c["range"], c["part"]).agg(F.sum(c["size"]).alias("bytes"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy(c["range"], c["part"]).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        names["range"], names["part"],
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias(names["before"]),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(names["rows_before"]),
        F.sum("bytes").over(Window.partitionBy()).alias(names["total"]),
    )
    middle = c["before"] + c["first"] + c["copies"] / 2
    placed = placed.join(F.broadcast(cells), [names["range"], names["part"]])
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / c["total"]), F.lit(shards - 1)).cast("int"))
    placed = stored(placed.withColumn("slot", c["rows_before"] + c["row"] - 1).select(*docs.columns, "shard", "slot"), "shards")

    begins = placed.groupBy("shard").agg(F.min("slot").alias(names["begin"]))  # one row for each shard
    return placed.join(F.broadcast(begins), "shard").select(*docs.columns, "shard", (F.col("slot") - c["begin"]).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal size, with each one's place in its shard."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    # The texts are read once; all further steps use these few numbers.
    sizes = stored(docs.select("doc_id", text_size().alias("size"), checksum.alias("text_crc32"), text_key().alias("key")), "text-sizes")
    placed = shard_by_size(sizes, size=F.col("size"), key=F.col("key"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
