"""Mixing sources to target weights by Sainte-Laguë apportionment.

All words are divided into equal blocks. Sources win blocks one by one by the highest
quotient of their target and 1, 3, 5, ..., which gives whole numbers of blocks as close to the
targets as can be. Each source then fills its blocks from its documents in a seeded order,
starting over when it runs out. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import free_name, stored

# Target weights of the sources in sort order, repeating.
WEIGHTS = (1, 2, 3)
# No source is repeated more often than this.
MOST_REPEATS = 3
# Blocks for each source on average.
BLOCKS = 1000
# Parts into which a source that held all documents would be split for running totals.
PARTS = 4096
SEED = 17


def count_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, size, docs) with ``weight`` and ``target``, both in words.

    Targets share the sum of all sizes by weight. A target stops at ``MOST_REPEATS`` times its
    source's size, and what is over goes to the others by weight until none is above: each
    target is the smaller of that limit and level * weight, for the one level at which the
    targets add up. The level is the highest of those found by capping the sources one after
    the other, those soonest full first.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*map(F.lit, WEIGHTS))
    weighted = sources.withColumn("weight", F.element_at(weights, (rank - 1) % len(WEIGHTS) + 1))
    soonest = Window.orderBy(F.col("size") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("size") * MOST_REPEATS
    left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(fuller), F.lit(0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(everything)
    return (weighted.withColumn("_level", left / open_weight)
            .withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("_level"))


def apportion(targets: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``targets`` with ``quota``, the whole number of blocks that each source wins, and ``block``, their size.

    Sainte-Laguë gives a source one block for each quotient target / (2 k + 1) among the
    highest. The divisor at which the rounded shares add up to all blocks lies within half a
    block per source of the average, so only the few quotients in between are ranked.
    """
    everything = Window.partitionBy()
    n, total = F.count(F.lit(1)).over(everything), F.sum("target").over(everything)
    seats = n * blocks
    sure = F.floor(F.col("target") * (seats - n / 2) / total + 0.5)
    open_ = F.floor(F.col("target") * (seats + n / 2) / total + 0.5) - sure
    base = targets.withColumns({"block": total / seats, "_sure": F.coalesce(sure, F.lit(0)), "_open": F.coalesce(open_, F.lit(0))})
    base = base.withColumn("_left", seats - F.sum("_sure").over(everything))
    offers = base.where("_open > 0").select("source", "target", "_left", F.explode(F.sequence("_sure", F.col("_sure") + F.col("_open") - 1)).alias("_k"))
    best = Window.orderBy((F.col("target") / (2 * F.col("_k") + 1)).desc(), F.col("source").asc_nulls_last())
    won = offers.withColumn("_place", F.row_number().over(best)).where("_place <= _left").groupBy("source").agg(F.count(F.lit(1)).alias("_won"))
    won = won.withColumnRenamed("source", "_source")
    return (base.join(won, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_source", "_won", "_sure", "_open", "_left"))


def mix_sources(docs: DataFrame, *, size: Column | None = None, source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` is how much of the document the mix holds, repeats counted: at most
    ``MOST_REPEATS`` times its size, and a part of it where its source's last block ends.
    Rows without a source form one source, the last. Empty documents take nothing. Equal rows
    are taken one by one. Columns that already have these names are replaced. The tables of
    sources have one row for each source.
    """
    outcome = ["size", "source_size", "target", "taken"]
    sized = docs.withColumn("size", count_words() if size is None else size)
    plain = sized.drop(*outcome[1:])
    at = {n: free_name(plain, f"_{n}") for n in ("source", "parts", "part", "before", "upto", "given", "order")}
    c = {n: F.col(name) for n, name in at.items()}

    sources = plain.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
    parts = F.ceil(F.col("docs") * PARTS / F.sum("docs").over(Window.partitionBy()))
    given = F.least(F.round(F.col("quota") * F.col("block")), F.col("size") * MOST_REPEATS).cast("bigint")
    quotas = apportion(source_targets(sources)).select(
        F.col("source").alias(at["source"]), F.col("size").alias("source_size"), "target", given.alias(at["given"]), parts.alias(at["parts"]))
    quotas = stored(quotas, "source-quotas")

    # A large source is split by ranges of the hash, so that its running total is no single task's work.
    dealt = plain.join(quotas, F.col(source).eqNullSafe(c["source"])).withColumn(at["order"], F.xxhash64(F.lit(SEED), doc_id))
    dealt = dealt.withColumn(at["part"], F.floor((c["order"] / F.lit(2.0**64) + 0.5) * c["parts"]))
    sums = dealt.groupBy(c["source"], c["part"]).agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy(at["source"]).orderBy(at["part"]).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(c["source"].alias("_s"), c["part"].alias("_p"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(at["before"]))
    here = Window.partitionBy(at["source"], at["part"]).orderBy(at["order"], doc_id, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn(at["upto"], F.sum("size").over(here))
    placed = placed.join(sums, c["source"].eqNullSafe(F.col("_s")) & (c["part"] == F.col("_p")))

    rounds = F.when(F.col("source_size") > 0, F.floor(c["given"] / F.col("source_size"))).otherwise(0)
    rest = c["given"] - rounds * F.col("source_size") - (c["before"] + c["upto"] - F.col("size"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(*plain.columns, "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its share of ``taken`` rounds to, with its own columns.

    Within a source, documents up to some place in the seeded order occur once more than those after
    it. So only ids, sources and sizes are shuffled; the texts are scanned once more and stay in place.
    """
    sizes = stored(docs.select("doc_id", "source", count_words().alias("size")), "word-counts")
    order = F.xxhash64(F.lit(SEED), "doc_id")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mix_sources(sizes, size=F.col("size")).where("size > 0").select("source", order.alias("order"), times.alias("times"))
    ends = mixed.groupBy("source", "times").agg(F.max("order").alias("last"))
    ends = ends.groupBy("source").agg(F.min("times").alias("least"), F.max(F.struct("times", "last")).alias("most"))
    names = [free_name(docs, n) for n in ("_source", "_least", "_most", "_copy")]
    ends = stored(ends, "source-shares").toDF(*names[:3])
    source, least, most, copy = map(F.col, names)
    again = F.when(order <= most["last"], most["times"]).otherwise(least)
    copies = F.when(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]") & (again > 0), F.sequence(F.lit(1), again))
    return docs.join(ends, F.col("source").eqNullSafe(source)).withColumn(names[3], F.explode(copies)).select(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources with weights 1, 2, 3, repeating."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", count_words().alias("size"))
    mixed = mix_sources(stored(docs, "word-counts"), size=F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
