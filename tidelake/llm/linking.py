"""Classes of similar items from candidate buckets, without comparing all pairs of a large bucket.

Every member of a bucket is compared with the bucket's leader, and items that prove similar
join one class. Where a bucket still holds several classes, a small one is then compared in
full, once. Members of larger buckets are compared with further leaders, drawn anew each time,
until a round finds few links. That joins the large classes without comparing all pairs.
What is left of mixed buckets is then settled exactly: two similar sets share one of their
rarest elements, so members of different classes that do are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import stored

# A bucket of no more members than that is compared in full.
LEADERS = 12
# Leaders of a larger bucket in each round after the first.
DRAWN = 4
# Further leaders are drawn while one in so many comparisons finds a link. Below that the exact way compares fewer pairs.
WORTH = 100
# Items with more copies than that are reduced to those of one document before they are dealt into buckets.
COPIES = 100


def single_copies(rows: DataFrame, counted: DataFrame, item: str) -> DataFrame:
    """``rows`` (doc_id, item, ...) without most repeats of very frequent items, so that no task gets them all.

    ``counted`` holds the number of ``copies`` of every item and its smallest ``doc_id``. Of an
    item with many copies the rows of that document stay.
    """
    many = counted.where(F.col("copies") > COPIES).select(F.col(item).alias("_item"), F.col("doc_id").alias("_first"))
    joined = rows.join(stored(many, "frequent-items"), F.col(item) == F.col("_item"), "left")
    return joined.where(F.col("_item").isNull() | F.col("doc_id").eqNullSafe(F.col("_first"))).select(*rows.columns)


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (bucket, id) whose bucket holds at least two different ids, each once, with the smallest as ``leader``.

    ``keys`` are computed and shuffled once, since they take more room than what they come from.
    """
    bucket = Window.partitionBy("bucket")
    led = keys.select("bucket", "id", F.min("id").over(bucket).alias("leader"), F.max("id").over(bucket).alias("high"))
    return stored(led.where("leader < high").select("bucket", "id", "leader").distinct(), "bucket-members")


def with_values(pairs: DataFrame, items: DataFrame, key: str, value: str) -> DataFrame:
    """``pairs`` (a, b, ...) with the ``value`` of both items, as value_a and value_b.

    Values are large and most items are in no pair of a round, so only those that are get moved.
    """
    both = pairs
    for side in ("a", "b"):
        mine = items.select(F.col(key).alias(side), F.col(value).alias(f"{value}_{side}"))
        both = both.join(mine.join(pairs.select(side), side, "left_semi"), side)
    return both


def linked_classes(
    members: DataFrame, similar: Callable[[DataFrame], DataFrame],
    elements: Callable[[DataFrame], DataFrame] | None = None, least: float = 1.0,
) -> DataFrame:
    """(id, label) for every id in ``members`` (bucket, id, leader); a class's label is its smallest id.

    ``similar`` takes pairs of ids (a, b, with further columns) and returns the rows of those that
    are similar, as they are. ``elements`` takes ids (id) and returns the set behind each (id, elements);
    similar ones have a Jaccard similarity of at least ``least``. Without it, a link in a large
    bucket can be missed.
    """
    labels = members.select("id").distinct().withColumn("label", F.col("id"))
    labelled = members.select("bucket", "id", F.col("id").alias("label"))
    pairs = members.where("id != leader").select(
        F.col("leader").alias("a"), F.col("id").alias("b"), F.col("leader").alias("root_a"), F.col("id").alias("root_b")
    ).distinct()
    turn, open_links, settled = 0, None, False
    while True:
        pairs = stored(pairs, "pairs")
        links = similar(pairs).select("root_a", "root_b")
        links = stored((links.unionByName(open_links) if open_links else links).distinct(), "links")
        found = links.count()
        if found:
            # Every end of a link moves to its smallest neighbour, and the links along with it. A link whose
            # ends meet is done; the others join those of the next round.
            ends = links.toDF("id", "to").unionByName(links.toDF("to", "id"))
            roots = stored(ends.groupBy("id").agg(F.least("id", F.min("to")).alias("root")), "roots")
            open_links = _follow(_follow(links, "root_a", roots), "root_b", roots).where("root_a != root_b")
            labels = stored(_follow(labels, "label", roots), "labels")
            labelled = _follow(labelled, "label", roots)
        elif turn and (settled or elements is None or labelled.isEmpty()):
            return labels
        if settled:
            pairs = pairs.limit(0)  # nothing is left to compare, only links to follow
            continue
        if turn and elements and found * WORTH <= pairs.count() and not labelled.isEmpty():
            pairs, settled = _sharing_rare_elements(labelled.select("id", "label").distinct(), elements, least), True
            continue
        turn += 1
        several = labelled.groupBy("bucket").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"),
            F.array(*(F.min_by(F.struct("id", "label"), F.xxhash64("id", F.lit(turn * DRAWN + i))) for i in range(DRAWN))).alias("leaders"),
        ).where("low < high")
        several = stored(several.select("bucket", F.when(F.col("size") > LEADERS, F.array_distinct("leaders")).alias("leaders")), "leaders")
        small, large = several.where("leaders is null").select("bucket"), several.where("leaders is not null")
        few = labelled.join(small, "bucket", "left_semi")
        within = few.join(few.select("bucket", F.struct("id", "label").alias("leader")), "bucket").where("id > leader.id")
        # A bucket that is one class stays one, and a small one is settled now, so only the others go on.
        labelled = stored(labelled.join(large.select("bucket"), "bucket", "left_semi"), "mixed-buckets")
        others = F.filter("leaders", lambda leader: leader["label"] != F.col("label"))  # no row for a leader of one's own class
        led = labelled.join(large, "bucket").select("bucket", "id", "label", F.explode(others).alias("leader"))
        pairs = within.unionByName(led).where("label != leader.label").select(
            F.col("leader.id").alias("a"), F.col("id").alias("b"), F.col("leader.label").alias("root_a"), F.col("label").alias("root_b")
        ).distinct()


def _sharing_rare_elements(items: DataFrame, elements: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """Pairs of items of different classes (a, b, root_a, root_b), with all that have a similarity of ``least`` or more.

    Sets of that similarity share one of their first n - ceil(least * n) + 1 elements, in any order common
    to all sets. Rare elements come first, which makes the fewest pairs. All that two sets share comes
    at or after the first such element, so enough of both must be left there.
    """
    items = stored(items, "unsettled")
    sets = stored(elements(items.select("id")).select("id", F.explode("elements").alias("element")), "unsettled-elements")
    counts = sets.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    ordered = sets.join(counts, "element").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("all"))
    size = F.size("all")
    first = F.slice("all", F.lit(1), (size - F.ceil(size * least - 1e-6) + 1).cast("int"))
    rare = ordered.select("id", size.alias("size"), F.posexplode(first).alias("at", "one")).select("id", "size", (F.col("size") - F.col("at")).alias("left"), "one.element")
    rare = stored(rare.join(items, "id"), "rare-elements")

    enough = F.least("left_a", "left_b") >= (F.col("size_a") + F.col("size_b")) * (least / (1 + least)) - 1e-6
    named = lambda df, x: df.toDF("element", *(f"{c}_{x}" for c in df.columns[1:]))
    # Classes are paired first, by the most that any member has left, so that members of one class never meet.
    classes = rare.groupBy("element", F.col("label").alias("root")).agg(F.max("left").alias("left"), F.min("size").alias("size"))
    met = named(classes, "a").join(named(classes, "b"), "element").where((F.col("root_a") < F.col("root_b")) & enough)
    side = lambda x: named(rare.select("element", F.col("label").alias("root"), "left", "size", "id"), x).withColumnRenamed(f"id_{x}", x)
    some = met.drop("left_a", "size_a").join(side("a"), ["element", "root_a"]).where(enough)
    both = some.drop("left_b", "size_b").join(side("b"), ["element", "root_b"]).where(enough)
    return both.select("a", "b", "root_a", "root_b").distinct()


def _follow(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the values of ``column`` replaced by their roots, where they have one."""
    to = roots.select(F.col("id").alias(column), F.col("root").alias("_root"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("_root", column)).select(*rows.columns)
