"""How the filters of a corpus interact: what each removes, alone and after the others, in every order.

A text's fate depends only on which filters it fails. Texts are counted by that set, and all
orders are then worked out on the counts: the step that removes a text is the least position
of a filter that it fails, a product of two small matrices in which addition takes the place
of multiplication and the minimum that of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import stored

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_SPACE = r"[\x20\x09-\x0D]+"


def removal_steps(orders: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each order removes each set of failed filters: [set, order].

    ``orders`` holds a permutation of the filters in each row. Bit f of a set's number stands for
    filter f. The empty set is removed after the last step, that is, never.
    """
    filters = orders.shape[1]
    position = np.argsort(orders, axis=1)
    passed = ~(np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1
    return np.minimum((passed[:, None, :] * filters + position[None, :, :]).min(axis=2), filters)


def interactions(weights: np.ndarray, orders: np.ndarray, steps: np.ndarray) -> dict[str, np.ndarray]:
    """Each of ``COUNTS`` by order and step.

    ``weights`` has a row for each set of failed filters: its texts, the good ones, the toxic ones.
    """
    count, filters = orders.shape
    removed = np.zeros((3, count, filters + 1), dtype=np.int64)
    for kind in range(3):
        np.add.at(removed[kind], (np.arange(count)[None, :], steps), weights[:, kind, None])
    failing = weights[:, 0] @ (np.arange(1 << filters)[:, None] >> np.arange(filters) & 1)
    by_filter = np.zeros(filters, dtype=np.int64)
    np.add.at(by_filter, orders, removed[0, :, :-1])
    return {
        "kept": weights[:, 0].sum() - removed[0, :, :-1].cumsum(axis=1),
        "removed": removed[0, :, :-1],
        "redundant": failing[orders] - removed[0, :, :-1],
        "unique_fails": weights[1 << orders, 0],
        "good_lost": removed[1, :, :-1],
        "toxic_lost": removed[2, :, :-1],
        "shapley": by_filter[orders],
    }


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step, with the counts of ``interactions``.

    ``counts`` has (part, failed, texts, good, toxic): the number of texts of a part that fail
    exactly the filters in the bit set ``failed``; several rows may share a set. ``filters`` has
    one letter for each filter. A part's at most 2**n sets come together in one row.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    steps = removal_steps(orders)
    names = ["".join(filters[f] for f in order) for order in orders]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch["part"].to_pylist(), batch["sets"].to_pylist()):
                weights = np.zeros((1 << len(filters), 3), dtype=np.int64)
                for s in sets:
                    weights[s["failed"]] = s["texts"], s["good"], s["toxic"]
                found = interactions(weights, orders, steps)
                n = orders.size
                columns = [pa.array([part] * n, pa.string()), pa.array(np.repeat(names, len(filters)), pa.string()), pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(found[c].ravel(), pa.int64()) for c in COUNTS], ["part", "filter_order", "step", *COUNTS])

    summed = counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("texts", "good", "toxic")])
    sets = summed.groupBy("part").agg(F.collect_list(F.struct("failed", "texts", "good", "toxic")).alias("sets"))
    return sets.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))


def text_faults(text: Column) -> Column:
    """Bit set of the rules that a text breaks: 1 short, 2 repetitive, 4 upper case, 8 markup signs."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))

    def judged(w: Column) -> Column:
        n = F.size(w)
        return F.when(n < 100, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 80 * n, 2).otherwise(0)

    # The words are bound once; each mention would split the text anew.
    by_words = F.get(F.transform(F.array(words), judged), F.lit(0))
    return by_words + F.when(100 * capitals.cast("bigint") > 10 * F.length(text), 4).otherwise(0) + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)


def fault_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Input of ``audit_filters`` for the rules of ``text_faults``, and 16 for copies of a text with a smaller doc_id.

    A null text counts as empty, a null language as the part with an empty name. Copies share
    their text's faults, so no document has to look for its original: all count as copies, and
    then the first of each text is taken back. Of rows that repeat a doc_id and text, one is the
    first. Documents without a label are neither good nor toxic; of several labels any may say so.
    """
    text = F.coalesce("text", F.lit(""))
    flag = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)
    marks = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_faults(text).alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"))
    judged = judged.join(marks, "doc_id", "left").select(
        "same", "doc_id", "part", "failed", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    judged = stored(judged, "text-faults")  # read twice below, without the texts

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = judged.groupBy("same").agg(first).select("first.*")
    rows = lambda df, copy, sign: df.select("part", (F.col("failed") + copy).alias("failed"), *[(F.col(c) * sign).alias(c) for c in ("texts", "good", "toxic")])
    every, once = judged.withColumn("texts", F.lit(1)), firsts.withColumn("texts", F.lit(1))
    return rows(every, 16, 1).unionByName(rows(once, 16, -1)).unionByName(rows(once, 0, 1))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interaction of five filters over all documents, by language, for each of their 120 orders."""
    counts = fault_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return audit_filters(counts, "ABCDE")
