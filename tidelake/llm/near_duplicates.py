"""Near-duplicate documents by weighted MinHash over word shingles.

BagMinHash signatures are cut into bands; documents that agree in a band are candidates, and
the overlap of their shingle multisets decides. Exact copies count as one text throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.linking import linked_classes, shared_buckets, single_copies, with_values
from tidelake.llm.shingles import elements, signatures, similarity
from tidelake.llm.storage import free_name, small_batches, stored
from tidelake.llm.words import mix

SIMILARITY = 0.8
# Two texts with a similarity of 0.8 agree in at least one band with a chance of 99.9 %.
BANDS, ROWS = 18, 5


def text_id(text: str = "text") -> Column:
    """64-bit hash that stands for a text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def band_keys(texts: pa.Array) -> pa.Array:
    """One hash for each band of each text's signature; null for a text without words."""
    coded = pc.fill_null(texts, "").dictionary_encode()  # copies in a batch are worked out once
    values = signatures(coded.dictionary, BANDS * ROWS)
    empty = np.isinf(values.view(np.float64)[:, 0]) if len(values) else np.zeros(0, bool)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(values), axis=0)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + values[:, row::ROWS].view(np.uint64))
    rows = pa.array([None if e else k for e, k in zip(empty, keys.view(np.int64))], pa.list_(pa.int64()))
    return rows.take(coded.indices)


def duplicate_classes(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, text_id, class_id) for every row of ``docs``.

    ``class_id`` is the smallest id in the row's class. A class holds equal texts, and texts
    linked by a weighted Jaccard similarity of their five-word shingles of at least 0.8. Texts
    without words, null included, form classes of equal texts only. Repeated rows stay.
    """
    with small_batches(docs.sparkSession):  # all steps with texts end in here
        return _classes(docs, text, doc_id)


def _classes(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def bands(texts: pa.Array) -> pa.Array:
        return band_keys(texts)

    @F.arrow_udf("double")
    def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(similarity(a, b))

    whole = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), text_id(text).alias("text_id"))
    keyed = stored(whole.select("doc_id", "text_id", bands("text").alias("bands")), "text-bands")
    counted = keyed.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"))
    single = single_copies(keyed, counted, "text_id")
    members = shared_buckets(single.select(F.explode("bands").alias("bucket"), F.col("text_id").alias("id")))

    wanted = members.select(F.col("id").alias("text_id")).distinct()
    texts = whole.groupBy("text_id").agg(F.first("text").alias("text")).join(wanted, "text_id", "left_semi")
    texts = stored(texts, "candidate-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        both = with_values(pairs, texts, "text_id", "text")
        return both.where(overlap("text_a", "text_b") >= SIMILARITY).select(*pairs.columns)

    @F.arrow_udf("array<bigint>")
    def cut(texts: pa.Array) -> pa.Array:
        return elements(texts)

    def sets(ids: DataFrame) -> DataFrame:
        return texts.withColumnRenamed("text_id", "id").join(ids, "id", "left_semi").select("id", cut("text").alias("elements"))

    labels = linked_classes(members, similar, sets, SIMILARITY).withColumnRenamed("id", "text_id")
    labelled = keyed.select("doc_id", "text_id").join(labels, "text_id", "left")
    labelled = stored(labelled.select("doc_id", "text_id", F.coalesce("label", "text_id").alias("label")), "labelled")
    first = stored(labelled.groupBy("label").agg(F.min("doc_id").alias("class_id")), "class-ids")
    return labelled.join(first, "label").select("doc_id", "text_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id, as it is.

    Of rows that repeat an id and its text one stays.
    """
    key, kept_id, kept_text = (free_name(docs, n) for n in ("text_id", "_id", "_text_id"))
    kept = duplicate_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "text_id").distinct()
    kept = kept.toDF(kept_id, kept_text)
    marked = docs.withColumn(key, text_id())
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_text))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id")
