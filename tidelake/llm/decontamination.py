"""Benchmark passages inside documents, found by winnowing.

Every run of ``k`` words has a hash; of each window of consecutive hashes only the smallest
is kept as a fingerprint. Two texts that share ``window`` words keep a common fingerprint
there, so no shared passage of that length is missed. Documents meet the benchmark on their
fingerprints, and each meeting is extended to both sides to see whether a full window agrees.

The benchmark is taken in blocks of bounded size, one pass over the documents for each, so
it need not fit in memory. Within a pass there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import free_name, stored
from tidelake.llm.words import grams, slices

WINDOW = 10
GRAM = 5
# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8_000_000
# Meetings extended at once.
_STEP = 100_000

_FOUND = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"


def winnow(words: np.ndarray, text_of: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints for shared passages of ``window`` words."""
    k = min(GRAM, window)
    if len(words) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes = grams(words, k)
    span = window - k + 1
    smallest = hashes[: len(hashes) - span + 1].copy()
    for i in range(1, span):
        np.minimum(smallest, hashes[i : i + len(smallest)], out=smallest)
    whole = text_of[: len(smallest)] == text_of[window - 1 : window - 1 + len(smallest)]
    kept = np.zeros(len(hashes), dtype=bool)
    for i in range(span):
        kept[i : i + len(smallest)] |= whole & (hashes[i : i + len(smallest)] == smallest)
    at = np.flatnonzero(kept)
    return at, hashes[at]


class Passages:
    """The windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[str | None], texts: pa.Array):
        parts = list(slices(texts))
        self.ids = ids
        self.words = np.concatenate([p.hashes for p in parts])
        counts = np.concatenate([np.diff(p.first) for p in parts])
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.lengths = {}
        for length in np.unique(np.minimum(counts, WINDOW)):
            if length:
                mine = np.flatnonzero(np.minimum(counts, WINDOW)[self.item] == length)
                at, hashes = winnow(self.words[mine], self.item[mine], int(length))
                order = np.argsort(hashes, kind="stable")
                likely = np.zeros(1 << 20, dtype=bool)
                likely[hashes & np.uint64((1 << 20) - 1)] = True
                self.lengths[int(length)] = (likely, hashes[order], mine[at][order])

    def meetings(self, hashes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an index into ``hashes`` and a place in the items with that fingerprint."""
        likely, known, places = self.lengths[length]
        near = np.flatnonzero(likely[hashes & np.uint64((1 << 20) - 1)])
        low = np.searchsorted(known, hashes[near], "left")
        count = np.searchsorted(known, hashes[near], "right") - low
        near, low, count = near[count > 0], low[count > 0], count[count > 0]
        ends = np.cumsum(count)
        at = 0
        while at < len(near):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _STEP)))
            n = count[at:to]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(near[at:to], n), places[np.repeat(low[at:to], n) + inner]
            at = to

    def extend(self, words: np.ndarray, text_of: np.ndarray, here: np.ndarray, there: np.ndarray, length: int):
        """Grow each meeting to both sides; the runs of at least ``length`` equal words, and their items."""
        k = min(GRAM, length)
        agree = np.ones(len(here), dtype=bool)
        for i in range(k):
            agree &= words[here + i] == self.words[there + i]
        here, there = here[agree], there[agree]
        start, end = here.copy(), here + k
        for step, edge in ((-1, start), (1, end)):
            growing = np.ones(len(here), dtype=bool)
            for i in range(length - k):
                x = here + (-1 - i if step < 0 else k + i)
                y = there + (x - here)
                growing &= (x >= 0) & (x < len(words)) & (y >= 0) & (y < len(self.words))
                x, y = np.where(growing, x, here), np.where(growing, y, there)
                growing &= (text_of[x] == text_of[here]) & (self.item[y] == self.item[there]) & (words[x] == self.words[y])
                edge += step * growing
        full = end - start >= length
        return start[full], end[full], self.item[there[full]]


def _merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted, disjoint [start, end) pairs that cover the same positions, as one flat array."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return np.column_stack([starts[fresh], reach[np.r_[fresh[1:] - 1, len(starts) - 1]]]).ravel()


def scan(texts: pa.Array, passages: Passages) -> list[dict]:
    """For each text: its number of words, the hit word spans and the items found."""
    found = []
    for part in slices(texts):
        text_of = part.text_of()
        runs = []
        for length in passages.lengths:
            at, hashes = winnow(part.hashes, text_of, length)
            for near, there in passages.meetings(hashes, length):
                runs.append(passages.extend(part.hashes, text_of, at[near], there, length))
        rows = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(part.first)]
        if runs:
            starts, ends, items = (np.concatenate(x) for x in zip(*runs))
            owner = text_of[starts]
            order = np.argsort(owner, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
                text = owner[mine[0]]
                rows[text]["spans"] = (_merged(starts[mine], ends[mine]) - part.first[text]).tolist()
                rows[text]["items"] = sorted({passages.ids[i] for i in np.unique(items[mine])} - {None})
        found += rows
    return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_bytes`` of text; items without a text have no windows."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_bytes:
            yield Passages(ids, pa.array(texts, pa.large_string()))
            ids, texts, size = [], [], 0
    if ids:
        yield Passages(ids, pa.array(texts, pa.large_string()))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", into: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, hit spans and the ids of the items found.

    ``spans`` holds start, end, start, end, ... as word numbers, end exclusive, sorted and
    disjoint. An item with fewer than ten words counts as one window; an item without words
    has none. A null text has no words. An item without an id marks words but isn't listed;
    an id that repeats is listed once. All rows and columns of ``docs`` stay.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.col(item_text).isNotNull()).distinct()
    out, before = docs, None
    for passages in _blocks(items, block_bytes):
        if before is not None:  # the last pass ends before the next block takes memory
            out = stored(out, "passages")
            before.unpersist()
        before = spark.sparkContext.broadcast(passages)
        out = _one_pass(out, before, text, into, again=out is not docs)
    if before is None:  # an empty benchmark
        nothing = spark.sparkContext.broadcast(Passages([None], pa.array([""], pa.large_string())))
        out = _one_pass(docs, nothing, text, into, again=False)
    return out


def _one_pass(docs: DataFrame, passages: Broadcast, text: str, into: str, *, again: bool) -> DataFrame:
    """Look for one block of the benchmark; ``again`` adds to what ``into`` has from earlier blocks."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_FOUND)
    def look(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, passages.value), kind)

    @F.arrow_udf(_FOUND)
    def add(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = scan(texts, passages.value)
        for row, old in zip(rows, earlier.to_pylist()):
            if old["spans"]:
                spans = np.array(old["spans"] + row["spans"], dtype=np.int64)
                row["spans"] = _merged(spans[::2], spans[1::2]).tolist()
                row["items"] = sorted({*old["items"], *row["items"]})
        return pa.array(rows, kind)

    column = F.col(text).cast("string")
    return docs.withColumn(into, add(column, F.col(into)) if again else look(column))


def hit_words(spans) -> F.Column:
    """Number of words that a flat list of spans covers."""
    sign = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(sign, F.lit(0).cast("bigint"), lambda total, x: total + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of a benchmark item occurs, as they are."""
    into = free_name(docs, "found")
    return find_passages(docs, benchmark, into=into).where(F.size(f"{into}.spans") == 0).drop(into)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items: words, hit words and items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = hit_words(F.col("found.spans"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.col("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
        F.col("found.items").alias("items"),
    )
