"""Masked pseudo-likelihood of documents under a small network trained on the corpus.

Each word is masked in turn and predicted from the two words on either side; the sum of the
log-probabilities scores the document. The vocabulary holds every word of the corpus with its
count. The network predicts a word's class: the most frequent words have one each, all others
share classes by hash. A word's share of its class, by count, makes that its own probability.

Training covers every document: each partition trains a copy of the network on its own texts,
and the copies are averaged by the number of words seen, in a grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import free_name, stored
from tidelake.llm.words import slices

# Class 0 stands for the text's edge; the most frequent words follow, then the shared classes. Those are a
# power of two, so that signed and unsigned hashes have the same remainder.
CLASSES = 128
FREQUENT = 95
SHARED = CLASSES - FREQUENT - 1
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
_BATCH = 1024
_RATE = 0.05


@dataclass
class Network:
    """Sum of the neighbours' vectors, squashed, then one score for each class."""

    inputs: np.ndarray  # offset x class x hidden
    outputs: np.ndarray  # hidden and a constant 1 x class

    @staticmethod
    def fresh() -> Network:
        random = np.random.default_rng(7)
        outputs = random.normal(0, 0.1, (HIDDEN + 1, CLASSES))
        outputs[-1] = 0
        return Network(random.normal(0, 0.1, (len(OFFSETS), CLASSES, HIDDEN)).astype(np.float32), outputs.astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel()])

    @staticmethod
    def of(flat: np.ndarray) -> Network:
        n = len(OFFSETS) * CLASSES * HIDDEN
        flat = flat.astype(np.float32)
        return Network(flat[:n].reshape(len(OFFSETS), CLASSES, HIDDEN), flat[n:].reshape(HIDDEN + 1, CLASSES))


def encode(texts: pa.Array, frequent: np.ndarray) -> pa.Array:
    """Each text as ``codes``, one byte a word, its class, with two edges at the end, and ``others``, the words in shared classes.

    ``frequent`` holds the hashes of the words with a class of their own, sorted.
    """
    codes, others, ends = [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        classes = 1 + FREQUENT + part.hashes % np.uint64(SHARED)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, part.hashes), len(frequent) - 1)
            classes = np.where(frequent[at] == part.hashes, at + 1, classes)
        data = classes.astype(np.uint8).tobytes()
        codes += [data[i:j] + b"\0\0" for i, j in zip(part.first[:-1].tolist(), part.first[1:].tolist())]
        shared = classes > FREQUENT
        others.append(part.hashes[shared].view(np.int64))
        ends.append(ends[-1][-1] + np.r_[0, np.cumsum(shared)][part.first[1:]])
    places = pa.array(np.concatenate(ends), pa.int32())
    return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.ListArray.from_arrays(places, np.concatenate(others))], ["codes", "others"])


def _padded(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes in a row, after two more edges, and where each text begins."""
    codes = codes.cast(pa.large_binary())
    offsets = np.frombuffer(codes.buffers()[1], dtype=np.int64)[codes.offset : codes.offset + len(codes) + 1]
    data = np.frombuffer(codes.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return np.r_[np.zeros(2, np.uint8), data], offsets - offsets[0] + 2


def train(network: Network, batches: Iterable[pa.Array]) -> tuple[Network, int]:
    """The network after predicting every word once, with adaptive gradient steps, and the number of words."""
    net = Network.of(network.flat().copy())
    squares = [np.full(x.shape, 1e-4, dtype=np.float32) for x in (net.inputs, net.outputs)]
    seen = 0
    for codes in batches:
        data, _ = _padded(codes)
        chosen = np.flatnonzero(data)
        for i in range(0, len(chosen), _BATCH):
            at = chosen[i : i + _BATCH]
            context = [data[at + offset] for offset in OFFSETS]
            hidden = np.ones((len(at), HIDDEN + 1), dtype=np.float32)
            hidden[:, :-1] = np.tanh(sum(table[near] for table, near in zip(net.inputs, context)))
            error = np.exp(hidden @ net.outputs)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(at)), data[at]] -= 1
            error /= len(at)
            back = (error @ net.outputs[:-1].T) * (1 - hidden[:, :-1] ** 2)
            slopes = [np.zeros_like(net.inputs), hidden.T @ error]
            for slope, near in zip(slopes[0], context):
                for h in range(HIDDEN):
                    slope[:, h] = np.bincount(near, back[:, h], CLASSES)
            for value, slope, square in zip((net.inputs, net.outputs), slopes, squares):
                square += slope**2
                value -= _RATE * slope / np.sqrt(square)
            seen += len(at)
    return net, seen


def log_likelihood(network: Network, codes: pa.Array) -> np.ndarray:
    """Summed log-probability of each text's words, each predicted from both sides."""
    data, begins = _padded(codes)
    at_all = np.flatnonzero(data)
    # The two neighbours on one side are looked up as a pair.
    left = (network.inputs[0][:, None] + network.inputs[1][None]).reshape(-1, HIDDEN)
    right = (network.inputs[2][:, None] + network.inputs[3][None]).reshape(-1, HIDDEN)
    pairs = data[:-1].astype(np.int32) * CLASSES + data[1:]
    each = np.zeros(len(data))
    hidden = np.ones((_BATCH, HIDDEN + 1), dtype=np.float32)
    scores = np.empty((_BATCH, CLASSES), dtype=np.float32)
    rows, ones = np.arange(_BATCH), np.ones(CLASSES, dtype=np.float32)
    for i in range(0, len(at_all), _BATCH):
        at = at_all[i : i + _BATCH]
        n = len(at)
        np.tanh(left[pairs[at - 2]] + right[pairs[at + 1]], out=hidden[:n, :-1])
        np.matmul(hidden[:n], network.outputs, out=scores[:n])
        own = scores[rows[:n], data[at]]
        np.exp(scores[:n], out=scores[:n])
        each[at] = own - np.log(scores[:n] @ ones)
    return np.diff(np.r_[0.0, np.cumsum(each)][begins])


def vocabulary(docs: DataFrame, text: str) -> DataFrame:
    """(word, n): the hash of every word of all documents, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words, n = np.unique(part.hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word bigint, n bigint")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")


def _shares(words: DataFrame, frequent: list[int]) -> DataFrame:
    """(word, share): log of each word's part in the occurrences of its class, for words in shared classes."""
    others = words.where(~F.col("word").isin(frequent)).withColumn("class", F.pmod("word", F.lit(SHARED)))
    totals = {r["class"]: r["n"] for r in others.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    total = F.element_at(F.array(*(F.lit(totals.get(i, 1)) for i in range(SHARED))), F.col("class").cast("int") + 1)
    return others.select("word", F.ln(F.col("n") / total).alias("share"))


def fit(encoded: DataFrame) -> Network:
    """A network trained on every text of a one-column frame of codes, in ``ROUNDS`` rounds of averaging."""
    network = Network.fresh()
    for _ in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], before: Network = network) -> Iterator[pa.RecordBatch]:
            after, seen = train(before, (batch.column(0) for batch in batches))
            if seen:
                values = np.r_[after.flat().astype(np.float64) * seen, float(seen)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        copies = encoded.mapInArrow(learn, "place bigint, value double")
        # One row for each of the network's 10,000 numbers, however large the corpus is.
        sums = copies.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
        if not len(sums):
            break
        network = Network.of(sums[:-1] / sums[-1])
    return network


def score_documents(docs: DataFrame, *, text: str = "text", into: str = "lm", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``into``: words, log_likelihood (their sum) and mean.

    ``keep`` names the columns to return beside it, by default all. A null text and one
    without words have a sum of 0 and no mean. All rows stay; a column that is already named
    ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]
    words = vocabulary(docs, text)
    top = [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    frequent = np.sort(np.array(top, dtype=np.int64).view(np.uint64))
    coded, row, part = (free_name(docs, name) for name in ("coded", "row", "part"))

    @F.arrow_udf("struct<codes:binary,others:array<bigint>>")
    def classes(texts: pa.Array) -> pa.Array:
        return encode(texts, frequent)

    # Training and scoring read this and not the texts.
    encoded = docs.withColumn(coded, classes(F.col(text).cast("string"))).withColumn(row, F.monotonically_increasing_id())
    encoded = stored(encoded.select(*keep, row, coded), "word-classes")
    network = fit(encoded.select(f"{coded}.codes"))

    # The most frequent words are alone in their classes, so no word weighs heavily in this join.
    others = encoded.select(F.col(row).alias("row"), F.explode(f"{coded}.others").alias("word"))
    within = others.join(_shares(words, top), "word").groupBy(F.col("row").alias(row)).agg(F.sum("share").alias(part))
    kind = pa.struct([("words", pa.int64()), ("log_likelihood", pa.float64()), ("mean", pa.float64())])

    @F.arrow_udf("struct<words:bigint,log_likelihood:double,mean:double>")
    def score(codes: pa.Array, within: pa.Array) -> pa.Array:
        sums = (log_likelihood(network, codes) + within.to_numpy(zero_copy_only=False)).tolist()
        sizes = [len(x.as_py()) - 2 for x in codes]
        return pa.array([{"words": n, "log_likelihood": s, "mean": s / n if n else None} for n, s in zip(sizes, sums)], kind)

    scored = encoded.select(*keep, row, F.col(f"{coded}.codes").alias(coded)).join(within, row, "left")
    return scored.select(*keep, score(F.col(coded), F.coalesce(part, F.lit(0.0))).alias(into))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, keep=["doc_id"]).select("doc_id", "lm.*")
