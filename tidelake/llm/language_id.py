"""Language of a text from four kinds of evidence, fused by Bayes' rule.

* The text: likelihood of its letter trigrams in each language.
* The language that the markup declares, which is right most of the time.
* The address suffix (the last part of the host name).
* The host: how often each language occurs on it, smoothed towards its suffix and from there
  towards all texts, with counts from one grouped aggregation over the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import free_name, small_batches, stored

# Labelled texts that the trigram model is fitted on, for each language (about).
TEXTS_PER_LANGUAGE = 1000
# A text counts as so many trigrams at most: neighbouring trigrams aren't independent.
EVIDENCE = 60
# How often a declared language is right.
TRUST = 0.9
# Pages whose weight the more general level has in a host's or suffix's prior.
PRIOR_PAGES = 5
_TABLE = 1 << 15
_SLICE_BYTES = 500_000

_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams with at least two letters, and how many each text has before and after."""
    x = _LETTER[data].astype(np.uint32)
    # Accented letters have the same first byte often; mixing keeps all three bytes' bits.
    grams = ((x[:-2] * 0x9E3779B1) ^ (x[1:-1] * 0x85EBCA6B) ^ (x[2:] * 0xC2B2AE35)) >> np.uint32(17)
    gap = x == 32
    kept = ~(gap[:-2] & gap[1:-1] | gap[1:-1] & gap[2:] | gap[:-2] & gap[2:])
    for edge in offsets[1:-1]:  # none may reach from one text into the next
        kept[max(0, edge - 2) : edge] = False
    return grams[kept], np.r_[0, np.cumsum(kept)][np.clip(offsets, 0, len(kept))]


def _text_slices(texts: pa.Array):
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        part = data[offsets[at] : offsets[to]]
        yield _trigrams(part, offsets[at : to + 1] - offsets[at]) if len(part) > 2 else (np.zeros(0, np.uint32), np.zeros(to - at + 1, np.int64))
        at = to


def fit_trigrams(texts: pa.Array, languages: list[str], known: list[str]) -> np.ndarray:
    """Log-likelihood of each hashed trigram in each of the ``known`` languages."""
    counts = np.full((len(known), _TABLE), 0.05)
    for i, language in enumerate(known):
        mine = texts.filter(pa.array([x == language for x in languages]))
        for grams, _ in _text_slices(mine):
            counts[i] += np.bincount(grams, minlength=_TABLE)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(texts: pa.Array, model: np.ndarray) -> list[list[float] | None]:
    """Mean log-likelihood of each text's trigrams by language, and their number; null without letters."""
    rows = []
    for grams, first in _text_slices(texts):
        sums = np.stack([np.diff(np.r_[0.0, np.cumsum(row[grams], dtype=np.float64)][first]) for row in model], axis=1)
        for total, n in zip(sums, np.diff(first)):
            rows.append([*(total / n).tolist(), float(n)] if n else None)
    return rows


def _priors(decided: DataFrame, known: list[str]) -> DataFrame:
    """Counts of text decisions by host and suffix: one row for each pair, one column a language."""
    counts = [F.count(F.when(F.col("_best") == i, 1)).alias(f"_n{i}") for i in range(len(known))]
    return decided.where("_best is not null").groupBy("_host", "_suffix").agg(*counts)


def identify(docs: DataFrame, *, text: Column, declared: Column, host: Column, suffix: Column, tie: str) -> DataFrame:
    """``docs`` with ``language`` and ``confidence`` (0 to 1).

    The language is one of those declared in the table. It is null, and the text counts as
    rejected, if the text is null or has no two letters in a row, or if chance explains its
    letters better than any language does. Missing declarations, hosts and suffixes count as no evidence.
    The trigram model is fitted on about ``TEXTS_PER_LANGUAGE`` declared texts of each
    language, chosen by a hash of ``tie``; host priors count all rows. All rows and columns
    stay, but columns already named ``language`` or ``confidence`` are replaced.
    """
    with small_batches(docs.sparkSession):  # texts are read to the end in here
        return _identify(docs.drop("language", "confidence"), text, declared, host, suffix, tie)


def _identify(docs: DataFrame, text: Column, declared: Column, host: Column, suffix: Column, tie: str) -> DataFrame:
    names = [free_name(docs, n) for n in ("_text", "_declared", "_host", "_suffix", "_means", "_best")]
    if names != ["_text", "_declared", "_host", "_suffix", "_means", "_best"]:
        raise ValueError("columns that start with _text, _declared, _host, _suffix, _means or _best would be lost")
    marked = docs.withColumns({"_text": text.cast("string"), "_declared": F.lower(declared), "_host": F.lower(host), "_suffix": F.lower(suffix)})

    sizes = dict(marked.where("_declared is not null").groupBy("_declared").count().collect())
    known = sorted(sizes)
    if not known:
        return docs.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    share = F.create_map(*(F.lit(x) for k in known for x in (k, min(1.0, TEXTS_PER_LANGUAGE / sizes[k]))))[F.col("_declared")]
    chosen = F.xxhash64(tie, F.lit("fit")) / F.lit(2.0**64) + 0.5 < share
    sample = marked.where(chosen).select("_text", "_declared").toArrow()
    model = fit_trigrams(sample["_text"].combine_chunks(), sample["_declared"].to_pylist(), known)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 128 KB a language

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(text_evidence(texts, shared.value), pa.list_(pa.float64()))

    means = marked.withColumn("_means", evidence("_text")).drop("_text")
    n = len(known)
    scores = F.slice("_means", 1, n)
    chance = -float(np.log(_TABLE))
    means = means.withColumn("_best", F.when(F.array_max(scores) > chance, F.array_position(scores, F.array_max(scores)).cast("int") - 1))
    means = stored(means, "text-evidence")

    total = _priors(means, known)
    hosts = stored(total, "host-languages")
    suffixes = hosts.groupBy("_suffix").agg(*(F.sum(f"_n{i}").alias(f"_s{i}") for i in range(n)))
    overall = hosts.agg(*(F.sum(f"_n{i}") for i in range(n))).first()
    everywhere = [((x or 0) + 1) / (sum(y or 0 for y in overall) + n) for x in overall]
    suffix_rows = suffixes.withColumnRenamed("_suffix", "_suffix2")
    priors = hosts.join(suffix_rows, F.col("_suffix").eqNullSafe(F.col("_suffix2")), "left")

    def smoothed(counts: list[Column], general: list[Column]) -> list[Column]:
        return [(c + PRIOR_PAGES * g) / (sum(counts[1:], counts[0]) + PRIOR_PAGES) for c, g in zip(counts, general)]

    level = smoothed([F.when(F.col("_suffix").isNull(), 0).otherwise(F.col(f"_s{i}")) for i in range(n)], [F.lit(x) for x in everywhere])
    level = smoothed([F.when(F.col("_host").isNull(), 0).otherwise(F.col(f"_n{i}")) for i in range(n)], level)
    priors = stored(priors.select(F.col("_host").alias("_h"), F.col("_suffix").alias("_x"), F.array(*level).alias("_prior")), "host-priors")

    joined = means.join(priors, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_suffix").eqNullSafe(F.col("_x")), "left")
    weight = F.least(F.element_at("_means", n + 1), F.lit(float(EVIDENCE)))

    def posterior(i: int) -> Column:
        other = (1 - TRUST) / max(1, n - 1)
        said = F.when(F.col("_declared").isNull(), 0.0).when(F.col("_declared") == known[i], float(np.log(TRUST))).otherwise(float(np.log(max(other, 1e-9))))
        return F.element_at("_means", i + 1) * weight + said + F.log(F.element_at("_prior", i + 1))

    fused = joined.withColumn("_means", F.when(F.col("_best").isNotNull(), F.array(*(posterior(i) for i in range(n)))))
    top = F.array_max("_means")
    names_ = F.array(*map(F.lit, known))
    spread = F.aggregate(F.transform("_means", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    return fused.select(
        *docs.columns,
        F.when(F.col("_best").isNotNull(), F.element_at(names_, F.array_position("_means", top).cast("int"))).alias("language"),
        F.when(F.col("_best").isNotNull(), 1 / spread).alias("confidence"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, with ``lang`` filled in where it was missing.

    The declared language is the column ``lang``; the source stands for the host. Where no
    document declares one, there is nothing to tell languages by, and all that have letters stay.
    """
    if docs.where(F.col("lang").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    packed = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column's name is in the way
    none, row = F.lit(None).cast("string"), F.col("row")
    found = identify(packed, text=row["text"], declared=row["lang"], host=row["source"], suffix=none, tie="row.doc_id")
    found = found.where(F.col("language").isNotNull())
    return found.select(*(F.coalesce(row["lang"], "language").alias("lang") if c == "lang" else row[c].alias(c) for c in docs.columns))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address suffix and host."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    text = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1>|<[^>]*+>|&[a-z#0-9]++;", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*?\blang=[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit(""))
    narrow = pages.select("page_id", text.alias("body"), declared.alias("declared"), host.alias("host"))
    suffix = F.nullif(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit(""))
    found = identify(narrow, text=F.col("body"), declared=F.col("declared"), host=F.col("host"), suffix=suffix, tie="page_id")
    return found.select("page_id", "host", "declared", "language", "confidence")
