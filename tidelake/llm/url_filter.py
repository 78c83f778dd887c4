"""Verdicts on web addresses: listed rules first, then a classifier over the words in host and path.

Names such as ``cheappills`` are cut into words by the most probable path through a unigram
model (Viterbi). Its word counts come from the pages' own text and from names that show their
words, such as ``cheap-pills``. A multinomial naive Bayes model then weighs the words. It
learns from the addresses themselves: those that hold a word of a short list of unwanted
subjects against all others, so it also finds addresses that avoid the listed words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import free_name, stored

# Subjects that make an address unwanted, as single words.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "pharma", "phishing",
    "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
# (host and path that an address must have, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
# A word is kept if it makes up one of so many occurrences. So no model has more than a few times as many words.
RAREST = 200_000
# Occurrences that the words' overall frequencies count for in each class.
SMOOTHING = 1000
LONGEST_WORD = 24
_PIECE = re.compile(r"[a-z]+|[0-9]+|[^\W\d_]+")


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path), both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null without one.

    A rule such as ``example.org/es/`` fits a host, its subdomains, and paths that begin as the
    rule's does. Rules become one expression, for lists of up to a few hundred.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def word_frequencies(pages: DataFrame, host: Column, path: Column, html: Column) -> dict[str, float]:
    """Share of each word, half by the pages' visible text and half by names with separated words.

    All pages count. Words rarer than one in ``RAREST`` are left out, which bounds the model.
    """
    visible = F.regexp_replace(F.lower(html), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    named = F.regexp_extract_all(F.lower(F.concat_ws("/", host, path)), F.lit(r"[a-z]+(?:-[a-z]+)+"), 0)
    words = lambda text: F.regexp_extract_all(text, F.lit(rf"\b[a-z]{{2,{LONGEST_WORD}}}\b"), 0)
    both = F.array(F.struct(F.lit(0).alias("kind"), words(visible).alias("words")), F.struct(F.lit(1).alias("kind"), words(F.array_join(named, " ")).alias("words")))
    found = pages.select(F.inline(both)).select("kind", F.explode("words").alias("word")).groupBy("kind", "word").count()
    return _shares(stored(found, "page-words"))


def _shares(counts: DataFrame) -> dict[str, float]:
    totals = dict(counts.groupBy("kind").agg(F.sum("count")).collect())
    shares: dict[str, float] = {}
    for kind, total in totals.items():
        for word, n in counts.where((F.col("kind") == kind) & (F.col("count") * RAREST >= total)).select("word", "count").collect():
            shares[word] = shares.get(word, 0.0) + n / total / len(totals)
    return shares


def split_name(name: str, costs: dict[str, float]) -> list[str]:
    """The most probable words of a name without separators.

    ``costs`` holds negative log probabilities. An unknown run of n letters costs as much as one
    of the rarest words, and 10 times less probable with each letter, so names of no known words stay whole.
    """
    unknown = math.log(RAREST)
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for at in range(max(0, end - LONGEST_WORD), end):
            known = costs.get(name[at:end])
            options.append((best[at] + (unknown + math.log(10) * (end - at) if known is None else known), at))
        cost, at = min(options)
        best.append(cost)
        start.append(at)
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def address_words(addresses: Iterable[str], costs: dict[str, float]) -> list[list[str]]:
    """Words of lower-cased addresses; every number is the word ``0``. Each name is cut once."""
    known: dict[str, list[str]] = {}
    out = []
    for address in addresses:
        words: list[str] = []
        for piece in _PIECE.findall(address):
            if piece not in known:
                known[piece] = ["0"] if piece[0].isdigit() else split_name(piece, costs)
            words += known[piece]
        out.append(words)
    return out


def fit_classes(addresses: DataFrame, words: str, unwanted: Column) -> tuple[float, dict[str, float]]:
    """(log odds of the class, log odds of each word) of the unwanted addresses against the others.

    All addresses count. Each class's frequencies are smoothed towards those of both together, so a
    rare word says little. A word rarer than one in ``RAREST`` in both classes says nothing.
    """
    n, bad = addresses.agg(F.count("*"), F.sum(unwanted.cast("bigint"))).first()
    kinds = addresses.select(unwanted.cast("int").alias("kind"), F.explode(words).alias("word")).groupBy("kind", "word").count()
    kinds = stored(kinds, "address-words")
    totals = {0: 0, 1: 0} | dict(kinds.groupBy("kind").agg(F.sum("count")).collect())
    each = kinds.groupBy("word").agg(*[F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])
    common = (F.col("n0") * RAREST >= totals[0]) & (F.col("n0") > 0) | (F.col("n1") * RAREST >= totals[1]) & (F.col("n1") > 0)
    odds = {}
    for word, good, ill in each.where(common).collect():
        prior = SMOOTHING * (good + ill) / sum(totals.values())
        odds[word] = math.log((ill + prior) / (totals[1] + SMOOTHING)) - math.log((good + prior) / (totals[0] + SMOOTHING))
    return math.log(((bad or 0) + 1) / (n - (bad or 0) + 1)), odds


def judge_addresses(
    pages: DataFrame, *, url: str = "url", html: str = "html", rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED
) -> DataFrame:
    """``pages`` without ``html``, with struct ``address``: host, path, rule, verdict, words, score.

    The verdict is that of the longest rule that fits. Without one it is ``block`` if the score,
    the log odds that an address is unwanted, is above 0, else ``allow``. Addresses that are null
    or lack ``://`` have an empty host and path and no words. An existing column ``address`` stays
    and the new one gets the first free name of ``address_``, ``address__`` and so on.
    """
    host, path = address_parts(F.col(url))
    frequencies = word_frequencies(pages, host, path, F.coalesce(html, F.lit("")))
    for word in unwanted:  # found within longer names even where the pages never write them apart
        frequencies[word] = max(frequencies.get(word, 0), 1 / RAREST)
    context = pages.sparkSession.sparkContext
    costs = context.broadcast({w: -math.log(p) for w, p in frequencies.items()})

    @F.arrow_udf("array<string>")
    def cut(addresses: pa.Array) -> pa.Array:
        return pa.array(address_words(addresses.to_pylist(), costs.value), pa.list_(pa.string()))

    kept = pages.drop(html)
    out, parts = free_name(kept, "address"), F.struct(host.alias("host"), path.alias("path"))
    table = kept.withColumn(out, parts)
    both = F.lower(F.concat(F.col(out)["host"], F.col(out)["path"]))
    table = stored(table.withColumn(out, F.col(out).withField("words", cut(both))), "addresses")
    words = F.col(out)["words"]
    start, odds = fit_classes(table.select(words.alias("words")), "words", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))))
    weights = context.broadcast(odds)

    @F.arrow_udf("double")
    def weigh(lists: pa.Array) -> pa.Array:
        return pa.array([start + math.fsum(weights.value.get(w, 0.0) for w in row) for row in lists.to_pylist()], pa.float64())

    table = table.withColumn(out, F.col(out).withField("score", weigh(words)))
    rule, says = matching_rule(F.col(out)["host"], F.col(out)["path"], rules)
    learned = F.when(F.col(out)["score"] > 0, "block").otherwise("allow")
    return table.withColumn(out, F.col(out).withField("rule", rule).withField("verdict", F.coalesce(says, learned)))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_addresses(pages).select("page_id", *[f"address.{c}" for c in ("host", "path", "rule", "verdict", "words", "score")])
