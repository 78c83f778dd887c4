"""Personal data in text, with built-in SQL functions only.

Regular expressions propose spans, checksums confirm them (Luhn for payment cards, mod 97
for international bank account numbers), and words nearby raise or lower each span's score.

The patterns match the same spans as their plain forms quoted beside them. They are written
so that a match never backtracks over a long run of characters: texts of any length take
time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Length of international bank account numbers by country code, from their public registry.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27,
    "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def _account_number() -> str:
    """Each country's number has its own length, so words in capitals behind it stay out. Other codes may have any length."""
    by_length = {n: [c for c in ACCOUNT_LENGTHS if ACCOUNT_LENGTHS[c] == n] for n in sorted(set(ACCOUNT_LENGTHS.values()))}
    known = [rf"(?:{'|'.join(codes)})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}+(?![A-Za-z0-9])" for n, codes in by_length.items()]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(known)}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?+[A-Z0-9]){{11,30}}+(?![A-Za-z0-9]))"


# Kinds in the order in which their spans are listed.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 digits or more
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_number(),
}

# Score without context, and words that support or weaken a span when they stand near it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
SUPPORT = {
    "email": r"(?i)\b(e-?mail|contact|write|mailto)\b",
    "ip": r"(?i)\b(ip|address|host|server|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(iban|account|bank|transfer)\b",
}
WEAKEN = r"(?i)\b(version|release|example|sample|isbn|order)\b"
NEARBY = 40  # characters of context on either side, up to the next match of the same kind
# Matches located in one go; those of a text with more are located run by run, since arrays are copied as they grow.
RUN = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder by 97 of an account number: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        digit = F.ascii(c) - 48
        return F.when(digit < 10, (rest * 10 + digit) % 97).otherwise((rest * 100 + digit - 7) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return _mod97(value) == 1 if kind == "iban" else F.lit(True)


def _located(hits: Column, gaps: Column) -> Column:
    """Start, value and context of each match, from the matches and the text between them."""
    before = lambda gap: F.substring(gap, F.greatest(F.length(gap) - NEARBY, F.lit(0)) + 1, F.lit(NEARBY))

    def paired(every: Column) -> Column:
        first = F.zip_with(every, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), before(gap).alias("before"), hit.alias("hit")))
        return F.zip_with(first, F.slice(every, F.lit(2), F.size(every)), lambda pair, after: F.struct(
            pair["gap"].alias("gap"), pair["hit"].alias("hit"), F.concat_ws(" ", pair["before"], F.substring(after, 1, NEARBY)).alias("around")))

    pairs = F.transform(F.array(gaps), paired)[0]
    found = "array<struct<start:int,value:string,around:string>>"
    state = lambda at, spans, kind: F.struct(at.alias("at"), spans.alias("found")).cast(f"struct<at:int,found:{kind}>")

    def step(done: Column, pair: Column) -> Column:
        at = done["at"] + pair["gap"]
        return F.when(pair["hit"].isNull(), done).otherwise(
            state(at + F.length(pair["hit"]), F.array_append(done["found"], F.struct(at.alias("start"), pair["hit"].alias("value"), pair["around"].alias("around"))), found))

    def following(done: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), s["value"].alias("value"), s["around"].alias("around")))
        return state(done["at"] + run["at"], F.array_append(done["found"], moved), f"array<{found}>")

    def in_runs(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(every), F.lit(RUN))
        return F.transform(starts, lambda i: F.aggregate(F.slice(every, i, F.lit(RUN)), state(F.lit(0), F.array(), found), step))

    runs = F.transform(F.array(pairs), in_runs)[0]  # the matches are bound to a name, or each run would search anew
    return F.flatten(F.aggregate(runs, state(F.lit(0), F.array(), f"array<{found}>"), following, lambda done: done["found"]))


def _scored(kind: str, around: Column) -> Column:
    score = SCORES[kind] + F.when(around.rlike(SUPPORT[kind]), 0.1).otherwise(0.0) - F.when(around.rlike(WEAKEN), 0.3).otherwise(0.0)
    return F.round(score, 2)


def _spans(kind: str, text: Column) -> Column:
    pattern = PATTERNS[kind]
    located = _located(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))
    spans = F.transform(F.filter(located, lambda s: _confirmed(kind, s["value"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"),
        s["value"].alias("value"), _scored(kind, s["around"]).alias("score"),
    ))
    # Most texts hold no match; a search that stops at the first one spares them the rest.
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def find_personal_data(docs: DataFrame, *, text: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with an array column ``into``: kind, start, end, value and score of every span.

    Positions are code points, end exclusive. Spans are listed by kind as in ``PATTERNS``,
    then by start; those of one kind never overlap. A null text has none. All rows and
    columns stay; a column that is already named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn(into, F.concat(*(_spans(kind, whole) for kind in PATTERNS)))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: a count for each plain kind, and all spans with scores."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("personal", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("personal")).alias("spans"),
        F.transform("personal", lambda s: s["score"]).alias("scores"),
    )
