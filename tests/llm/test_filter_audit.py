import re
from itertools import permutations

from tidelake.llm.filter_audit import COUNTS, audit_filters, fault_counts

DOCS = "doc_id bigint, text string, lang string, source string"
LABELS = "doc_id bigint, quality int, toxic int"
VARIED = " ".join(f"word{i}" for i in range(120))


def failed(text, copy):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": copy,
    }


def plain(docs, labels):
    """Every order applied to every document, one filter after the other."""
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    fates = []
    for doc, text, lang, _ in docs:
        copy = any((t or "") == (text or "") and d < doc for d, t, *_ in docs)
        fates.append((doc, lang or "", failed(text or "", copy)))
    out = {}
    for part in {p for _, p, _ in fates}:
        mine = [(d, f) for d, p, f in fates if p == part]
        by_filter = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if f[name]]
                left = [(d, f) for d, f in left if not f[name]]
                by_filter[name] += len(gone)
                fail = [f for _, f in mine if f[name]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fail) - len(gone), sum(sum(f.values()) == 1 for f in fail),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone),
                ]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(by_filter[name])
    return out


def audited(spark, docs, labels):
    counts = fault_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = audit_filters(counts, "ABCDE").collect()
    out = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in rows}
    assert len(out) == len(rows)
    return out


def test_counts_equal_those_of_filters_applied_in_turn(spark):
    texts = [VARIED, VARIED, VARIED.upper(), "a b " * 60, "a b #", "", None, None, "\u00c9T\u00c9 " * 30, VARIED + " $", VARIED + "\x0b\x0cX", "same Same " * 50, "x" * 5000]
    docs = [(i, t, lang, "s") for i, (t, lang) in enumerate(zip(texts * 3, ["en", "de", None, "", "en", "en", "fr"] * 6))]
    labels = [(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 30)] + [(3, None, None), (900, 1, 1)]
    assert audited(spark, docs, labels) == plain(docs, labels)


def test_empty_tables_give_no_rows_and_repeated_rows_count_as_copies(spark):
    assert audited(spark, [], []) == {}
    twice = audited(spark, [(1, VARIED, "en", "s")] * 2, [])
    assert twice["en", "EABCD", 1][:2] == [1, 1]
