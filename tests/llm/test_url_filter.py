import math

from tidelake.llm.url_filter import judge_addresses, split_name

# Addresses made up for the test.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def judged(spark, urls, html="<p>news and garden notes</p>", **options):
    pages = spark.createDataFrame([(i, u, html, "mine") for i, u in enumerate(urls)], "page_id bigint, url string, html string, address string")
    rows = judge_addresses(pages, **options).orderBy("page_id").collect()
    assert [r["address"] for r in rows] == ["mine"] * len(urls)
    return [r["address_"] for r in rows]


def test_parts_and_longest_rule(spark):
    cases = [
        ("https://WWW.Example.ORG/es/7?x=1", "www.example.org", "/es/7", "example.org/es/", "block"),
        ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://badexample.org/es/7", "badexample.org", "/es/7", "org/", "allow"),
        ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        ("http://a.com/De/", "a.com", "/De/", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("http://a.org?b=/es/", "a.org", "", None, "allow"),
        ("x://y.com/fr/://z", "y.com", "/fr/://z", "com/fr/", "allow"),
        ("no address", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://\u00c4B.com/" + "long/" * 5000, "\u00c4b.com", "/" + "long/" * 5000, None, "allow"),
    ]
    found = judged(spark, [c[0] for c in cases], rules=RULES)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [c[1:] for c in cases]


def test_names_are_cut_like_by_trying_every_cut():
    costs = {w: -math.log(p) for w, p in {"cheap": 1e-3, "pills": 1e-3, "pill": 2e-3, "s": 1e-3, "he": 1e-2, "ap": 1e-4}.items()}

    def every(name):
        if not name:
            yield 0.0, []
        for to in range(1, len(name) + 1):
            cost = costs.get(name[:to], math.log(200_000) + to * math.log(10))
            for rest, words in every(name[to:]):
                yield cost + rest, [name[:to], *words]

    for name in ("cheappills", "pillscheap", "heap", "qqq", "pillsqq", "a"):
        cost = sum(costs.get(w, math.log(200_000) + len(w) * math.log(10)) for w in split_name(name, costs))
        assert math.isclose(cost, min(every(name))[0])
    assert split_name("cheappills", costs) == ["cheap", "pills"]
    assert split_name("qqqq", costs) == ["qqqq"]


def test_unseen_names_are_judged_by_their_words(spark):
    learned = [f"http://{a}-{b}.example.net/en/{i}" for i in range(40) for a, b in (("casino", "bonus"), ("free", "poker"), ("garden", "news"), ("city", "notes"), ("river", "walks"))]
    held_out = {"http://bonusfree.example.net/en/1": "block", "http://freebonus.example.com/x": "block", "http://gardenwalks.example.net/en/9": "allow", "http://citynews.example.com/en/3": "allow", "http://unknown.example.net/en/3": "allow"}
    found = judged(spark, learned + list(held_out), rules=())
    assert [r["verdict"] for r in found[len(learned):]] == list(held_out.values())
    assert found[len(learned)]["words"][:2] == ["bonus", "free"]


def test_no_pages(spark):
    assert judged(spark, []) == []
