"""Operators for training corpora against brute-force versions, on small invented rows with odd ones among them."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidelake.llm import (
    decontamination, language_id, linking, lm_scoring, mixing, near_duplicates, personal_data, secret_scan,
    sharding, shingles, words,
)

WORDS = [f"w{i}" for i in range(60)]
NEAR = WORDS[:30] + ["other"] + WORDS[31:]


@pytest.fixture(scope="module")
def documents(spark):
    """Nulls, empty and long texts, repeated rows and an extra column whose name operators use themselves."""
    rows = [
        (1, " ".join(WORDS), "en", "a", 0), (2, " ".join(WORDS), "en", "a", 0), (3, " ".join(NEAR), "en", "b", 0),
        (4, None, None, None, 0), (5, "", "en", "b", 0), (6, "one two", "en", None, 0), (6, "one two", "en", None, 0),
        (7, "Ünïcode Straße " * 5000, "de", "c", None), (8, " ".join(f"x{i}" for i in range(60)), "en", "c", 1),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, _key int").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark, documents):
    return spark.createDataFrame([], documents.schema)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [1, 1_000_000])
def test_passages_match_a_search_of_every_window(spark, block_bytes):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice("Ab cd éf gh".split()) for _ in range(n))
    items = [(i, text(draw.choice([1, 4, 7, 10, 11, 14]))) for i in range(12)] + [(12, None), (13, "..."), (3, text(9))]
    docs = [(i, text(draw.randint(0, 400))) for i in range(30)] + [(30, None), (31, items[0][1])]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    rows = {r["doc_id"]: r for r in found.withColumn("n_hit", decontamination.hit_words(F.col("found.spans"))).collect()}
    for doc_id, body in docs:
        words, hit, names = plain_words(body), set(), set()
        for item, passage in items:
            passage = plain_words(passage)
            n = min(10, len(passage))
            windows = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(str(item))
        assert (rows[doc_id]["found"]["n_words"], rows[doc_id]["n_hit"], rows[doc_id]["found"]["items"]) == (len(words), len(hit), sorted(names))


def test_signatures_estimate_weighted_similarity_without_bias():
    left = [f"a{i}" for i in range(300)] + ["b"] * 40
    right = left[:250] + ["c"] * 30 + ["b"] * 40
    estimates = []
    for i in range(60):
        a, b = (" ".join(f"{w}{i}" for w in side) for side in (left, right))
        one, two = shingles.signatures(pa.array([a, b]), 90)
        estimates.append((one == two).mean())
    true = shingles.similarity(pa.array([" ".join(left)]), pa.array([" ".join(right)]))[0]
    grams = lambda side: Counter(tuple(side[i : i + 5]) for i in range(len(side) - 4))
    a, b = grams(left), grams(right)
    assert true == pytest.approx(sum((a & b).values()) / sum((a | b).values()))
    assert np.mean(estimates) == pytest.approx(true, abs=0.025)


def test_near_duplicates_share_a_class(documents, nothing):
    classes = {(r["doc_id"], r["class_id"]) for r in near_duplicates.duplicate_classes(documents).collect()}
    assert classes == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8)}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 6, 7, 8]
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_linking_loses_no_link_of_a_small_bucket(spark):
    draw = random.Random(4)
    buckets = [draw.sample(range(80), draw.randint(2, linking.LEADERS)) for _ in range(40)]
    links = {(a, b) for ids in buckets for a in ids for b in ids if a < b and draw.random() < 0.06}
    buckets.append(list(range(100, 160)))  # a large bucket of two classes, each alike throughout
    links |= {(a, b) for a in buckets[-1] for b in buckets[-1] if a < b and a % 2 == b % 2}
    label = {i: i for ids in buckets for i in ids}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    known = spark.createDataFrame([pair for a, b in links for pair in ((a, b), (b, a))], "a bigint, b bigint")
    keys = spark.createDataFrame([(n, i) for n, ids in enumerate(buckets) for i in ids], "bucket bigint, id bigint")
    found = linking.linked_classes(linking.shared_buckets(keys), lambda pairs: pairs.join(known, ["a", "b"], "left_semi"))
    assert {r["id"]: r["label"] for r in found.collect()} == label


def test_buckets_are_worked_out_once(spark):
    made = spark.sparkContext.accumulator(0)

    def spread(i):
        made.add(1)
        return [i // 2, -1 - i]

    ids = spark.range(40).select("id", F.explode(F.udf(spread, "array<bigint>")("id")).alias("bucket"))
    found = {(r["bucket"], r["id"], r["leader"]) for r in linking.shared_buckets(ids).select("bucket", "id", "leader").collect()}
    assert found == {(i // 2, i, i // 2 * 2) for i in range(40)}
    assert made.value == 40


def test_a_pair_beside_a_dominant_class_is_linked(spark):
    # Made-up texts on one template: 600 near copies, and two others that are alike.
    near = [" ".join(f"a{j}" if j != i % 90 else f"b{i}" for j in range(200)) for i in range(600)]
    other = [" ".join(f"c{j}" for j in range(200)) + end for end in (" x", " y")]
    texts = spark.createDataFrame(list(enumerate(near + other)), "id bigint, text string")
    cut = F.arrow_udf(shingles.elements, "array<bigint>")
    sets = texts.select("id", cut("text").alias("elements")).localCheckpoint()

    def similar(pairs):
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        shared = F.size(F.array_intersect("x", "y"))
        return both.where(shared / (F.size("x") + F.size("y") - shared) >= 0.8).select(*pairs.columns)

    keys = texts.select(F.lit(1).alias("bucket"), "id")
    found = linking.linked_classes(linking.shared_buckets(keys), similar, lambda ids: sets.join(ids, "id", "left_semi"), 0.8)
    assert {r["id"]: r["label"] for r in found.collect()} == {i: 0 if i < 600 else 600 for i in range(602)}


def test_unlike_members_of_a_bucket_take_few_comparisons(spark):
    sets = spark.range(400).select("id", F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.col("id") * 10 + i).alias("elements")).localCheckpoint()
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs.where("false")

    keys = sets.select(F.lit(1).alias("bucket"), "id")
    found = linking.linked_classes(linking.shared_buckets(keys), similar, lambda ids: sets.join(ids, "id", "left_semi"), 0.8)
    assert found.where("id = label").count() == 400
    assert sum(compared) < 6 * 400


def test_secrets_need_the_right_structure():
    # All values are made up for the test; the key is a nest of DER lengths around zeros.
    import base64

    inner = b"\x02\x01\x00" + b"\x02\x20" + bytes(32) + b"\x02\x03\x01\x00\x01"
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"none"}', b'{"a":"bcdefgh"}', b"signature"))
    text = f"é key {key} token {token} noise {'Q' * 60} Password = 'abcdef123456' AKIA{'B' * 16} {'0f' * 10}"
    spans = {kind: text[a:b] for kind, a, b in secret_scan.find_spans(text)}
    assert spans["key"].rstrip("=") == key.rstrip("=") and spans["token"] == token
    assert spans["assign"] == "Password = 'abcdef123456" and spans["access"] == "AKIA" + "B" * 16 and spans["hex"] == "0f" * 10
    assert secret_scan.find_spans(None) == [] and len(secret_scan.find_spans(text)) == 5


def test_keys_are_found_in_the_layouts_of_configuration_files():
    # Made-up keys: nests of DER lengths around a repeated pattern.
    import base64

    inner = b"\x02\x01\x00" + b"\x02\x78" + bytes(range(1, 121)) + b"\x02\x03\x01\x00\x01"
    key = b"\x30\x81" + bytes([len(inner)]) + inner
    code = base64.b64encode(key).decode()
    lines = [code[i : i + 64] for i in range(0, len(code), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    escaped, indented = "\\n".join(lines), "\n    ".join(lines)
    for text, found in (
        (f'{{"private_key": "{begin}\\n{escaped}\\n{end}\\n"}}', escaped),
        (f"tls:\n  key: |\n    {begin}\n    {indented}\n    {end}\n", indented),
        (f"seed {key.hex().upper()}\nbecause it is", key.hex().upper()),
        (f"{'Q' * 64}\n{code}\nand", code),
    ):
        assert [text[a:b] for kind, a, b in secret_scan.find_spans(text) if kind == "key"] == [found]


def test_personal_data_is_confirmed_by_checksums(spark):
    # Made-up data: test numbers that only satisfy the checksums.
    text = "é mail a.b@c.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.1 or 10.0.0.256, call +49 (30) 123456, bank GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 100_000), (4, "a" * 200_000)], "doc_id int, text string")
    rows = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[1]] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123456"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[2] == rows[3] == rows[4] == []


def test_mix_meets_targets(spark, documents, nothing):
    rows = [(i, "w " * (i % 50 + 1), "abcd"[min(i % 7, 3)]) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string")).toPandas()
    by = mixed.groupby("source").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (by["taken"] / by["target"] - 1).abs().max() < 0.01
    assert by["target"].sum() == pytest.approx(by["size"].sum()) and (mixed["taken"] <= 3 * mixed["size"]).all()
    odd = mixing.mix_sources(documents).toPandas()
    assert len(odd) == 9 and (odd["taken"] <= 3 * odd["size"]).all()
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_even_and_slots_gapless(spark, documents, nothing):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 20)) for i in range(6000)]
    placed = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id int, text string")).toPandas()
    assert sorted(placed["doc_id"]) == list(range(6000))
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = placed["text"].str.len().add(1).groupby(placed["shard"]).sum()
    assert len(sizes) == 8 and sizes.max() / sizes.mean() < 1.03
    assert sharding.shard_by_size(documents).count() == 9 and sharding.shard_by_size(nothing).count() == 0


def test_account_numbers_before_capitals_and_texts_with_many_numbers(spark):
    # Made-up data: account numbers that only satisfy the checksum.
    numbers = ["GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000"]
    text = " ".join(f"{n} BIC" for n in numbers) + " Please"
    many = " x ".join(f"10.0.0.{i % 300}" for i in range(30_000))
    docs = spark.createDataFrame([(1, text), (2, many), (3, "17 " * 15)], "doc_id int, text string")
    rows = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(docs).collect()}
    assert [text[s["start"] : s["end"]] for s in rows[1] if s["kind"] == "iban"] == numbers
    plain = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", many) if int(m[0].split(".")[-1]) <= 255]
    assert [(s["start"], s["end"]) for s in rows[2]] == plain and rows[3] == []


def test_tokens_whose_header_has_spaces():
    # A made-up token.
    import base64

    code = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")
    token = ".".join(map(code, (b'{ "alg": "none" }', b'{"a":"bcdefgh"}', b"signature")))
    for text in (token, ".".join([code(b'{\n"alg":"none"}'), *token.split(".")[1:]])):
        assert ("token", 0, len(text)) in secret_scan.find_spans(text)


def test_language_uses_all_evidence(spark):
    # Invented words of two made-up languages.
    draw = random.Random(1)
    say = lambda parts, n=40: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(n))
    left, right = ["ka", "to", "mi"], ["schl", "ung", "ei"]
    rows = [(i, say(left if i % 2 else right), "xx" if i % 2 else "yy", f"h{i % 4}", "org") for i in range(200)]
    rows += [(900, say(left), None, None, None), (901, say(right), "xx", "h0", "org"), (902, None, "xx", "h1", "org"), (903, "123 !!", None, None, None)]
    pages = spark.createDataFrame(rows, "id int, t string, d string, h string, s string")
    found = language_id.identify(pages, text=F.col("t"), declared=F.col("d"), host=F.col("h"), suffix=F.col("s"), tie="id")
    language = {r["id"]: r["language"] for r in found.collect()}
    assert all(language[i] == ("xx" if i % 2 else "yy") for i in range(200))
    assert (language[900], language[901], language[902], language[903]) == ("xx", "yy", None, None)


def test_language_model_prefers_text_like_its_corpus(spark, documents):
    # Made-up sentences with a fixed order of words; held-out ones are compared with their shuffled words.
    draw = random.Random(2)
    sentence = lambda: f"the {draw.choice('red blue green'.split())} {draw.choice('cat dog fox'.split())} sees a {draw.choice('big small'.split())} house"
    texts = [" ".join(sentence() for _ in range(20)) for _ in range(900)]
    held = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts[:100]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + held)], "doc_id int, text string")
    score = {r["doc_id"]: r["lm"] for r in lm_scoring.score_documents(docs).collect()}
    assert np.mean([score[i]["mean"] > score[900 + i]["mean"] for i in range(100)]) >= 0.9
    odd = {r["doc_id"]: r["lm"] for r in lm_scoring.score_documents(documents).collect()}
    assert odd[4]["words"] == 0 and odd[4]["mean"] is None and odd[7]["words"] == 10_000


def test_every_word_trains_the_language_model():
    codes = pa.array([b"\1\2\3\0\0", b"\4\0\0", b"\0\0", b"\5\6\0\0"], pa.binary())
    assert lm_scoring.train(lm_scoring.Network.fresh(), [codes, codes[1:2]])[1] == 7


def test_words_of_one_class_score_by_their_own_counts(spark):
    # Made-up words; the two compared ones share a class and have the same neighbours.
    shared = lambda word: int(next(words.slices(pa.array([word]))).hashes[0]) % 32
    seldom = next(w for w in (f"seldom{i}" for i in range(10_000)) if shared(w) == shared("often"))
    texts = [" ".join(f"filler{i}" for i in range(95))] * 30 + ["often"] * 20 + [seldom]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    score = {r["doc_id"]: r["lm"]["log_likelihood"] for r in lm_scoring.score_documents(docs).collect()}
    assert score[30] - score[50] == pytest.approx(np.log(20), abs=1e-3)


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("ka to mi re su no".split()) for _ in range(3)) for _ in range(n))


@pytest.mark.parametrize("declared", [True, False])
def test_pipeline_keeps_exactly_the_clean_documents(spark, tmp_path, declared):
    """Made-up prose; each extra column has a name that some stage might use itself."""
    extra = ["_id", "_total", "_begin", "language", "confidence", "target", "taken", "source_size", "size", "_text", "row", "text_id"]
    texts = [prose(i) for i in range(12)] + [prose(0), prose(1) + " kato", prose(50, 30) + " " + prose(99, 20), "1 2 3 !", "", None]
    rows = [(i, t, "xx" if declared else None, "a", len(t or ""), *[f"{c} {i}" for c in extra]) for i, t in enumerate(texts)]
    schema = "doc_id int, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in extra)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 20))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", *extra, "shard", "slot"]
    found = {tuple(r)[:-2] for r in out.collect()}
    assert {r[0] for r in found} == set(range(12)) and {r[:2] + r[3:] for r in found} == {r[:2] + r[3:] for r in rows[:12]}


def test_mixed_documents_repeat_as_their_share_says(spark, documents, nothing):
    # Made-up sources of very different sizes; the mix counts whole documents.
    rows = [(i, "w " * (i % 9), "abc"[i % 3] if i % 10 else None, i) for i in range(300)] + [(900, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, _copy int").where("source != 'b' or doc_id < 60 or source is null")
    want = {r["doc_id"]: int(r["taken"] / r["size"] + 0.5) for r in mixing.mix_sources(docs).where("size > 0").collect()}
    got = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert got == {i: n for i, n in want.items() if n}
    assert mixing.mixed_documents(nothing).count() == 0 and mixing.mixed_documents(documents).columns == documents.columns


def test_small_groups_of_equal_texts_stay_together_beside_a_common_one(spark):
    docs = spark.createDataFrame([(i, "common text" if i % 2 else f"text {i % 3000}") for i in range(12_000)], "doc_id int, text string")
    shards = sharding.shard_by_size(docs).where("text != 'common text'").groupBy("text").agg(F.count_distinct("shard").alias("n"))
    assert shards.where("n > 1").isEmpty()
