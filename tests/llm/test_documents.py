"""Operators on documents and urls, against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm import language, mixing, near_dedup, pii, toxicity, url_rules
from carepath.llm.sampling import sample_by_id, sample_texts

DOCS = "doc_id long, text string, source string, size string"


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "abc"[min(2, i % 5)], "extra") for i in range(600)]
    rows += [(None, None, None, "extra"), (7, "", None, "extra"), (8, "one two", None, "extra"), (8, "one two", None, "extra")]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(sizes, [5.0, 2.0, 1.0])
    taken, target, size = {}, {}, {}
    for r in mixing.take(sizes, plan).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + r["repeats"] * r["size"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
        assert r["repeats"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, words in taken.items():
        assert target[source] <= 2 * size[source] + 1e-6 and abs(words - target[source]) <= 2
    mixed = mixing.mix_documents(docs, [5.0, 2.0, 1.0])
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect() if r["text"]) == sum(taken.values())
    assert mixing.mix_documents(docs.limit(0), [1.0]).count() == 0


@pytest.mark.parametrize("same_text", [False, True])
def test_mix_meets_its_targets_with_many_rows_of_one_id(spark, same_text):
    # A third of the rows of either source have no id, and the same text or texts of their own.
    rows = [(None if i % 3 == 0 else i, "w " * 9 + ("x" if same_text and i % 3 == 0 else f"x{i}"), "ab"[i // 3 % 2], "extra")
            for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    for seed in range(2):
        sizes = mixing.document_sizes(docs, seed)
        taken = mixing.take(sizes, mixing.plan_mix(sizes, [5.0, 3.0], 1.3)).groupBy("source", "target").agg(
            F.sum(F.col("repeats") * F.col("size")).alias("words")).collect()
        assert len(taken) == 2 and all(abs(r["words"] - r["target"]) <= 10 for r in taken)
    mixed = mixing.mix_documents(docs, [5.0, 3.0], 1.3)
    assert abs(10 * mixed.count() - 1.3 * 60_000) <= 20


def test_personal_data_spans_and_masking(spark):
    # All addresses, numbers and passwords here are made up for the test.
    text = "ü a@b.example, 4111 1111 1111 1111 or 4111 1111 1111 1112; 10.0.0.255 10.0.0.256 +1 (212) 555-0100 "
    rows = [(1, text), (2, None), (3, ""), (4, "password=a1b2c3d4e5f60718 a1b2c3d4e5f60718"),
            (5, "GB82 WEST 1234 5698 7654 32"), (6, "GB83 WEST 1234 5698 7654 32"), (7, "a" * 100_000 + "@"), (8, "1 " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in pii.find_spans(docs).select("doc_id", pii.describe("spans").alias("s")).collect()}
    assert found[1] == "email:2:13,card:15:34,ip:59:69,phone:81:98"
    assert found[4] == "secret:9:25" and found[5].startswith("iban:0:27") and "iban" not in found[6]
    assert found[2] == found[3] == found[7] == found[8] == ""
    masked = {r["doc_id"]: r["text"] for r in pii.mask_spans(docs).collect()}
    assert masked[1] == "ü <EMAIL>, <CARD> or 4111 1111 1111 1112; <IP> 10.0.0.256 <PHONE> "
    assert masked[2] is None and masked[7] == "a" * 100_000 + "@"


def test_personal_data_next_to_other_words_and_numbers(spark):
    # Sample account numbers and made-up social security numbers.
    texts = ["ES9121000418450200051332 BIC", "AT61 1904 3002 3457 3201 EUR", "XY12 DE89 3704 0044 0532 0130 00 A",
             "SSN 123-45-6789, 987-65-4321", "SSN 123-45-6789, 987-65-4321, 987-65-4322 987-65-4323", "no 123-45-6789, 987-65-4321",
             "GB82 WEST 1234 5698 7654 32, NO9386011117947 KID 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in pii.find_spans(docs).select("doc_id", pii.describe("spans").alias("s")).collect()}
    assert found == {0: "iban:0:24", 1: "iban:0:24", 2: "iban:5:32", 3: "ssn:4:15,ssn:17:28",
                     4: "ssn:4:15,ssn:17:28,ssn:30:41", 5: "", 6: "iban:0:27,iban:29:44"}
    assert pii.mask_spans(docs).filter("doc_id = 3").first()["text"] == "SSN <SSN>, <SSN>"


def test_longest_url_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/de/", "block")]
    urls = ["http://EXAMPLE.org/es/1", "http://b.a.example.org/es/xy?q", "http://a.example.org/es/", "http://example.org", None, "no scheme",
            "https://org-x.com/de/#", "http://notexample.org/es/", "http://com/de/", "http://zzz.net/", "http://example.org/es/1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("a.example.org/es/x", "allow"), 2: ("example.org/es/", "block"),
                   3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: ("com/de/", "block"), 7: ("org/", "allow"),
                   8: ("com/de/", "block"), 9: (None, "allow"), 10: ("example.org/es/", "block")}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_signatures_estimate_weighted_jaccard():
    values = np.arange(1, 401, dtype=np.uint64) * np.uint64(7919)
    a, b = np.full(400, 3), np.r_[np.full(200, 3), np.full(200, 1)]
    agree = near_dedup.signature(values, a, 4000) == near_dedup.signature(values, b, 4000)
    assert abs(agree.mean() - (200 * 3 + 200) / 1200) < 0.04


def test_near_duplicates_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 8)  # groups of more documents are compared block by block
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [draw.choices(words, k=120) for _ in range(6)]
    texts = [None, "", " \n", "one", "one", "just four words here", "just four words here"]
    for i in range(60):
        text = list(base[i % 6])
        for _ in range(draw.choice([0, 1, 2, 6])):
            text[draw.randrange(len(text))] = draw.choice(words)
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    elements = [{(h, n) for h, c in zip(*near_dedup.shingles(t), strict=True) for n in range(c)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(elements):
            for j, b in enumerate(elements[:i]):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(root))
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_language_of_unseen_texts(spark):
    # Made-up words of two alphabets' worth of syllables.
    draw = random.Random(2)
    syllables = {"aa": ["ka", "ko", "ru", "mi"], "bb": ["sch", "ung", "eit", "ver"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20)), lang)
            for i in range(200) for lang in syllables]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs.filter("doc_id % 4 > 0 and doc_id < 900"))).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["lang_rejected"] for r in found if r["doc_id"] < 900)
    assert all((r["lang_pred"], r["lang_score"], r["lang_rejected"]) == ("und", 0.0, True) for r in found if r["doc_id"] >= 900)
    assert language.fit(docs.limit(0)).predict("kaka") == ("und", 0.0)


def test_toxic_words_are_found_anywhere():
    # Made-up words; "zugg" stands for an insult.
    draw = random.Random(3)
    words = ["".join(draw.choices(["la", "mo", "ti", "re"], k=3)) for _ in range(60)]
    texts, toxic = [], []
    for i in range(400):
        text = draw.choices(words, k=30)
        if i % 2:
            text[draw.randrange(30)] = "zugg" + "".join(draw.choices(["la", "mo", "ti", "re", "su", "ne"], k=2))
        texts.append([" ".join(text)])
        toxic.append(i % 2)
    model = toxicity.train(texts, np.array(toxic), epochs=12)
    clean = " ".join(draw.choices(words, k=3000))
    scores = model.scores([clean, clean + " zuggmosu, " + clean, None, ""])
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3] == 0
    assert toxicity.train(texts[:1], np.array([1])).scores(["zugg"]).tolist() == [0]


def test_training_sees_all_words_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, seed: dict(zip(toxic.tolist(), texts, strict=True)))
    texts = [" ".join(f"w{i}" for i in range(2000)), "a" * 70 + "b c"]
    seen = toxicity.fit(spark.createDataFrame(list(enumerate(texts)), "toxic int, text string"))
    assert all({w for window in seen[i] for w in window.split()} == set(text.split()) for i, text in enumerate(texts))


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, seed: (texts, toxic.tolist()))
    monkeypatch.setattr(language, "train", lambda averages, labels, seed: (averages.tolist(), labels))
    rows = [(i % 2, "ab"[i % 2], "copied" if i % 4 == 0 else f"text {i}") for i in range(800)]
    docs = spark.createDataFrame(rows, "toxic int, lang string, text string").coalesce(1)
    for seed in range(4):
        for texts, labels in (toxicity.fit(docs, 200, seed), language.fit(docs, 400, seed)):
            assert all(150 < labels.count(value) < 250 for value in set(labels)) and len(set(labels)) == 2


def test_texts_and_labels_of_two_tables_give_the_same_sample(spark):
    rows = [(i, f"text {i % 700}", i % 2) for i in range(1000)] + [(None, "lost", 1), (2000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample in (50, 10_000):
        one = sample_texts(docs.filter("doc_id is not null"), "toxic", sample, 3)
        other = sample_by_id(docs.drop("toxic"), docs.drop("text"), "toxic", sample, 3)
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
