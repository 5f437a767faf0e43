"""The corpus jobs on small tables, against plain versions.  All texts, addresses and numbers are made up for the test."""

import hashlib
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from carepath.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    syllables = {"aa": ["ka", "ko", "ru", "mi"], "bb": ["sch", "ung", "eit", "ver"]}
    parts = ["a.b@c.example ", "10.0.0.1 ", "10.0.0.300 ", "4111 1111 1111 1111 ", "4111 1111 1111 1112 ", "+1 (212) 555-0100 ", "+12 ", "x@y "]
    docs = []
    for i in range(300):
        lang = draw.choice(["aa", "bb"])
        words = ["".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randrange(20, 60))]
        words[5:5] = draw.choices(parts, k=i % 4)
        words[9:9] = ["zugg" + draw.choice(syllables[lang])] * (i % 3 == 0)
        docs.append((i, " ".join(words), lang, draw.choice(["x", "y", None])))
    docs += [(300, None, None, None), (301, "", "aa", "x"), (302, docs[0][1], "aa", "y"), (303, docs[1][1] + " " + docs[2][1] * 30, None, "x")]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int("zugg" in (docs[i][1] or ""))) for i in range(0, 303)], "doc_id long, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    return path, docs


def test_personal_data(spark, folder):
    path, docs = folder
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def holds(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    got = {r["doc_id"]: r for r in queries.personal_data(spark, path).collect()}
    assert len(got) == len(docs) and sum(r["n_email"] for r in got.values()) > 50
    for doc_id, text, *_ in docs:
        spans = sorted((m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "") if holds(kind, m.group()))
        row = got[doc_id]
        assert [row[f"n_{kind}"] for kind in patterns] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()


def test_languages_and_toxicity_of_texts_kept_apart(spark, folder):
    path, docs = folder
    for query, right in ((queries.document_languages, lambda r: r["lang_pred"] == docs[r["doc_id"]][2]),
                         (queries.document_toxicity, lambda r: r["predicted"] == int("zugg" in docs[r["doc_id"]][1]))):
        rows = query(spark, path).collect()
        assert len(rows) == len(docs) and all(0 <= r["score"] <= 1 for r in rows)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
        apart = [right(r) for r in rows if r["held_out"] and r["doc_id"] < 300]
        assert sum(apart) >= 0.9 * len(apart) > 30


def test_sizes_of_the_mix(spark, folder):
    path, docs = folder
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in docs}
    rows = queries.source_mix(spark, path).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == size and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("x", "y", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60 and own[0]["source_size"] == sum(r["size"] for r in own)


def test_store_and_sequences_hold_the_ids_of_all_texts(spark, folder, word_tokenizer, byte_tokenizer):
    path, docs = folder

    def crc(ids):
        return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))

    word, byte = Tokenizer.from_file(word_tokenizer), Tokenizer.from_file(byte_tokenizer)
    stored, start = {r["doc_id"]: tuple(r)[1:] for r in queries.compressed_token_store(spark, path).collect()}, 0
    pieces = queries.packed_documents(spark, path).collect()
    for doc_id, text, *_ in docs:
        ids = [*word.encode(text or "", add_special_tokens=False).ids, 2]
        assert stored[doc_id] == (start, len(ids), crc(ids))
        start += len(ids)
        ids = [*byte.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert sum(p["length"] for p in own) == len(ids) and (len(own) == 1 or len(ids) > 1024)
        assert all(p["ids_crc32"] == crc(ids[p["start"]:p["start"] + p["length"]]) for p in own)
