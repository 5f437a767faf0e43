"""Manifests, prefix trees and benchmark passages against plain versions, on rows made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carepath.llm import decontamination, manifest, prefix_tree


def sha(data):
    return hashlib.sha256(data.hex().encode()).digest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha(b"".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize(("sizes", "levels"), [((1,), 12), ((2, 1, 3), 12), ((300, 5, 17, 1, 256), 8), ((300, 5, 17, 1, 256), 3)])
def test_manifest_proves_genuine_rows_only(spark, sizes, levels):
    groups = [None, "", "é", "b", "a"][:len(sizes)]
    rows = [(i * 1000 + k, g, f"text {i} {k}", "extra") for i, (g, n) in enumerate(zip(groups, sizes, strict=True)) for k in range(n)]
    rows += [rows[0], (None, groups[0], None, "extra"), (None, groups[0], None, "extra")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, tree string")
    leaf = manifest.row_digest(F.col("id"), F.col("text"))
    copied = F.when(F.col("id") % 10 == 3, manifest.row_digest(F.col("id"), F.lit("altered"))).otherwise(leaf)
    built = manifest.build_manifest(docs.select(F.col("id").alias("row"), F.col("lang").alias("group"), F.col("id").alias("order"),
                                                leaf.alias("leaf"), copied.alias("claimed")), levels)
    found = manifest.check_rows(built).collect()

    def plain(row):
        values = [None if v is None else str(v) for v in (row[0], row[2])]
        return hashlib.sha256("".join("-" if v is None else f"{len(v)}:{v}" for v in values).encode()).digest()

    leaves = {g: [plain(r) for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0))] for g in groups}
    subroots = [root_of(leaves[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    assert sorted(bytes(r["leaf"]) for r in found) == sorted(d for own in leaves.values() for d in own)
    assert {bytes(r["subroot"]) for r in found} == set(subroots) and {bytes(r["root"]) for r in found} == {root_of(subroots)}
    assert all((r["folded"] == r["root"]) == (r["row"] is None or r["row"] % 10 != 3) for r in found)


def test_manifest_of_nothing(spark):
    rows = spark.createDataFrame([], "row long, group string, order long, leaf binary, claimed binary")
    assert manifest.check_rows(manifest.build_manifest(rows)).count() == 0


def test_prefix_tree_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK", 4)  # longer conversations are added up in parts
    draw = random.Random(5)
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["", "ä", "hello", "bye"])) for _ in range(draw.randrange(1, 12))] for c in range(60)}
    talks |= {c: talks[0] for c in range(60, 90)} | {90: [("user", "again")] * 40}
    rows = [(c, t, role or None, text or None, "extra") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "extra")], "conv_id long, turn long, role string, text string, at string")
    everyone = spark.createDataFrame([(c,) for c in [*talks, 91, None]], "conv_id long")
    tree, ends = prefix_tree.prefix_tree(prefix_tree.ordered_turns(turns), everyone)

    members = {}
    for c, own in (talks | {91: []}).items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    children = {key: sum(k[:-1] == key for k in members if k) for key in members}
    want = []
    for key, own in members.items():
        below = [k for k in members if k[:len(key)] == key]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        want.append((min(own), len(key), min(members[key[:-1]]) if key else -1, len(own), children[key], sum(not children[k] for k in below), saved))
    got = tree.collect()
    assert sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
                   r["n_leaves"], r["saved_bytes"]) for r in got) == sorted(want)
    assert min(r["first_step"] for r in got) == 0 and len({r["first_step"] for r in got}) == len(got)
    depth = {r["node"]: r["depth"] for r in got}
    assert {r["conv_id"]: depth[r["node"]] for r in ends.collect()} == {c: len(own) for c, own in talks.items()} | {91: 0}


def test_prefix_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    tree, ends = prefix_tree.prefix_tree(prefix_tree.ordered_turns(turns), turns)
    assert [(r["conv_id"], r["n_convs"], r["n_leaves"]) for r in tree.collect()] == [(None, 0, 1)] and ends.count() == 0


@pytest.mark.parametrize("together", [200_000, 5])  # in one pass or in several
def test_benchmark_passages(spark, monkeypatch, together):
    monkeypatch.setattr(decontamination, "TOGETHER", together)
    question = "What İs the größte number of words, that 1 question can have?"
    items = [(1, question), (2, "Short answer"), (3, None), (4, "!?"), (None, "nameless item"), (2, "short ANSWER"), (5, question + " Really?")]
    texts = [None, "", "nothing here", f"ÄÖ: {question.replace('What', 'WHAT').replace(' ', ' - ')} end", "short-answer; a nameless_item",
             "the größte number of words that 1 question can", "short " * 1000 + "answer", f"{question} {question}"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r["doc_id"]: r["found"] for r in decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [got[i]["items"] for i in range(8)] == [[], [], [], [1, 5], [2], [], [2], [1, 5]]
    assert [got[i]["n_hit"] for i in range(8)] == [0, 0, 0, 12, 4, 0, 2, 24]
    assert [got[i]["n_words"] for i in range(8)] == [len(re.findall(r"[^\W_]+", t or "")) for t in texts]
    passage, = got[3]["passages"]
    assert texts[3][passage["start"]:passage["end"]].startswith("WHAT - İs") and texts[3][:passage["end"]].endswith("have")
    assert decontamination.find_passages(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert decontamination.find_passages(docs, docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")).count() == 8
