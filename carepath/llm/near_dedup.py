"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its runs of five words.  BagMinHash draws its
signature: every shingle has, for each range of its count (0-1, 1-2, 2-4, 4-8,
...), a Poisson process of points that all documents share; each point falls on
one register and one height within the range, and counts for documents whose
count reaches above it.  A register keeps its earliest point.  Two signatures
agree in a register with the probability of the weighted Jaccard similarity, and
points later than the latest register can't matter, so long documents cost about
one draw per shingle.

Registers are put together in bands.  Documents that share a band with others
hang together in candidate groups; their whole multisets are then compared,
group by group, and those with a similarity of at least ``threshold`` are linked.
A group too large for one task is cut into blocks, and every pair of blocks is
compared in a task of its own, so that no link between candidates is lost and no
pairs are listed.  Equal multisets are compared once, for all their copies.

Two documents of similarity 0.8 share none of the 32 bands in fewer than one of
10,000 cases; more similar ones still more rarely.

Defined cases: a text of fewer than five words is one shingle; a text without
words, or null, is in no group; of repeated rows one is kept; an empty table
gives no rows; other columns are not read.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.staging import staged
from carepath.operators.graph import connected_components

WORDS = 5
BANDS, BAND_REGISTERS = 32, 6
BLOCK_DOCS = 256             # documents compared with as many others in one task
BLOCK_SHINGLES = 400_000
COLUMNS = 8192               # shingles multiplied at a time
SIGNED_TOGETHER = 1000       # documents whose signatures a worker holds at a time
TIME_UNIT = float(1 << 32)   # times are whole numbers, so that sums are the same in any order

SIGNED = "node long, doc_id long, same binary, size long, bands array<long>, elements binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words of a whole text, and their counts."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    value = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        value = _mix(value + codes[i:i + n] + np.uint64(0x9E3779B97F4A7C15))
    return np.unique(value, return_counts=True)


def signature(hashes: np.ndarray, counts: np.ndarray, registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """The earliest point in each register, for a multiset with at least one element."""
    seeds, low, width, weight = [], [], [], []
    start, size = 0, 1
    while (reached := counts > start).any():
        seeds.append(_mix(hashes[reached] + np.uint64(start)))
        low.append(np.full(reached.sum(), start))
        width.append(np.full(reached.sum(), size))
        weight.append(counts[reached])
        start, size = start + size, max(1, start + size)
    seeds, low, width, weight = map(np.concatenate, (seeds, low, width, weight))
    earliest = np.full(registers, np.iinfo(np.int64).max)
    time, drawn = np.zeros(len(seeds), np.int64), 0
    while len(seeds):
        more = max(1, 2 * registers // len(seeds))
        point = _mix(seeds[:, None] + np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        pause = -np.log((point >> np.uint64(11)).astype(float) / 2 ** 53 + 2 ** -54) / width[:, None]
        times = time[:, None] + np.cumsum((pause * TIME_UNIT).astype(np.int64) + 1, 1)
        place = _mix(point)
        height = low[:, None] + ((place >> np.uint64(32)) % width[:, None].astype(np.uint64)).astype(np.int64)
        there = height < weight[:, None]
        np.minimum.at(earliest, ((place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)[there], times[there])
        going, drawn = times[:, -1] < earliest.max(), drawn + more
        seeds, low, width, weight, time = (a[going] for a in (seeds, low, width, weight, times[:, -1]))
    return earliest


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (part[i:i + SIGNED_TOGETHER] for part in batches for i in range(0, len(part), SIGNED_TOGETHER)):
        rows = []
        for node, doc_id, text in zip(batch["node"], batch["doc_id"], batch["text"], strict=True):
            hashes, counts = shingles(text)
            if not len(hashes):
                rows.append((node, doc_id, None, 0, None, None))
                continue
            bands = signature(hashes, counts).astype(np.uint64).reshape(BANDS, BAND_REGISTERS)
            key = np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_REGISTERS):
                key = _mix(key + bands[:, i])
            # The n-th occurrence of a shingle is an element of its own: the multiset as a set.
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = np.sort(_mix(np.repeat(hashes, counts) + nth.astype(np.uint64)).astype(np.uint32)).tobytes()
            same = hashlib.blake2b(hashes.tobytes() + counts.tobytes(), digest_size=16).digest()
            rows.append((node, doc_id, same, int(counts.sum()), key.astype(np.int64), elements))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SIGNED.split(", ")]).astype({"doc_id": "Int64"})


def linked_roots(elements: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each of a few multisets the first that it hangs together with by links."""
    n, sizes = len(elements), np.array([len(e) for e in elements])
    owner = np.repeat(np.arange(n), sizes)
    _, column, often = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often[column] > 1)
    owner, column = owner[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column, common = owner[order], column[order], np.zeros((n, n))
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((n, min(COLUMNS, column[-1] + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root, n).min(1)
        if (lower == root).all():
            return root
        root = lower


def _candidate_groups(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per distinct multiset, its candidate group where it has one)."""
    distinct = staged(signed.filter("same is not null").groupBy("same").agg(
        F.min_by(F.struct("node", "size", "bands"), "node").alias("first")).select("same", "first.*"), "dedup_distinct")
    members = distinct.select("node", F.explode("bands").alias("band"))
    firsts = members.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A document that shares bands with several others ties these together as well;
    # all hang on the first of them, so that edges grow with documents, not with bands.
    heads = F.array_sort(F.collect_set("head"))
    tied = members.join(firsts, "band").groupBy("node").agg(heads.alias("heads"))
    edges = staged(tied.select(F.explode(F.array_union("heads", F.array("node"))).alias("a"),
                               F.get("heads", F.lit(0)).alias("b")).filter("a <> b").distinct(), "dedup_candidates")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return distinct, connected_components(nodes, edges).withColumnRenamed("component", "candidates")


def _compared(signed: DataFrame, distinct: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``node`` and the ``root`` it is linked with, for every pair of blocks it is compared in."""
    sizes = groups.join(distinct.select("node", "size"), "node")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    cut = groups.join(sizes.groupBy("candidates").agg(blocks.cast("int").alias("blocks")), "candidates")
    cut = cut.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = cut.select("node", "candidates", "blocks", "own",
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("node", "blocks", F.struct("candidates", F.least("own", "other").alias("i"),
                                                    F.greatest("own", "other").alias("j")).alias("unit"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["unit"], batch["node"], batch["elements"], batch["blocks"],
                                                        strict=True))
        found = []
        for _, unit in itertools.groupby(rows, lambda row: row[0]):
            _, nodes, elements, blocks = zip(*unit, strict=True)
            root = linked_roots([np.frombuffer(e, np.uint32) for e in elements], threshold)
            found += [(nodes[i], nodes[r], blocks[i] > 1) for i, r in enumerate(root) if i != r]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["node", "root", "partly"])
                found = []
        yield pd.DataFrame(found, columns=["node", "root", "partly"]).astype(
            {"node": "int64", "root": "int64", "partly": "bool"})

    unit = F.concat_ws("-", "unit.candidates", "unit.i", "unit.j")
    return (dealt.withColumn("unit", unit).join(signed.select("node", "elements"), "node")
            .repartition("unit").sortWithinPartitions("unit", "node")
            .select("unit", "node", "elements", "blocks").mapInPandas(compare, "node long, root long, partly boolean"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``row``, ``doc_id``, ``class_id`` and ``kept`` for every document.

    ``docs`` has ``doc_id`` and ``text``, and ``row``, a unique number, where the
    caller needs to find its rows again.  ``class_id`` is the smallest ``doc_id`` of all documents that hang together by links, and that
    document is the one kept.
    """
    row = F.col("row") if "row" in docs.columns else F.monotonically_increasing_id()
    signed = staged(docs.select(row.cast("long").alias("node"), F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInPandas(_sign, SIGNED), "dedup_signed")
    distinct, groups = _candidate_groups(signed)
    links = staged(_compared(signed, distinct, groups, threshold), "dedup_links")
    # Groups compared in one task are settled there; those cut into blocks are put together here.
    partly = links.filter("partly").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct()
    joined = connected_components(partly.select(F.explode(F.array("a", "b")).alias("id")).distinct(), partly)
    classes = (links.filter("not partly").select("node", "root")
               .unionByName(joined.select("node", F.col("component").alias("root"))))
    classes = distinct.select("same", "node").join(classes, "node", "left").select(
        "same", F.coalesce("root", "node").alias("class"))
    placed = staged(signed.select("node", "doc_id", "same").join(classes, "same", "left").select(
        "node", "doc_id", F.coalesce("class", "node").alias("class")), "dedup_classes")
    first = placed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")).alias("first"))
    return placed.join(first, "class").select(
        F.col("node").alias("row"), "doc_id", F.col("first.doc_id").alias("class_id"),
        (F.col("node") == F.col("first.node")).alias("kept"))
