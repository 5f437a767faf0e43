"""Corpora of token ids in compressed files with random access.

Documents are tokenized in id order and written in shards.  Each shard is
compressed with a grammar of its own (Re-Pair): frequent pairs of neighbouring
ids are replaced by new symbols, and pairs of those again, until no pair is
frequent.  A shard keeps its rules and how many ids each expands to, so that any
stretch of ids is decoded without expanding what stands before it.

A store is a Parquet table with one row per shard, which any Spark storage can
hold.  The documents are range-partitioned by id, with their content as second
key, so that many rows with one id spread over several tasks; a task holds one
shard at a time.  A shard knows how many ids precede it in its partition; one
number per partition completes the positions in the whole corpus.

Defined cases: a null text is an empty one, and has only the end id; a null id
comes first; documents of equal id are ordered by a hash of their text; an
empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.staging import offsets_by_part
from carepath.llm.tokens import encoder
from carepath.sources.sinks import write_table

SHARD_IDS = 1 << 19  # ids in a shard, unless one document has more
LEAST_PAIRS = 12     # a rule must save more than it costs
STEP_DOWN = 8        # each pass replaces pairs down to this fraction of the top count
SLOT_BITS = 18       # of the hashes by which pairs find their rules

SHARDS = ("part int, before long, n_ids long, doc_ids array<bigint>, sizes array<bigint>, "
          "first_rule long, rules binary, expands binary, symbols binary")


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """The distinct pairs, sorted, that occur about as often as the top one."""
    ordered, more = np.sort(pairs), LEAST_PAIRS - 1
    # A pair that stands again so many places on occurs often enough; such places are few.
    again = np.concatenate(([False], ordered[more:] == ordered[:-more], [False]))
    starts, ends = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2).T
    counts = ends - starts + more
    return ordered[starts[counts >= counts.max(initial=0) // STEP_DOWN]]


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A short hash of each pair."""
    kind, bits = pairs.dtype.type, 8 * pairs.itemsize
    return (pairs * kind(0x9E3779B97F4A7C15 >> 64 - bits) >> kind(bits - SLOT_BITS)).astype(np.intp)


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(first rule symbol, rules as pairs of symbols, compressed symbols)."""
    symbols = ids.astype(np.uint32)
    first = following = int(ids.max()) + 1 if len(ids) else 0
    rules = [np.empty((0, 2), np.uint32)]
    while len(symbols) > 1:
        # Short pairs are sorted in half the time.
        kind, bits = (np.uint32, 16) if following <= 1 << 16 else (np.uint64, 32)
        symbols, bits = symbols.astype(kind, copy=False), kind(bits)
        pairs = symbols[:-1] << bits | symbols[1:]
        frequent = _frequent_pairs(pairs)
        if not len(frequent):
            break
        left, right = frequent >> bits, frequent & ((kind(1) << bits) - kind(1))
        # A slot names one rule; pairs that share the slot of another search for theirs.
        slots, own_slots = _slots(pairs), _slots(frequent)
        taken, rule_of = np.zeros(1 << SLOT_BITS, bool), np.zeros(1 << SLOT_BITS, np.int64)
        taken[own_slots], rule_of[own_slots] = True, np.arange(len(frequent))
        at = np.flatnonzero(taken.take(slots, mode="wrap"))  # faster than with a check of bounds
        wanted, rule = pairs[at], rule_of[slots[at]]
        other = np.flatnonzero(frequent[rule] != wanted)
        rule[other] = np.minimum(np.searchsorted(frequent, wanted[other]), len(frequent) - 1)
        found = frequent[rule] == wanted
        at, rule = at[found], rule[found]
        # Of pairs that overlap in a row, every second is replaced.
        place = np.arange(len(at))
        begins = np.concatenate(([True], at[1:] - at[:-1] != 1))
        chosen = (place - np.maximum.accumulate(np.where(begins, place, 0))) & 1 == 0
        at, rule = at[chosen], rule[chosen]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols[at] = following + rule
        symbols = symbols[kept]
        rules.append(np.stack([left, right], 1).astype(np.uint32))
        following += len(frequent)
    return first, np.concatenate(rules), symbols.astype(np.uint32)


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for.  Rules refer only to earlier ones."""
    lengths = np.full(len(rules), 0, np.int64)
    while len(open_rules := np.flatnonzero(lengths == 0)):
        parts = rules[open_rules].astype(np.int64) - first
        of_part = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        lengths[open_rules] = np.where((of_part > 0).all(1), of_part.sum(1), 0)
    return lengths


def _expand_each(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    while (compound := symbols >= first).any():
        at = np.cumsum(compound) - compound + np.arange(len(symbols))
        out = np.empty(len(symbols) + compound.sum(), np.uint32)
        out[at] = symbols
        pair = rules[symbols[compound] - first]
        out[at[compound]], out[at[compound] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for.  Symbols that repeat are expanded once and copied."""
    used = np.zeros(first + len(rules), bool)
    used[symbols] = True
    different = np.flatnonzero(used)
    lengths = np.concatenate((np.ones(first, np.int64), expansion_lengths(first, rules)))
    starts = np.zeros(len(used), np.int64)
    starts[different] = np.cumsum(lengths[different]) - lengths[different]
    own = lengths[symbols]
    shift = starts[symbols] - np.cumsum(own) + own
    return _expand_each(first, rules, different.astype(np.uint32))[np.repeat(shift, own) + np.arange(own.sum())]


def _width(top: int) -> str:
    return "<u2" if top < 1 << 16 else "<u4"


def _shard(part: int, before: int, docs: list[tuple[int, bytes]]) -> dict:
    ids = np.frombuffer(b"".join(d[1] for d in docs), "<u4")
    first, rules, symbols = compress(ids)
    width = _width(first + len(rules))
    return {"part": part, "before": before, "n_ids": len(ids), "doc_ids": [d[0] for d in docs],
            "sizes": [len(d[1]) // 4 for d in docs], "first_rule": first, "rules": rules.astype(width).tobytes(),
            "expands": expansion_lengths(first, rules).astype("<u4").tobytes(),
            "symbols": symbols.astype(width).tobytes()}


class Shard:
    """Reads a row of a store."""

    def __init__(self, row: dict):
        self.first = row["first_rule"]
        width = _width(self.first + len(row["expands"]) // 4)
        self.rules = np.frombuffer(row["rules"], width).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], width)
        own = np.concatenate((np.ones(self.first, np.int64), np.frombuffer(row["expands"], "<u4")))
        self.ends = np.cumsum(own[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, decoding only the symbols that hold them."""
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        skipped = self.ends[a - 1] if a else 0
        return expand(self.first, self.rules, self.symbols[a:b])[start - skipped:stop - skipped]


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize ``text`` of all documents into a new store at ``path``, by ``doc_id``."""
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("first_rule", pa.int64()),
                        ("rules", pa.binary()), ("expands", pa.binary()), ("symbols", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        encode_all = encoder(tokenizer_file).encode_all
        before, held, docs = 0, 0, []
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(texts), strict=True):
                docs.append((doc_id, ids + end))
                held += len(docs[-1][1]) // 4
                if held >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([_shard(part, before, docs)], schema)
                    before, held, docs = before + held, 0, []
        if docs:
            yield pa.RecordBatch.from_pylist([_shard(part, before, docs)], schema)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .withColumn("__text_hash", F.xxhash64("text"))
               .repartitionByRange("doc_id", "__text_hash").sortWithinPartitions("doc_id", "__text_hash"))
    return write_table(ordered.select("doc_id", "text").mapInArrow(encode, SHARDS), path)


def read_documents(store: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the
    CRC-32 of the ids, from what a store holds."""
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    placed = store.join(offsets_by_part(parts, "part", "n_ids", "part_start"), "part")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, ends = Shard(row), np.cumsum(row["sizes"])
                ids = shard.ids(0, row["n_ids"]).astype("<u4")
                crcs = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, row["sizes"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - np.array(row["sizes"]) + row["before"] + row["part_start"], pa.int64()),
                     pa.array(row["sizes"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
