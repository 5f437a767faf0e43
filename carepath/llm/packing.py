"""Packing documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are
then packed by best-two-fit: a sequence is filled greedily, each time with the
longest piece that fits; then its shortest piece is replaced by two unpacked
ones if these fill its place and the gap more tightly.

What a sequence looks like depends only on the lengths of its pieces, and there
are no more lengths than a sequence has places.  So the plan is made for whole
groups of equal sequences at once from the number of pieces of each length - a
table of bounded size, however large the corpus - and the pieces take their
places in it by their rank among those of equal length.  Ranks come from counts
per partition; no task sees more than its own pieces.

Defined cases: a null or empty text is a piece with only the end id; repeated
rows are packed as often as they occur; an empty table gives no pieces; other
columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.staging import staged
from carepath.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Tokenized documents in pieces of ``capacity`` ids, the first possibly shorter.

    ``place`` numbers the pieces of equal length within a partition.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        encode_all, seen = encoder(tokenizer_file).encode_all, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(texts), strict=True):
                ids += end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // capacity)):
                    stop = n - (-(-n // capacity) - piece - 1) * capacity
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if keep_ids else None,
                                 part, seen[stop - start]))
                    seen[stop - start] += 1
                    start = stop
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _longest(free: np.ndarray, room: int) -> int:
    fits = np.flatnonzero(free[:room + 1])
    return int(fits[-1]) if len(fits) else 0


def _tightest_two(free: np.ndarray, more_than: int, room: int) -> tuple[int, int] | None:
    """Two free lengths with the largest sum above ``more_than`` and within ``room``."""
    for total in range(room, more_than, -1):
        a = np.arange(1, total // 2 + 1)
        both = np.flatnonzero((free[a] > 0) & (free[total - a] > 0) & ((a * 2 != total) | (free[a] > 1)))
        if len(both):
            return total - int(a[both[-1]]), int(a[both[-1]])
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, given how many there are of each length.

    Each row is (length, first rank, first sequence, offset): from that rank on,
    pieces of that length go to successive sequences, at that offset.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    total, used, sequence, places = free.copy(), np.zeros(capacity + 1, np.int64), 0, []
    while free.any():
        own, room = [], capacity
        while room and (length := _longest(free, room)):
            own.append(length)
            free[length] -= 1
            room -= length
        if room and len(own) > 1 and (two := _tightest_two(free, own[-1], own[-1] + room)):
            free[own.pop()] += 1
            own += two
            free[two[0]] -= 1
            free[two[1]] -= 1
        lengths, times = np.unique(own, return_counts=True)
        repeats = 1 + int((free[lengths] // times).min())
        free[lengths] -= times * (repeats - 1)
        offset = 0
        for length in own:
            places.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    assert (used == total).all()
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; with its ``ids`` on request."""
    pieces = staged(cut_pieces(docs, tokenizer_file, end_id, capacity, keep_ids), "pack_pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "pack_counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)
    # Ranks of one length stay below 2**48, so length and rank make one sorted key.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            sequence = plan[at, 2] + rank - plan[at, 1]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(sequence), pa.array(plan[at, 3])],
                                             names=[*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(before, ["length", "part"]).select(*kept, (F.col("before") + F.col("place")).alias("rank"))
    schema = ", ".join(f"{n} {t}" for n, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(put, f"{schema}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids and the documents in it, from pieces with ids."""
    own = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(own.alias("own")).select(
        "sequence_id", F.aggregate("own", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.transform("own", lambda p: p.dropFields("ids")).alias("pieces")))
