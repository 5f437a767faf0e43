"""Passages of a benchmark in documents.

Questions and answers are cut into windows of ten words, which are put into one
Aho-Corasick automaton.  It reads each document once, word by word, and reports
every window that ends there.  Words are compared without case and punctuation:
letters a to z, digits and all characters beyond ASCII belong to words, the rest
parts them.  That is done on the text's bytes, one for one, so places in the
cleaned text are places in the original.

Every task builds the automaton from a broadcast list of windows.  If there are
more than ``TOGETHER``, the documents are read in several passes, each with its
own share of the windows, and what these find is put together.

Defined cases: a null text has no words; an item of fewer than ten words is one
window, one without words none; an item without an id marks words, but isn't
listed; items with one id are one; texts are searched whole.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from carepath.llm.staging import staged

WORDS = 10
TOGETHER = 200_000  # windows in an automaton, about 2 million states of 40 bytes

_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PASSAGE = pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")])
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("passages", pa.list_(PASSAGE))])


def cleaned(text: str | None) -> bytes:
    """The UTF-8 bytes of a text in lower case, with a space for every byte that is in no word."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED)


def windows(text: str | None) -> list[bytes]:
    """The runs of ten words of an item, each joined by spaces; a shorter item is one run."""
    words = cleaned(text).split()
    return [b" ".join(words[i:i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))] if words else []


class Scanner:
    """Finds windows in texts.  The automaton's symbols are words, by number; all unknown ones are 0."""

    def __init__(self, listed: Iterable[tuple[int | None, bytes]]):
        import ahocorasick
        items, self._numbers = defaultdict(set), {}
        for item, window in listed:
            items[window].add(item)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, own in items.items():
            words = window.split()
            key = tuple(self._numbers.setdefault(w, len(self._numbers) + 1) for w in words)
            self._automaton.add_word(key, (len(words), own - {None}))
        self._automaton.make_automaton()

    def scan(self, text: str | None, before: dict | None = None) -> dict:
        """What the text has of the listed windows, together with what another scanner found ``before``."""
        words, last = cleaned(text).split(), None
        runs = [(p["word"], p["word"] + p["words"]) for p in before["passages"]] if before else []
        items = set(before["items"]) if before else set()
        numbers = tuple(map(self._numbers.get, words, itertools.repeat(0)))
        for end, (length, own) in self._automaton.iter(numbers) if any(numbers) else ():
            runs.append((end + 1 - length, end + 1))
            if own is not last:
                items |= own
                last = own
        runs = joined(runs)
        return {"n_words": len(words), "n_hit": sum(b - a for a, b in runs), "items": sorted(items), "passages": placed(text, runs)}


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words (first, end) in order, those that touch or overlap as one."""
    out = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def placed(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words with their places in the original text, in characters."""
    if not runs:
        return []
    bounds = np.array([word.span() for word in re.finditer(rb"[^ ]+", cleaned(text))])
    # Every character has one byte that isn't 10xxxxxx, its first.
    firsts = (np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80
    characters = np.concatenate(([0], np.cumsum(firsts))).tolist()
    return [{"word": a, "words": b - a, "start": characters[bounds[a][0]], "end": characters[bounds[b - 1][1]]} for a, b in runs]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``found`` to every document: ``n_words``; ``n_hit``, how many of them are in passages of the
    benchmark; ``items``, the ids of the items these are from; and ``passages``, with their first word,
    number of words, and start and end in ``text``.  A column of that name is replaced.

    ``benchmark`` has ``item_id``, a whole number, and ``text``.
    """
    cut = F.udf(windows, "array<binary>", useArrow=True)
    listed = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.explode(cut("text")).alias("window"))
                    .distinct(), "benchmark_windows")
    passes = max(1, -(-listed.count() // TOGETHER))
    docs = docs.withColumn("found", F.lit(None).cast(from_arrow_type(FOUND)))
    for i in range(passes):
        share = listed.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == i).toArrow()
        known = docs.sparkSession.sparkContext.broadcast((share["item_id"].to_pylist(), share["window"].to_pylist()))
        docs = docs.withColumn("found", _scan(known)("text", "found"))
        if i + 1 < passes:
            docs = staged(docs, "benchmark_pass")
    return docs


def _scan(known: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(from_arrow_type(FOUND))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = Scanner(zip(*known.value, strict=True))
        for texts, before in batches:
            yield pa.array([scanner.scan(text.as_py(), past) for text, past in zip(texts, before.to_pylist(), strict=True)], FOUND)

    return scan
