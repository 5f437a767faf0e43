"""Toxicity of whole texts.

A bidirectional gated recurrent network reads overlapping windows of words and
pools its states by attention.  A word goes in twice: as itself, if training met
it often enough, and as the average of its hashed runs of characters, which also
serves words never seen.  A text is as toxic as its worst window; a logistic
curve fitted on texts kept apart from training turns that into a probability.

Only labels of whole texts are known, so training takes the windows of a toxic
text that the network finds worst so far, and those of a clean text as well.  It
sees all windows of a bounded sample: about ``sample`` different texts of either label, and
fewer if they are long.  Scoring covers every window of every text; each worker
remembers the vectors of the words it has met.

Defined cases: a text that is null or has no words scores 0, as do all texts if
there are no labels of both kinds to learn from; other columns pass through.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm import gru
from carepath.llm.sampling import sample_by_id, sample_texts
from carepath.llm.subwords import SPACE, _letters, codes, mixed

WINDOW, STRIDE = 32, 16    # words
TRAIN_CHARACTERS = 6e6     # of all sampled texts of a label together, on average
BUCKETS = 1 << 15          # for runs of characters
RUNS = (3, 4, 5)
WIDTH, HIDDEN = 8, 8
SEEN_OFTEN = 3             # times a word must occur in training to have a vector of its own
REMEMBERED = 200_000       # words a worker keeps
TOGETHER = 2048            # windows scored at a time
LOOKED_UP = 20_000         # words whose vectors are looked up together, at least
CHUNK = 1 << 20            # characters split at a time
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&-_/\\"


def character_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of characters in all words, and the word each is from."""
    letters = _letters()[codes(" " + " ".join(words) + " ")]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.append(np.repeat(np.arange(len(words)), lengths), len(words))
    buckets, owners = [], []
    for size in RUNS:
        n = max(0, len(letters) - size + 1)
        value = np.full(n, size, np.uint32)
        for i in range(size):
            value = value * np.uint32(0x01000193) + letters[i:i + n]
        # A run may begin with the space before its word and end with the one after.
        own = owner[:n] == owner[size - 2:size - 2 + n]
        own &= letters[1:1 + n] != SPACE
        buckets.append(mixed(value[own], BUCKETS))
        owners.append(owner[:n][own])
    return np.concatenate(buckets), np.concatenate(owners)


def _averages(table: np.ndarray, buckets: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Per word the average of its rows of ``table``."""
    count = np.maximum(np.bincount(owners, minlength=n), 1)
    rows = table[buckets]
    return np.stack([np.bincount(owners, rows[:, i], n) / count for i in range(table.shape[1])], 1).astype("float32")


def split_words(text: str | None) -> Iterator[list[str]]:
    """All words of a text in lower case, a bounded number at a time."""
    start, text = 0, text or ""
    while start < len(text):
        stop = start + CHUNK
        if stop < len(text):
            stop = text.rfind(" ", start, stop) + 1 or stop
        yield text[start:stop].lower().split()
        start = stop


@dataclass
class ToxicityModel:
    network: gru.Parameters
    vocabulary: dict[str, int]
    word_table: np.ndarray
    run_table: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    rows: dict[str, int] = field(default_factory=dict)
    vectors: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": {}, "vectors": None}

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Vectors of words; what is new is computed together and remembered."""
        new = [w for w in set(words) if w not in self.rows]
        if self.vectors is None or len(self.rows) + len(new) > len(self.vectors):
            new = list(set(words))
            self.rows, self.vectors = {}, np.zeros((max(REMEMBERED, len(new)), 2 * WIDTH), "float32")
        if new:
            at = slice(len(self.rows), len(self.rows) + len(new))
            self.vectors[at, :WIDTH] = self.word_table[[self.vocabulary.get(w.strip(PUNCTUATION), 0) for w in new]]
            self.vectors[at, WIDTH:] = _averages(self.run_table, *character_runs(new), len(new))
            self.rows.update(zip(new, range(at.start, at.stop), strict=True))
        return self.vectors[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def _text_vectors(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """For each text with words its number and the vectors of all its words."""
        def ready() -> Iterator[tuple[int, np.ndarray]]:
            x = np.split(self._look_up([w for _, words in held for w in words]),
                         np.cumsum([len(words) for _, words in held])[:-1])
            for i, parts in itertools.groupby(zip(held, x, strict=True), lambda part: part[0][0]):
                yield i, np.concatenate([own for _, own in parts])

        held, size = [], 0
        for i, text in enumerate(texts):
            for words in split_words(text):
                held.append((i, words))
                size += len(words)
            if size >= LOOKED_UP:
                yield from ready()
                held, size = [], 0
        if held:
            yield from ready()

    def worst_windows(self, texts: list[str | None]) -> np.ndarray:
        """The highest logit among all windows of each text; -inf without words."""
        worst, held, owners, lengths = np.full(len(texts), -np.inf), [], [], []

        def score() -> None:
            x, there = np.stack(held, 1), np.arange(WINDOW)[:, None] < np.array(lengths)
            np.maximum.at(worst, owners, gru.logits(self.network, x, there))
            for kept in (held, owners, lengths):
                kept.clear()

        for i, x in self._text_vectors(texts):
            for start in range(0, max(len(x) - STRIDE, 1) if len(x) else 0, STRIDE):
                own = x[start:start + WINDOW]
                held.append(own if len(own) == WINDOW else np.pad(own, ((0, WINDOW - len(own)), (0, 0))))
                owners.append(i)
                lengths.append(len(own))
                if len(held) == TOGETHER:
                    score()
        if held:
            score()
        return worst

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be labelled toxic."""
        if not self.network:
            return np.zeros(len(texts))
        worst = self.worst_windows(texts)
        found = np.isfinite(worst)
        worst[found] = 1 / (1 + np.exp(np.clip(-(worst[found] * self.slope + self.shift), -700, 700)))
        return np.where(found, worst, 0.0)


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability of y given x, held back from extremes."""
    slope, shift = 1.0, 0.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(slope * x + shift))) - y
        slope -= 0.05 * ((error * x).mean() + 0.001 * slope)
        shift -= 0.05 * error.mean()
    return float(max(slope, 0.01)), float(shift)


def train(texts: list[list[str]], toxic: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 3) -> ToxicityModel:
    """Fit the network to texts given as lists of windows, each a string of words."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel({}, {}, np.zeros((1, WIDTH)), np.zeros((1, WIDTH)))
    random = np.random.default_rng(seed)
    windows = [w for t in texts for w in t]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = sorted({w for window in windows for w in window.split()})
    number = {w: i + 1 for i, w in enumerate(words)}
    ids = np.zeros((WINDOW, len(windows)), np.int64)
    for i, window in enumerate(windows):
        own = [number[w] for w in window.split()]
        ids[:len(own), i] = own
    often = Counter(w.strip(PUNCTUATION) for window in windows for w in window.split())
    vocabulary = {w: i + 1 for i, w in enumerate(sorted(w for w, n in often.items() if n >= SEEN_OFTEN))}
    of_word = np.array([0] + [vocabulary.get(w.strip(PUNCTUATION), 0) for w in words])
    buckets, owners = character_runs(words)
    first = np.searchsorted(np.sort(owners), np.arange(len(words) + 1))
    buckets = buckets[np.argsort(owners, kind="stable")]
    tables = {"word": np.zeros((len(vocabulary) + 1, WIDTH), "float32"), "run": np.zeros((BUCKETS, WIDTH), "float32")}
    network, steps = gru.initial(2 * WIDTH, HIDDEN, random), gru.Adam(rate)

    def inputs(at: np.ndarray) -> tuple:
        own, place = np.unique(ids[:, at], return_inverse=True)
        counts = np.where(own > 0, first[own] - first[own - 1], 0)
        runs = np.concatenate([buckets[first[w - 1]:first[w]] for w in own if w] or [np.empty(0, np.int64)])
        of_run = np.repeat(np.arange(len(own)), counts)
        vectors = np.concatenate((tables["word"][of_word[own]], _averages(tables["run"], runs, of_run, len(own))), 1)
        return own, place.reshape(WINDOW, -1), counts, runs, of_run, vectors

    def score(at: np.ndarray) -> np.ndarray:
        parts = []
        for start in range(0, len(at), 512):
            now = at[start:start + 512]
            _, place, *_, vectors = inputs(now)
            parts.append(gru.logits(network, vectors[place], ids[:, now] > 0))
        return np.concatenate(parts)

    apart = np.arange(len(texts)) % 5 == 4
    learned = np.flatnonzero(~apart[owner])
    for epoch in range(epochs):
        # At first any window stands for its text, later the worst one.
        order = random.random(len(learned)) if epoch < 2 else -score(learned)
        ranked = learned[np.lexsort((order, owner[learned]))]
        place = np.arange(len(ranked)) - np.searchsorted(owner[ranked], owner[ranked])
        chosen = random.permutation(ranked[place < np.where(toxic[owner[ranked]] == 1, 1, 2)])
        for start in range(0, len(chosen), batch):
            at, keep = chosen[start:start + batch], {}
            own, place, counts, runs, of_run, vectors = inputs(at)
            found = gru.logits(network, vectors[place], ids[:, at] > 0, keep)
            error = ((1 / (1 + np.exp(-found)) - toxic[owner[at]]) / len(at)).astype("float32")
            changes, of_x = gru.gradients(network, keep, error)
            steps.step(network, changes)
            of_own = np.stack([np.bincount(place.ravel(), of_x[:, :, i].ravel(), len(own)) for i in range(2 * WIDTH)], 1)
            change = {name: np.zeros_like(t) for name, t in tables.items()}
            np.add.at(change["word"], of_word[own], of_own[:, :WIDTH].astype("float32"))
            np.add.at(change["run"], runs, (of_own[:, WIDTH:] / np.maximum(counts, 1)[:, None]).astype("float32")[of_run])
            change["word"][0] = 0
            steps.step(tables, change)
    model = ToxicityModel(network, vocabulary, tables["word"], tables["run"])
    checked = np.flatnonzero(apart[owner])
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner[checked], score(checked))
    known = np.isfinite(worst)
    if known.any():
        model.slope, model.shift = _logistic_curve(worst[known], toxic[known])
    return model


def fit(labelled: DataFrame, sample: int = 1500, seed: int = 3) -> ToxicityModel:
    """Train on about ``sample`` different whole texts of either value of ``toxic`` (0 or 1)."""
    return _fitted(sample_texts(labelled.filter("toxic in (0, 1)"), "toxic", sample, seed, TRAIN_CHARACTERS), seed)


def fit_by_id(docs: DataFrame, labels: DataFrame, sample: int = 1500, seed: int = 3) -> ToxicityModel:
    """The same for a table of ``doc_id`` and ``text`` and one of ``doc_id`` and ``toxic``."""
    return _fitted(sample_by_id(docs, labels.filter("toxic in (0, 1)"), "toxic", sample, seed, TRAIN_CHARACTERS), seed)


def _fitted(picked: DataFrame, seed: int) -> ToxicityModel:

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                words = [w for part in split_words(text) for w in part]
                if words:
                    starts = range(0, max(1, len(words) - STRIDE), STRIDE)
                    rows.append((toxic, [" ".join(words[s:s + WINDOW]) for s in starts]))
            yield pd.DataFrame(rows, columns=["toxic", "windows"])

    rows = picked.mapInPandas(cut, "toxic int, windows array<string>").toPandas()
    rows = sorted((t, list(w)) for t, w in zip(rows["toxic"], rows["windows"], strict=True))
    rows = [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]
    return train([w for _, w in rows], np.array([t for t, _ in rows]), seed=seed)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, between 0 and 1, for each whole ``text``."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.withColumn("toxicity", score("text"))
