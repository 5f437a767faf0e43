"""Language identification.

A text is the average of the embeddings of its hashed subwords, and a linear
softmax on top names the language.  Both are trained together by stochastic
gradient descent.  On labelled texts kept apart from training, a temperature is
fitted so that the probability of the best language says how often it is right;
a text whose probability is below ``reject_below`` is more likely wrong than
right by default, and is rejected.

Training sees a bounded sample: about ``sample`` different labelled texts, evenly over
the languages, each as one vector of fixed size.  Prediction covers every whole
text, in pieces, so that memory doesn't grow with the longest.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and
rejected; without any labelled text, all are; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.sampling import sample_texts
from carepath.llm.subwords import subword_counts

BUCKETS = 4096
SIZES = (1, 2, 3, 4)
WIDTH = 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray        # buckets x languages: an embedding times the softmax weights
    temperature: float = 1.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return _softmax(averages @ self.table / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = subword_counts(text, SIZES, BUCKETS) if self.languages else None
        if counts is None or not counts.any():
            return UNKNOWN, 0.0
        found = self.probabilities(counts / counts.sum())
        return self.languages[int(found.argmax())], float(found.max())


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def train(averages: np.ndarray, labels: list[str], epochs: int = 40, rate: float = 20.0, batch: int = 32,
          seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax; every fifth text only serves the temperature."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    wanted = np.eye(len(languages))[[languages.index(x) for x in labels]]
    apart = np.arange(len(labels)) % 5 == 4
    x, y = averages[~apart], wanted[~apart]
    random = np.random.default_rng(seed)
    embeddings, weights = random.normal(0, 1, (BUCKETS, WIDTH)), np.zeros((WIDTH, len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(len(x))
        for start in range(0, len(x), batch):
            at = order[start:start + batch]
            text = x[at] @ embeddings
            error = (_softmax(text @ weights) - y[at]) / len(at)
            used = np.flatnonzero(x[at].any(0))
            change = x[at][:, used].T @ (error @ weights.T)
            weights -= step * text.T @ error
            embeddings[used] -= step * change
    model = LanguageModel(languages, embeddings @ weights)
    if apart.any():
        right = wanted[apart].astype(bool)
        losses = {}
        for model.temperature in np.geomspace(0.1, 10, 41):
            losses[model.temperature] = -np.log(model.probabilities(averages[apart])[right] + 1e-9).mean()
        model.temperature = min(losses, key=losses.get)
    return model


def fit(labelled: DataFrame, sample: int = 3000, seed: int = 5) -> LanguageModel:
    """Train on about ``sample`` different texts with a ``lang``, evenly over the languages."""
    labelled = labelled.filter("lang is not null")
    languages = labelled.select("lang").distinct().count()
    picked = sample_texts(labelled, "lang", sample / max(1, languages), seed)

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [subword_counts(t, SIZES, BUCKETS) for t in batch["text"]]
            yield pd.DataFrame([(lang, (c / c.sum()).astype("float32").tobytes())
                                for lang, c in zip(batch["lang"], counts, strict=True) if c is not None and c.any()],
                               columns=["lang", "average"])

    rows = picked.mapInPandas(average, "lang string, average binary").toPandas().sort_values(["lang", "average"])
    rows = rows.iloc[np.random.default_rng(seed).permutation(len(rows))]
    averages, labels = np.frombuffer(b"".join(rows["average"]), "float32").reshape(-1, BUCKETS), rows["lang"].tolist()
    del rows  # as large as the averages
    return train(averages, labels, seed=seed)


def identify(docs: DataFrame, model: LanguageModel, reject_below: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` by each whole ``text``."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("__found", predict("text"))
    return found.withColumns({
        "lang_pred": F.col("__found.lang"), "lang_score": F.col("__found.score"),
        "lang_rejected": (F.col("__found.lang") == UNKNOWN) | (F.col("__found.score") < reject_below)}).drop("__found")
