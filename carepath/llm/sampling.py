"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.staging import staged


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "text")


def _below(drawn: DataFrame, label: str, sample: float, characters: float) -> Column:
    """Which rows of label, ``__draw`` and length are picked."""
    sizes = drawn.select(label, "__draw", "length").distinct().groupBy(label).agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).collect()
    picked = F.lit(False)
    for value, n, length in sizes:
        share = min(sample / n, characters / max(1, length))
        below = min(2 ** 63 - 1, int(min(share, 1) * 2 ** 64) - 2 ** 63)
        picked = picked | ((F.col(label) == value) & (F.col("__draw") <= below))
    return picked


def sample_texts(labelled: DataFrame, label: str, sample: float, seed: int, characters: float = float("inf")) -> DataFrame:
    """About ``sample`` different texts of every value of ``label``, each once.

    They are fewer if together they would have more than ``characters``.  Copies
    count as one text, so no large group of them can crowd out the others.
    """
    drawn = labelled.select(label, "text", _draw(seed).alias("__draw"))
    picked = _below(drawn.select(label, "__draw", F.length("text").alias("length")), label, sample, characters)
    return drawn.filter(picked).dropDuplicates([label, "__draw"]).drop("__draw")


def sample_by_id(docs: DataFrame, labels: DataFrame, label: str, sample: float, seed: int,
                 characters: float = float("inf")) -> DataFrame:
    """The same sample where texts and labels are tables of their own, joined by ``doc_id``.

    Only hashes and lengths of texts take part in that join; the picked texts,
    as few as the sample, are then looked up.
    """
    drawn = staged(docs.select("doc_id", _draw(seed).alias("__draw"), F.length("text").alias("length"))
                   .join(labels.select("doc_id", label), "doc_id"), "labelled_hashes")
    picked = staged(drawn.filter(_below(drawn, label, sample, characters)).dropDuplicates([label, "__draw"])
                    .select("doc_id", "__draw", label), "labelled_sample")
    found = docs.select("doc_id", "text", _draw(seed).alias("__draw")).join(picked, ["doc_id", "__draw"])
    return found.dropDuplicates([label, "__draw"]).select(label, "text")
