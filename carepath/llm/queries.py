"""Named corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import decontamination, embedding_dedup, language, mixing, near_dedup, packing, pii, token_store, topk, toxicity, url_rules
from carepath.llm.vectors import usable
from carepath.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


END_ID = 2  # follows every document's token ids


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    mixed = mixing.take(sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("repeats") * F.col("size")).cast("long").alias("taken"))


def _spans_of_kind(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = F.filter("spans", lambda s: s["kind"] < len(pii.BASE_KINDS))
    counts = [_spans_of_kind(i).alias(f"n_{kind.name}") for i, kind in enumerate(pii.BASE_KINDS)]
    found = pii.find_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(pii.describe(base), 256).alias("base_sha256"),
                        pii.describe(F.col("spans")).alias("spans"))


PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, and the rule that decides."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)


def compressed_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokenized corpus to a new store and reads every document back."""
    path = f"{new_run_dir(spark, 'token_store')}/shards"
    store = token_store.write_store(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_store.read_documents(store)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence of 1024 tokens for every document."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    table = _table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk.search(table.select("vec_id", (F.col("vec_id") % 20 == 0).alias("is_query"), whole.alias("vector")), 20)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that hang together by a cosine of 0.93."""
    table = _table(spark, folder, "embeddings")
    return embedding_dedup.near_duplicates(table.select("vec_id", F.col("embedding").alias("vector"), "label"), 0.93)


def held_out() -> Column:
    """Whether a document is kept from all training: a fifth, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.filter(~held_out()).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_by_id(docs.filter(~held_out()), labels)
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and the one kept of each."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text")).drop("row")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are copied from a benchmark, and from how many of its items."""
    found = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("found.items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
