"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, decides on all of it, and returns
documents with the columns they came with; the last returns their places in
training sequences.  Stages are written as Parquet and read again, so that a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import language, mixing, near_dedup, packing, pii
from carepath.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_file
from carepath.llm.staging import staged


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    found = language.identify(docs.select(F.struct("*").alias("document"), "text"), language.fit(docs.select("text", "lang")))
    return found.filter(~F.col("lang_rejected")).select("document.*")


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "pipeline_rows")
    found = near_dedup.near_duplicates(rows.select("row", "document.doc_id", "document.text"))
    return rows.join(found.filter("kept").select("row"), "row", "left_semi").select("document.*")


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data."""
    clean = pii.mask_spans(docs.select(F.struct("*").alias("document"), "text"))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(document.alias("document")).select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions; repeated documents are repeated rows."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID).drop("ids")


STAGES = [("language", identified), ("near-duplicates", deduplicated), ("personal data", masked),
          ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "pipeline_stage")
    return docs
