"""Stratified sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per stratum, the same ones for the same rows and seed.

    Rows are ranked by a seeded hash of their values and, where several are equal,
    of their number among these, so that each is drawn on its own and the sample does not
    depend on how rows are spread over tasks.  Tasks keep their own ``k`` first
    rows of a stratum before the shuffle, so a large stratum is never gathered.
    NULL is a stratum like any other.  Adds ``stratum_rows``.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    copies = distinct.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy"))
    first = Window.partitionBy(stratum).orderBy("__draw", *df.columns, "__copy")
    picked = (copies.withColumn("__draw", F.xxhash64(F.lit(seed), *df.columns, "__copy"))
              .withColumn("__rank", F.row_number().over(first)).filter(F.col("__rank") <= k))
    sizes = df.groupBy(F.col(stratum).alias("__stratum")).agg(F.count(F.lit(1)).alias("stratum_rows"))
    return (picked.join(sizes, picked[stratum].eqNullSafe(sizes["__stratum"]))
            .drop("__draw", "__rank", "__stratum", "__copy"))
