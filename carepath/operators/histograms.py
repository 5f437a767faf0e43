"""Count-of-counts histograms spread over fixed buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_per_key(df: DataFrame, key: str, counted: str, name: str = "c") -> DataFrame:
    """Distinct non-NULL ``counted`` values per ``key``.

    Deduplicating (key, value) pairs first lets partial aggregation shrink
    the data before the shuffle, so a key with very many rows is cheap.
    """
    pairs = df.select(key, counted).distinct()
    return pairs.groupBy(key).agg(F.count(counted).alias(name))


def pivot_count_buckets(counts: DataFrame, count_col: str = "c", cap: int = 10) -> DataFrame:
    """One row: ``n_1`` .. ``n_cap`` and ``n_over_<cap>`` accounts per count.

    A global aggregate (partial sums per task, one final row).  An empty
    input gives one row of NULLs; buckets without keys are 0.
    """
    c = F.col(count_col)
    aggs = [F.sum(F.when(c == k, 1).otherwise(0)).cast("bigint").alias(f"n_{k}")
            for k in range(1, cap + 1)]
    aggs.append(F.sum(F.when(c > cap, 1).otherwise(0)).cast("bigint").alias(f"n_over_{cap}"))
    return counts.agg(*aggs)
