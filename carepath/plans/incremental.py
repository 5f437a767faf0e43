"""Tables that grow batch by batch and hold every row once.

A batch adds only rows that the table lacks.  One that is offered again after a
stop, whether it was written whole, in part or not at all, therefore adds just
what is missing; nothing written is replaced, and readers need only the table.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from carepath.operators.keys import tasks_for


def read_grown(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of a growing table; none before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new_rows(rows: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Append the rows whose ``keys`` (null equals null) the table lacks.

    Of several rows with equal keys one is added, with the least value of every other column.
    ``part`` names the column, derived from the keys, that partitions the table.
    Only partitions that the batch has rows for are compared.
    """
    def sizes(table: DataFrame) -> Counter:
        return Counter({r[part]: r["count"] for r in table.groupBy(part).count().collect()})

    touched = sizes(rows)
    stored = read_grown(rows.sparkSession, path, rows.schema).filter(F.col(part).isin([*touched])).select(part, *keys)
    both = rows.withColumn("__new", F.lit(True)).unionByName(stored.withColumn("__new", F.lit(False)), allowMissingColumns=True)
    # A partition is dealt out in slices, each to one task, which finds new rows and writes them: rows move once,
    # a small partition gets one file, and no task holds much of a large one.  With more tasks than slices, few meet in one.
    slices = {value: tasks_for(n) for value, n in (touched + sizes(stored)).items()}
    own = F.coalesce(*[F.when(F.col(part) == value, n) for value, n in slices.items() if n > 1], F.lit(1))
    sliced = both.withColumn("__slice", F.pmod(F.xxhash64(*keys), own)).repartition(4 * sum(slices.values()) or 1, part, "__slice")
    least = [F.min(c).alias(c) for c in rows.columns if c not in (part, *keys)]
    new = sliced.groupBy(part, "__slice", *keys).agg(*least, F.bool_and("__new").alias("__new")).filter("__new")
    new.select(rows.columns).write.mode("append").partitionBy(part).parquet(path)


def arrival_windows(rows: DataFrame, months: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive [start, end) spans of so many calendar months that cover ``loaded_at``."""
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return []
    start = first.year * 12 + (first.month - 1) // months * months
    edges = [dt.datetime(m // 12, m % 12 + 1, 1) for m in range(start, last.year * 12 + last.month + months, months)]
    return list(zip(edges, edges[1:]))
