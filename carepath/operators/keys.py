"""Key-level helpers: dealing rows out, attaching per-key values and first rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000  # wide rows of these tables take about 100 MB in a task


def tasks_for(rows: int, per_task: int = ROWS_PER_TASK) -> int:
    return max(1, math.ceil(rows / per_task))


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, for a grouping by these or more columns.

    ``rows`` is about how many there are.  Larger tables get more tasks, so what
    a task holds at a time doesn't grow with them, whatever the session's number of shuffle partitions.
    """
    return df.repartition(tasks_for(rows), *keys)


def attach_per_key(df: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Left-join values computed once per ``key`` back to ``df``.

    ``per_key`` holds one row per key value, the NULL key included, and NULL
    matches NULL.  The join is a plain equi-join on the null-safe key, so the
    planner may broadcast a small ``per_key`` or sort-merge a large one; a key
    that holds a large share of rows (such as the NULL key) is split across
    tasks by adaptive skew-join handling rather than fed to one task, which a
    window over the same key could not do.
    """
    renamed = per_key.withColumnRenamed(key, "__key")
    joined = df.join(renamed, df[key].eqNullSafe(renamed["__key"]), "left")
    return joined.drop("__key")


def first_row_per_key(df: DataFrame, key: str, order: list, keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the first in ``order`` (ascending, NULLs first).

    ``order`` holds column names or Columns.  The row is packed behind its
    sort fields into a struct and reduced with ``min``, an ordinary
    aggregate: tasks keep one candidate per key before the shuffle, so a key
    with very many rows costs no more than one with few.  The remaining
    columns follow as tie-breakers, so the pick is deterministic.
    """
    keep = keep or [c for c in df.columns if c != key]
    sort_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                   for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(c).alias(f"__v_{c}") for c in keep])
    best = df.groupBy(key).agg(F.min(packed).alias("__first"))
    return best.select(key, *[F.col(f"__first.__v_{c}").alias(c) for c in keep])
