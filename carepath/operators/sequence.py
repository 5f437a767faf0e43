"""The previous row of the same key in a total order, skew-safe.

A window ``partitionBy(key)`` with ``lag`` gathers each key's rows into one
task, so a key holding a large share of the rows (a busy account, a placeholder
id) becomes one enormous task.  Here each key is cut into slices by a coarse
step of the order, such as the month of a time.  ``lag`` runs within a slice;
only a slice's first row needs a neighbour from elsewhere, the last row of the
key's previous slice.  Those last rows, one per slice, are pre-aggregated
before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_within_key(df: DataFrame, key: str, order: list[str], carry: list[str], slices: Column,
                        prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the row
    before this one among the rows of the same ``key``, ordered by ``order``
    ascending (NULLs first).  A key's first row, and every row with a NULL
    key, gets NULLs.  ``(key, *order)`` must be unique per row, so that the
    order is total and the result deterministic.  The result holds only the
    key, order and carry columns; join others back on (key, *order).

    ``slices`` never falls as ``order`` rises; the rows of one key and one
    slice must fit a task.
    """
    keep = list(dict.fromkeys([key, *order, *carry]))
    rows = df.select(*keep, slices.alias("__slice"))
    carried = F.struct(*carry)
    lasts = rows.filter(F.col(key).isNotNull()).groupBy(key, "__slice").agg(
        F.max(F.struct(F.struct(*order).alias("order"), carried.alias("carried"))).alias("__last"))
    earlier = lasts.select(
        F.col(key).alias("__key"), F.col("__slice").alias("__of"),
        F.lag("__last.carried").over(Window.partitionBy(key).orderBy("__slice")).alias("__before"))
    within = Window.partitionBy(key, "__slice").orderBy(*order)
    paired = (rows.withColumn("__own", F.lag(carried).over(within))
              .join(earlier, (F.col(key) == F.col("__key")) & F.col("__slice").eqNullSafe(F.col("__of")), "left"))
    before = F.when(F.col(key).isNotNull(), F.coalesce("__own", "__before"))
    return paired.select(*keep, *[before[c].alias(prefix + c) for c in carry])
