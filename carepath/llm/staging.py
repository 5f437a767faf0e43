"""Intermediate tables in the session's shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.session import new_run_dir
from carepath.sources.sinks import stage_table


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work area and return it read back.

    Later steps then read durable files: nothing is computed twice, a lost
    executor costs a re-read, and joins see the table's real size.
    """
    return stage_table(df, f"{new_run_dir(df.sparkSession, name)}/table")


def offsets_by_part(parts: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """For one row per part: the sum of ``amount`` over all earlier parts.

    A part is a slice of a range-partitioned table, so the rows here are as
    many as the table has partitions, never as many as it has rows.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, F.coalesce(F.sum(amount).over(before), F.lit(0)).cast("long").alias(name))
