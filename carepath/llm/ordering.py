"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.staging import staged


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place from 0 in its ``group``, and ``n``, the group's size.

    The table is sorted as a whole, so a large group spreads over many tasks; what
    stands before a task's share of a group is one number per task and group.
    ``group`` has no nulls; in ``order``, nulls come first.
    """
    keys = [group, *order, "__spread"]  # rows equal in all of ``order`` may part as well
    ordered = (df.withColumn("__spread", F.monotonically_increasing_id())
               .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__spread"))
    rows = staged(ordered.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "numbered")
    whole = Window.partitionBy(group)
    before = F.sum("own").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    shares = (rows.groupBy(group, "__part").agg(F.min("__row").alias("first"), F.count(F.lit(1)).alias("own"))
              .select(group, "__part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("__shift"),
                      F.sum("own").over(whole).alias("n")))
    return (rows.join(shares, [group, "__part"])
            .select(*df.columns, (F.col("__row") + F.col("__shift")).alias("at"), "n"))
