"""The large tables arranged for repeated reports.

Both extracts read one period and join large tables on the account.  Arranged
tables have a folder per admission month, so a period reads only its own months,
and within it a file per group of accounts (a bucket), the same groups in all
tables, so those joins and the grouping by account need no shuffle.

They are catalog tables: a cluster with a metastore keeps them for later
sessions.  ``CO_LOCATED`` lets Spark use the arrangement also where a join
compares the account and something else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.calendar import month_start
from carepath.operators.keys import tasks_for
from carepath.sources.tables import Tables

MONTH = "admit_month"
LARGE = ("encounters", "accounts", "charge_lines")
LEAST_BUCKETS = 8
ROWS_PER_BUCKET = 500_000  # more buckets would mean many small files, as each has one per month
CO_LOCATED = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class ArrangedTables(Tables):
    """The large tables from the catalog, the others from the source folder."""

    def __init__(self, tables: Tables, prefix: str):
        super().__init__(tables.spark, tables.source_dir)
        self.prefix = prefix

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}_{name}") if name in LARGE else super()._read(name)


def arrange_tables(tables: Tables, root: str, prefix: str, buckets: int | None = None) -> ArrangedTables:
    """Write the large tables below the new folder ``root`` as catalog tables ``<prefix>_<name>``.

    Without ``buckets``, there are so many account groups that one of the largest table has about
    ``ROWS_PER_BUCKET`` rows, and ``LEAST_BUCKETS`` at least.
    """
    if buckets is None:
        buckets = max(LEAST_BUCKETS, tasks_for(max(getattr(tables, name).count() for name in LARGE), ROWS_PER_BUCKET))
    for name in LARGE:
        rows = getattr(tables, name)
        monthly = "admit_ts" in rows.columns
        if monthly:
            rows = rows.withColumn(MONTH, month_start(F.col("admit_ts")))
        # One task writes a bucket's files, rather than every task a file for every bucket.  Rows without
        # an account are one bucket however many they are, so all tasks share them.
        writer = (rows.repartition(buckets, F.coalesce("account_id", F.xxhash64(*rows.columns))).write.mode("errorifexists").format("parquet")
                  .option("path", f"{root}/{name}").bucketBy(buckets, "account_id").sortBy("account_id"))
        (writer.partitionBy(MONTH) if monthly else writer).saveAsTable(f"{prefix}_{name}")
    return ArrangedTables(tables, prefix)


def table_sizes(tables: Tables) -> DataFrame:
    """(table, rows, accounts, months) of the large tables."""
    def size(name: str) -> DataFrame:
        df = getattr(tables, name)
        months = F.count_distinct(MONTH) if MONTH in df.columns else F.lit(None).cast("long")
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"),
                      months.alias("months")).select(F.lit(name).alias("table"), "*")
    return reduce(DataFrame.unionByName, map(size, LARGE))
