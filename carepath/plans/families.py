"""Family billing views: mother-account chains and account groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.graph import chain_roots, connected_components, cut_lineage


def mother_links(accounts: DataFrame) -> DataFrame:
    """One link per account to its mother (the smallest if several)."""
    return (accounts.filter(F.col("account_id").isNotNull()
                            & F.col("mother_account_id").isNotNull()
                            & (F.col("account_id") != F.col("mother_account_id")))
            .groupBy(F.col("account_id").alias("src"))
            .agg(F.min("mother_account_id").alias("dst")))


def mother_account_roots(accounts: DataFrame) -> DataFrame:
    roots = chain_roots(mother_links(accounts))
    return roots.select(F.col("src").alias("account_id"),
                        F.col("root").alias("root_account_id"),
                        F.col("depth").cast("int").alias("depth"), "cycle")


def patient_account_groups(accounts: DataFrame) -> DataFrame:
    """Accounts joined by a shared record number or a mother link.

    The smallest account of each record number stands for all of them, and an account goes by
    the smallest one that stands for it.  So only links between these remain to be followed: mother
    links, and those of accounts with several record numbers.
    """
    known = accounts.filter(F.col("account_id").isNotNull())
    numbered = known.filter(F.col("patient_mrn").isNotNull()).select("patient_mrn", "account_id")
    first = numbered.groupBy("patient_mrn").agg(F.min("account_id").alias("first"))
    stands = numbered.join(first, "patient_mrn").select("account_id", "first").unionByName(
        known.filter(F.col("patient_mrn").isNull()).select("account_id", F.col("account_id").alias("first")))
    names = cut_lineage(stands.groupBy("account_id").agg(F.array_sort(F.collect_set("first")).alias("names")))
    name_of = names.select("account_id", F.col("names")[0].alias("name"))
    several = names.filter(F.size("names") > 1).select(F.col("names")[0].alias("a"), F.explode("names").alias("b"))
    mothers = known.filter(F.col("mother_account_id").isNotNull()).select("account_id", "mother_account_id").distinct()
    mothers = (mothers.join(name_of.withColumnRenamed("name", "a"), "account_id")
               .join(name_of.select(F.col("account_id").alias("mother_account_id"), F.col("name").alias("b")), "mother_account_id"))
    edges = cut_lineage(several.unionByName(mothers.select("a", "b")).filter(F.col("a") != F.col("b")).distinct())
    joined = connected_components(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct(), edges)
    groups = name_of.join(joined, name_of["name"] == joined["node"], "left").select(
        "account_id", F.coalesce("component", "name").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("account_id", "group_id", "group_size")
