"""Allowing and blocking pages by url rules.

A rule names a host and the start of a path; it holds for the host, all its
subdomains and every path that begins so.  The longest rule that fits decides.

Hosts are turned around (``blog.example.org`` becomes ``org.example.blog.``), so
that a host and its subdomains are one interval of sorted keys, and intervals
are nested or apart.  Rule boundaries and pages are sorted together and swept
once: a boundary carries the stack of rules active from there on, and a page
takes the stack of the last boundary before it.  The sweep runs in every range
partition at the same time; each begins with the stack that the partitions
before it left.  Pages of one host differ in path and id, which are part of the
sort key, so that a host with a third of all pages is spread over many tasks.

Only DataFrame operations are used.  Defined cases: a null url or one without
``://`` has an empty host and path and fits no rule; repeated rows stay; other
columns of the page table are not read; an empty table gives no rows; of two
rules of equal length the blocking one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<host:string,path:string,verdict:string>>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Two rows per rule host: where its interval starts and where it ends, with
    the stack of rules active from that key on."""
    hosts = rules.groupBy("host").agg(
        F.collect_list(F.struct("host", "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    outer = hosts.select("host", F.explode(suffixes).alias("outer"))
    stacks = (outer.join(hosts.select(F.col("host").alias("outer"), "own"), "outer")
              .groupBy("host").agg(
                  F.flatten(F.collect_list("own")).alias("inside"),
                  F.flatten(F.collect_list(F.when(F.col("outer") != F.col("host"), F.col("own")))).alias("after")))
    start = host_key(F.col("host"))
    # A slash follows the dot in code order, so it closes the interval of keys that begin with ``start``.
    end = F.concat(F.expr("left(start, length(start) - 1)"), F.lit("/"))
    both = stacks.withColumn("start", start)
    return (both.select(F.col("start").alias("key"), F.col("inside").cast(STACK).alias("stack"))
            .unionByName(both.select(end.alias("key"), F.col("after").cast(STACK).alias("stack"))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``.  Pages that no rule fits get ``default`` and a null rule.
    """
    marks = _boundaries(rules).select(
        "key", F.lit(0).alias("is_page"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("string").alias("host"), "stack")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    rows = rows.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("is_page"), "path", "page_id",
                       "host", F.lit(None).cast(STACK).alias("stack"))
    order = ["key", "is_page", "path", "page_id"]
    swept = staged(marks.unionByName(rows).repartitionByRange(*order)
                   .withColumn("part", F.spark_partition_id()), "url_sweep")

    last = (swept.filter("is_page = 0").groupBy("part")
            .agg(F.max_by("stack", "key").alias("stack")))
    parts = swept.select("part").distinct().join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    entering = parts.select("part", F.last("stack", ignorenulls=True).over(before).alias("entering"))

    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), F.col("entering"))
    fits = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    longest = F.array_max(F.transform(fits, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("length"), r["verdict"].alias("verdict"),
        F.concat(r["host"], r["path"]).alias("rule"))))
    return (swept.join(entering, "part").withColumn("active", active).filter("is_page = 1")
            .withColumn("best", longest)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
