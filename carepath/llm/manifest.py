"""A Merkle manifest of a dataset, and a proof for each of its rows.

Every row is a leaf with a digest of its values.  Within a group, such as a
language, leaves stand in order; two neighbours at a time are hashed into a node
above them, until one is left.  These subroots, in the order of their groups, are
hashed in the same way up to the root, one digest that stands for all rows.

The manifest is stored as node rows that name their parent.  A stored row spans
``levels`` levels of the tree: it keeps what stands before and after it on its
way up to the parent.  A recursive query climbs from every leaf to the root,
appends these siblings and folds the digest that a copy of the row has into
them.  The copy is genuine if that gives the root.  Every step of the climb passes
on all leaves with their siblings so far, so few steps matter: with 4,096 nodes below
each parent, a group of sixteen million rows takes one join and one of 68 billion two.

Digests are SHA-256 over the hexadecimal text of the digests below.

Defined cases: a null group comes first and is one of its own; rows of equal
order stand by digest; repeated rows are leaves of their own; a group of one row
has that leaf for subroot; an empty table has no nodes and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.ordering import numbered
from carepath.llm.staging import staged

RUN = 2       # nodes hashed together
LEVELS = 12   # levels between a stored row and its parent
BATCH = 16    # parents whose levels a Python worker holds at a time, each a few MB

WAY = "top binary, ways array<array<struct<before:binary,after:binary>>>"

CLIMB = """
WITH RECURSIVE climb (row, leaf, subroot, root, proof, folded, parent) AS (
  SELECT row, leaf, CAST(NULL AS BINARY), CAST(NULL AS BINARY), {siblings}, {folded}, parent
  FROM (SELECT *, claimed AS own FROM {{leaves}})
  UNION ALL
  SELECT row, leaf, subroot, root, concat(proof, {siblings}), {folded}, parent
  FROM (SELECT c.row, c.leaf, coalesce(c.subroot, n.subroot) AS subroot, n.root, c.proof, c.folded AS own, n.way, n.parent
        FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
)
SELECT row, leaf, subroot, root, proof, folded FROM climb WHERE parent IS NULL
""".format(siblings="aggregate(way, X'', (all, s) -> concat(all, s.before, s.after))",
           folded="aggregate(way, own, (d, s) -> unhex(sha2(lower(hex(concat(s.before, d, s.after))), 256)))")

CLIMB_SETTINGS = {
    # The climb returns a row per leaf and step.
    "spark.sql.cteRecursionRowLimit": "-1",
    # Spark deals rows out anew after each step.  In their present order, neighbours with
    # most siblings in common stay close, which compression makes use of.
    "spark.sql.execution.sortBeforeRepartition": "false",
}


@dataclass
class Manifest:
    """``leaves``: row, leaf, claimed, way, parent; ``nodes``: node, digest, way, parent,
    ``subroot`` for nodes that are one, and ``root`` for those below the root, which have no parent."""

    leaves: DataFrame
    nodes: DataFrame


def row_digest(*values: Column) -> Column:
    """A digest of a row: each value with its number of bytes before it, null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digest: str | Column) -> Column:
    """A digest in lower-case hexadecimal."""
    return F.lower(F.hex(digest))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _climbed(digests: list[bytes], n: int, levels: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """The node ``levels`` levels above neighbours, and what each of them meets on the way there.

    ``n`` is the number of nodes on their level of the whole tree, which ends where one is left.
    """
    ways, width = [[] for _ in digests], 1
    for _ in range(levels):
        if n == 1:
            break
        for i, way in enumerate(ways):
            at = i // width
            first = at - at % RUN
            way.append((b"".join(digests[first:at]), b"".join(digests[at + 1:first + RUN])))
        digests = [hashlib.sha256(b"".join(digests[i:i + RUN]).hex().encode()).digest() for i in range(0, len(digests), RUN)]
        n, width = -(-n // RUN), width * RUN
    return digests[0], ways


def _linked(nodes: DataFrame, name: str, levels: int) -> tuple[DataFrame, DataFrame]:
    """(all rows with their way and parent, the top of each tree).

    ``nodes`` has tree, at, n, digest and item, which is whatever the rows carry along.
    """
    climbed, linked, level, span = F.udf(_climbed, WAY, useArrow=True), [], 0, RUN ** levels
    while True:
        level += 1
        members = F.array_sort(F.collect_list(F.struct("at", "digest", "item")))
        blocks = nodes.groupBy("tree", "n", F.floor(F.col("at") / span).alias("block")).agg(members.alias("members"))
        blocks = (blocks.withColumn("up", climbed("members.digest", "n", F.lit(levels)))
                  .withColumn("parent", F.concat_ws("/", F.lit(name), F.lit(level), "block", "tree")))
        with _settings(nodes.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH)}):
            blocks = staged(blocks, "manifest_level")
        each = F.explode(F.arrays_zip(F.col("members"), F.col("up.ways").alias("way")))
        linked.append(blocks.select("parent", each.alias("own"))
                      .select("own.members.item", "own.members.digest", "own.way", "parent"))
        tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / span).alias("n"),
                             F.col("up.top").alias("digest"), F.col("parent").alias("item"))
        if not tops.filter("n > 1").limit(1).count():
            return linked, tops
        nodes = tops


def build_manifest(rows: DataFrame, levels: int = LEVELS) -> Manifest:
    """The manifest of rows with ``group``, ``order``, ``leaf`` (a digest), ``claimed``
    (the digest of a copy to be checked, or ``leaf`` again) and ``row`` (what names them)."""
    # A tree's name sorts like its group, null first, and is never null.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = staged(rows.select(tree.alias("tree"), "order", F.col("leaf").alias("digest"),
                                F.struct("row", "claimed").alias("item")), "manifest_leaves")
    (own, *above), subroots = _linked(numbered(leaves, "tree", ["order", "digest"]).drop("order"), "group", levels)
    subroots = subroots.select(F.lit("").alias("all"), "tree", "digest", "item")
    top, root = _linked(numbered(subroots, "all", ["tree"]).select(F.col("all").alias("tree"), "at", "n", "digest", "item"), "all", levels)
    none, highest = F.lit(None).cast("binary"), root.first()
    nodes = []
    for i, level in enumerate(top):
        last = i == len(top) - 1
        nodes.append(level.withColumns({
            "subroot": F.col("digest") if i == 0 else none, "root": F.lit(highest and bytes(highest["digest"])).cast("binary") if last else none,
            "parent": F.lit(None).cast("string") if last else F.col("parent")}))
    if above:
        # The rows below the subroots go on past them, which saves the climb a round over all leaves.
        past = nodes[0].select(F.col("item").alias("parent"), F.col("way").alias("on"), F.col("parent").alias("next"), "subroot", "root")
        nodes.append(above.pop().join(past, "parent").select(
            "item", "digest", F.concat("way", "on").alias("way"), F.col("next").alias("parent"), "subroot", "root"))
    nodes += [level.withColumns({"subroot": none, "root": none}) for level in above]
    every = nodes[0]
    for level in nodes[1:]:
        every = every.unionByName(level)
    return Manifest(own.select("item.row", F.col("digest").alias("leaf"), "item.claimed", "way", "parent"),
                    staged(every.withColumnRenamed("item", "node"), "manifest_nodes"))


def check_rows(manifest: Manifest) -> DataFrame:
    """``row``, ``leaf``, ``subroot``, ``root``, ``proof`` (all siblings on the way, joined) and
    ``folded``, the root that follows from the claimed digest, for every leaf."""
    spark = manifest.leaves.sparkSession
    with _settings(spark, CLIMB_SETTINGS):
        return staged(spark.sql(CLIMB, leaves=manifest.leaves, nodes=manifest.nodes), "manifest_checked")
