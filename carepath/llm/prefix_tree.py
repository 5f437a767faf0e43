"""The tree of beginnings that conversations share.

A node stands for a sequence of first turns, and the conversations that begin
with it are its members; the root stands for no turn and has all of them.  If
shared beginnings are computed once, a node saves its last turn for every member
but one.

What lies below a node is found by an Euler tour: a walk round the tree that
enters and leaves every node once.  Each step, or arc, knows only the next one.
The list is ranked by doubling: an arc adds up what it and its followers carry,
and each round doubles how far it sees.  In the first phase arcs look no further
than the next of some randomly picked ones, in the second these few see to the
end; so most arcs take part in a few rounds only.  What a subtree holds is then
the difference between the sums at the arcs that enter and leave its top.

No conversation, node or family of siblings has to fit in one task.  A
beginning is known by the combination (XOR) of two 64-bit hashes of each of its
turns with its place, which can be added up in parts.

Defined cases: a null role or text is an empty one; turns follow ``turn``, null
first, then role and text; repeated rows are turns of their own; rows without a
``conv_id`` are left out; without conversations there is only the root, without members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.ordering import numbered
from carepath.llm.staging import staged

BLOCK = 4096        # turns of one conversation added up in one group
PICKED = 16         # one in so many arcs is picked
SUMS = ("steps", "leaves", "saved")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, role, text, ``at`` (place from 0) and ``n`` (turns of the conversation)."""
    return numbered(turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
        "conv_id", ["turn", "role", "text"])


def beginnings(turns: DataFrame) -> DataFrame:
    """For every turn the sequence up to it, as ``a`` and ``b``, and the one before, ``up_a`` and ``up_b``."""
    own = staged(turns.select("conv_id", "at", "n", F.octet_length("text").cast("long").alias("size"), *[
        F.xxhash64(F.lit(seed), "at", "role", "text").alias(name) for seed, name in enumerate(("own_a", "own_b"))]), "turn_hashes")
    block = F.floor(F.col("at") / BLOCK)
    so_far = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = own.withColumn("block", block).select(
        "*", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"))
    # Only conversations longer than a block have anything before one.
    long = own.filter(F.col("n") > BLOCK).groupBy("conv_id", (block + 1).alias("block")).agg(
        F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    up_to = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    before = long.select("conv_id", "block", F.bit_xor("a").over(up_to).alias("before_a"), F.bit_xor("b").over(up_to).alias("before_b"))

    def whole(name: str) -> Column:
        return F.col(name).bitwiseXOR(F.coalesce(f"before_{name}", F.lit(0)))

    return (within.join(before, ["conv_id", "block"], "left").withColumns({"a": whole("a"), "b": whole("b")})
            .select("conv_id", "at", "n", "size", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                    F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b")))


def _seen_to_the_end(arcs: DataFrame) -> DataFrame:
    """For a list of ``arc``, ``next`` (null after the last), ``stop`` and SUMS: each arc's sums
    up to the next arc that is a ``stop``, which ``next`` then names, or to the end."""
    stops = arcs.filter("stop").select(F.col("arc").alias("next"), F.lit(True).alias("there"))
    state = staged(arcs.drop("stop").join(stops, "next", "left").withColumn(
        "there", F.col("next").isNull() | F.coalesce("there", F.lit(False))), "tour")
    while state.filter("not there").limit(1).count():
        then = state.select(F.col("arc").alias("next"), F.struct("next", "there", *SUMS).alias("then"))
        going = state.filter("not there").join(then, "next").select(
            "arc", "then.next", "then.there", *[(F.col(s) + F.col("then")[s]).alias(s) for s in SUMS])
        state = staged(state.filter("there").select(going.columns).unionByName(going), "tour")
    return state


def ranked(arcs: DataFrame) -> DataFrame:
    """``arc`` and SUMS, each from the arc to the end of the list, itself included."""
    picked = F.pmod(F.xxhash64("arc"), F.lit(PICKED)) == 0
    near = _seen_to_the_end(arcs.withColumn("stop", picked))
    far = _seen_to_the_end(near.filter(picked).select("arc", "next", *SUMS, F.lit(False).alias("stop")))
    rest = far.select(F.col("arc").alias("next"), F.struct(*SUMS).alias("rest"))
    return near.join(rest, "next", "left").select(
        "arc", *[(F.col(s) + F.coalesce(F.col("rest")[s], F.lit(0))).alias(s) for s in SUMS])


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of turns as ``ordered_turns`` gives them.

    ``conversations`` has every ``conv_id``, also of those without turns.  Nodes have ``node`` and ``parent``,
    numbers of no meaning; ``conv_id``, the smallest member, and ``parent_conv_id``;
    ``depth``, ``n_convs``, ``n_children``; ``n_leaves`` and ``saved_bytes`` of the subtree, its top
    included; and ``first_step``, the place of the node on the tour.  Ends give each conversation's last node.
    """
    conversations = staged(conversations.filter("conv_id is not null").select("conv_id").distinct(), "conversations")
    steps = staged(beginnings(turns), "beginnings")
    shared = steps.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min(F.col("at") + 1).alias("depth"),
        F.min("size").alias("size"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).select(
        zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("size"),
        F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    found = staged(shared.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "tree_found")
    above = found.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    linked = staged(found.join(above, ["up_a", "up_b"], "left").drop("up_a", "up_b"), "tree_linked")

    # The tour visits the children of a node in the order of their numbers.
    child = numbered(linked.filter("parent is not null").select("node", "parent"), "parent", ["node"])
    child = staged(child.withColumnRenamed("n", "n_children"), "tree_children")
    first = child.filter("at = 0").select(F.col("parent").alias("node"), F.col("node").alias("first"), "n_children")
    following = child.select("parent", (F.col("at") - 1).alias("at"), F.col("node").alias("sibling"))
    beside = child.join(following, ["parent", "at"], "left").select("node", "sibling")
    nodes = staged(linked.join(first, "node", "left").join(beside, "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", zero)), "tree_nodes")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    saved = F.greatest(F.col("n_convs") - 1, zero) * F.col("size")
    arcs = nodes.select(F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("first") * 2, leave).alias("next"), F.lit(1).cast("long").alias("steps"),
                 (F.col("n_children") == 0).cast("long").alias("leaves"), saved.alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                 F.lit(1).cast("long").alias("steps"), zero.alias("leaves"), zero.alias("saved")))).alias("arc")).select("arc.*")
    sums = ranked(arcs).groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(*[
        F.sum(F.when(F.col("arc") % 2 == 0, F.col(s)).otherwise(-F.col(s))).alias(s) for s in ("leaves", "saved")],
        F.max("steps").alias("left"))  # steps from entering the node to the end
    tree = nodes.join(sums, "node").select(
        "node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), (F.lit(2 * nodes.count()) - F.col("left")).alias("first_step"))
    last = steps.filter(F.col("at") == F.col("n") - 1).select("conv_id", "a", "b")
    ends = (conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("a", zero).alias("a"), F.coalesce("b", zero).alias("b"))
            .join(found.select("a", "b", "node"), ["a", "b"]).select("conv_id", "node"))
    return tree, ends
