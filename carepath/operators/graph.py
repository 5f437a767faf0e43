"""Account links as graphs: chain roots and connected groups.

Both algorithms run as a short loop of joins over edge tables, each round
checkpointed to the shared work area so a lost executor never replays the
whole loop and the plan does not grow with the number of rounds.

* Chains (one outgoing link per account) are resolved by pointer jumping:
  every round each pointer skips to its target's pointer, so a chain of
  length d resolves in about log2(d) rounds.  Chains that never end lead
  into a cycle; a second pass finds the cycle accounts and their smallest
  member.
* Groups are connected components by minimum-label propagation with
  pointer jumping between rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a loop state and cut its lineage (reliable checkpoint)."""
    from carepath.session import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def jump_to_ends(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow single links (src -> dst) to the end of each chain.

    Returns (resolved, unresolved): resolved has (src, root, depth) for
    chains that end; unresolved holds the links of sources whose chain
    never ends (it enters a cycle).
    """
    srcs = links.select(F.col("src").alias("__s")).distinct()
    state = links.select("src", "dst", F.lit(1).alias("depth"))
    remaining = None
    while True:
        nxt = state.select(F.col("src").alias("__n_src"), F.col("dst").alias("__n_dst"),
                           F.col("depth").alias("__n_depth"))
        stepped = state.join(nxt, state["dst"] == nxt["__n_src"], "left").select(
            "src",
            F.coalesce("__n_dst", "dst").alias("dst"),
            (F.col("depth") + F.coalesce("__n_depth", F.lit(0))).alias("depth"))
        state = cut_lineage(stepped)
        open_rows = state.join(srcs, state["dst"] == srcs["__s"], "left_semi").count()
        if open_rows == 0 or open_rows == remaining:
            break
        remaining = open_rows
    ends = state.join(srcs, state["dst"] == srcs["__s"], "left_anti").select(
        "src", F.col("dst").alias("root"), "depth")
    stuck = state.join(srcs, state["dst"] == srcs["__s"], "left_semi").select("src")
    return ends, links.join(stuck, "src", "left_semi")


def resolve_cycles(links: DataFrame) -> DataFrame:
    """For links whose chains never end: (src, root, depth).

    root is the smallest account of the cycle the chain enters; depth is
    the number of links followed before an account repeats (tail length
    plus cycle length, less one).
    """
    n = links.count()
    if n == 0:
        return links.select("src", F.col("dst").alias("root"), F.lit(0).alias("depth"))
    rounds = max(1, math.ceil(math.log2(n)) + 1)
    state = links.select("src", "dst", F.col("dst").alias("low"))
    for _ in range(rounds):
        nxt = state.select(F.col("src").alias("__n_src"), F.col("dst").alias("__n_dst"),
                           F.col("low").alias("__n_low"))
        state = cut_lineage(state.join(nxt, state["dst"] == nxt["__n_src"]).select(
            "src", F.col("__n_dst").alias("dst"), F.least("low", "__n_low").alias("low")))
    # After at least n steps every pointer sits on a cycle, and every cycle
    # account is some pointer's target; a cycle account's window covers its
    # whole cycle, so its low value is the cycle's smallest account.
    on_cycle = state.select(F.col("dst").alias("c")).distinct()
    cycle_low = state.join(on_cycle, state["src"] == on_cycle["c"], "left_semi").select(
        F.col("src").alias("c"), F.col("low").alias("cycle_root"))
    sizes = cycle_low.groupBy("cycle_root").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_info = cycle_low.join(sizes, "cycle_root")
    tails = links.join(cycle_info, links["src"] == cycle_info["c"], "left_anti")
    tail_ends, _ = jump_to_ends(tails)
    tail_rows = (tail_ends.join(cycle_info, tail_ends["root"] == cycle_info["c"])
                 .select("src", F.col("cycle_root").alias("root"),
                         (F.col("depth") + F.col("cycle_len") - 1).alias("depth")))
    cycle_rows = cycle_info.select(F.col("c").alias("src"), F.col("cycle_root").alias("root"),
                                   (F.col("cycle_len") - 1).alias("depth"))
    return tail_rows.unionByName(cycle_rows)


def chain_roots(links: DataFrame) -> DataFrame:
    """(src, root, depth, cycle) for every source of a single-link graph."""
    links = cut_lineage(links)
    ends, stuck = jump_to_ends(links)
    cycles = resolve_cycles(cut_lineage(stuck))
    return (ends.withColumn("cycle", F.lit(False))
            .unionByName(cycles.withColumn("cycle", F.lit(True))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node id of its group.

    ``nodes`` has column ``id``; ``edges`` has ``a``, ``b`` (both nodes).
    Each round every node takes the smallest label among itself and its
    neighbours, then labels jump to their label's label; rounds stop when
    no label changes.
    """
    both = (edges.select("a", "b")
            .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())
    both = cut_lineage(both)
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    while True:
        offers = both.join(labels, both["b"] == labels["id"]).select(
            F.col("a").alias("id"), F.col("label"))
        proposed = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
        hop = proposed.select(F.col("id").alias("__h"), F.col("label").alias("__hl"))
        jumped = proposed.join(hop, proposed["label"] == hop["__h"], "left").select(
            "id", F.least("label", F.coalesce("__hl", "label")).alias("label"))
        jumped = cut_lineage(jumped)
        changed = (jumped.join(labels.select(F.col("id").alias("__o"),
                                             F.col("label").alias("__ol")),
                               F.col("id") == F.col("__o"))
                   .filter(F.col("label") != F.col("__ol")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("id").alias("node"), F.col("label").alias("component"))
