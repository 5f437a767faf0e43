"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least c lie within eps = sqrt(2 - 2c) of each
other.  They are turned so that their principal directions come first, and
sorted by the grid cells (eps wide) of their leading coordinates.  The sorted
sequence is cut into intervals.  Two intervals are joined only if their boxes in
the leading coordinates come within eps; inside a task both are halved again and
again, and halves that are provably apart are skipped, until small pieces are
compared in full.  A rotation keeps all distances, so the directions may come
from a sample: it decides how much is skipped, never what is found.

Equal vectors are joined once and counted as often as they occur.  Linked pairs
are never listed: a pair of intervals returns for each vector its number of
links and one representative of those it hangs together with.

Defined cases: vectors that are null, zero or hold null or non-finite
components, or have no label, link with nothing and stay; vectors are only
compared within a label and with those of equal length; an empty table gives no
rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.staging import staged
from carepath.llm.vectors import matrix, usable
from carepath.operators.graph import connected_components

LEADING = 8        # principal coordinates used for cells and boxes
INTERVAL = 1024    # vectors in an interval of the sequence
LEAF = 128         # vectors compared in full
SAMPLE = 2000      # vectors that the principal directions are fitted on
ROUNDING = 1e-9

ORDERED = "node long, label string, length int, copies long, vector array<double>, lead array<double>, cells array<int>"
INTERVALS = ("id string, label string, length int, low array<double>, high array<double>, "
             "nodes array<bigint>, copies array<bigint>, vectors binary, leads binary")
LINKS = "node long, links long, root long"


def directions(sample: np.ndarray) -> np.ndarray:
    """Principal directions as columns, the widest first."""
    return np.linalg.eigh(np.atleast_2d(np.cov(sample.T)))[1][:, ::-1] if len(sample) > 1 else np.eye(sample.shape[1])


def _far(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether the boxes around two sets of points are more than eps apart."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return (gap ** 2).sum() > (eps + ROUNDING) ** 2


def join_intervals(a: dict, b: dict, cosine: float, same: bool) -> pd.DataFrame:
    """Links between the vectors of two intervals (or within one): rows of LINKS."""
    eps, n = np.sqrt(max(0.0, 2 - 2 * cosine)), len(a["nodes"])
    nodes, copies = np.append(a["nodes"], b["nodes"]), np.append(a["copies"], b["copies"])
    vectors, leads = np.concatenate((a["vectors"], b["vectors"])), np.concatenate((a["leads"], b["leads"]))
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    waiting, joined = [(0, n, 0 if same else n, n if same else len(nodes))], []
    while waiting:
        i, j, k, m = waiting.pop()
        if _far(leads[i:j], leads[k:m], eps):
            continue
        if max(j - i, m - k) > LEAF:
            u, v = (i + j) // 2, (k + m) // 2
            firsts = [(i, u), (u, j)] if j - i > LEAF else [(i, j)]
            seconds = [(k, v), (v, m)] if m - k > LEAF else [(k, m)]
            waiting += [(*p, *q) for p in firsts for q in seconds if not same or p[0] <= q[0]]
            continue
        near = vectors[i:j] @ vectors[k:m].T >= cosine
        if i == k:
            np.fill_diagonal(near, False)
        links[i:j] += near @ copies[k:m]
        if i != k:
            links[k:m] += copies[i:j] @ near
        if near.any():
            joined.append(np.argwhere(near) + (i, k))
    if joined:
        pairs = np.unique(np.concatenate(joined), axis=0)
        while (root[pairs[:, 0]] != root[pairs[:, 1]]).any():
            low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
            np.minimum.at(root, root[pairs[:, 0]], low)
            np.minimum.at(root, root[pairs[:, 1]], low)
            root = root[root]
    own = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[own], "links": links[own], "root": nodes[root[own]]})


def _cut_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted vectors as intervals, one row each, of one label and length."""
    from pyspark import TaskContext
    part, number, held = TaskContext.get().partitionId(), 0, None

    def row(own: pd.DataFrame) -> dict:
        leads = matrix(own["lead"])
        return {"id": f"{part}-{number}", "label": own["label"].iloc[0], "length": own["length"].iloc[0],
                "low": leads.min(0), "high": leads.max(0), "nodes": own["node"].to_numpy(),
                "copies": own["copies"].to_numpy(), "vectors": matrix(own["vector"]).tobytes(), "leads": leads.tobytes()}

    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        while len(held):
            kind = (held["label"] == held["label"].iloc[0]) & (held["length"] == held["length"].iloc[0])
            n = min(INTERVAL, len(held) if kind.all() else int((~kind).to_numpy().argmax()))
            if n == len(held) and n < INTERVAL:
                break
            yield pd.DataFrame([row(held.iloc[:n])])
            number, held = number + 1, held.iloc[n:]
    if held is not None and len(held):
        yield pd.DataFrame([row(held)])


def _in_grid_order(units: DataFrame, eps: float) -> DataFrame:
    """Intervals of the sequence of all vectors by label and grid cells."""
    sample = units.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()
    turns = {}
    for size in {len(r["vector"]) for r in sample}:
        turns[size] = directions(np.array([r["vector"] for r in sample if len(r["vector"]) == size]))[:, :LEADING]

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby("length"):
                x = matrix(own["vector"])
                lead = x @ turns.get(size, np.eye(size)[:, :LEADING])
                yield own.assign(lead=list(lead), cells=list(np.floor(lead / max(eps, ROUNDING)).astype("int32")))

    order = ["label", "length", "cells", "node"]
    turned = staged(units.mapInPandas(turn, ORDERED), "embedding_cells")
    return staged(turned.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInPandas(_cut_intervals, INTERVALS), "embedding_intervals")


def _near_intervals(intervals: DataFrame, eps: float) -> DataFrame:
    """Pairs of intervals that may hold links, each once, an interval with itself too.

    Intervals of one label meet by the cells of their first coordinate.
    """
    width = max(eps, ROUNDING)
    boxes = intervals.select("id", "label", "length", "low", "high")
    cell = lambda side, more: F.floor(F.get(side, F.lit(0)) / width) + more
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("low", 0), cell("high", 0))))
    right = boxes.select(F.col("id").alias("other"), "label", "length", F.col("low").alias("low2"),
                         F.col("high").alias("high2"), F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    gaps = F.zip_with(F.zip_with("low", "high2", lambda a, b: a - b), F.zip_with("low2", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda a, g: a + g * g)
    return (left.join(right, ["label", "length", "cell"]).filter(F.col("id") <= F.col("other"))
            .filter(apart <= (eps + ROUNDING) ** 2).select("id", "other").distinct())


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``vectors`` has ``vec_id``, ``vector`` and ``label``.
    """
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    vector = F.transform("vector", lambda x: x.cast("double"))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("label").cast("string").alias("label"), vector.alias("vector"))
    longest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & (longest > 0)
    # Dividing by the largest component first keeps the squares of very large or small ones finite.
    scaled = F.transform("vector", lambda x: x / longest)
    rows = rows.withColumn("vector", F.when(takes_part, scaled))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = staged(rows.withColumn("vector", F.transform("vector", lambda x: x / norm)), "embedding_rows")

    groups = staged(rows.filter("vector is not null").groupBy("label", "vector")
                    .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")), "embedding_groups")
    intervals = _in_grid_order(groups.select("node", "label", F.size("vector").alias("length"), "copies", "vector"), eps)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def side(row: dict, end: str) -> dict:
            vectors = np.frombuffer(row["vectors" + end]).reshape(-1, row["length"])
            return {"nodes": row["nodes" + end], "copies": row["copies" + end], "vectors": vectors,
                    "leads": np.frombuffer(row["leads" + end]).reshape(len(vectors), -1)}

        for batch in batches:
            for row in batch.to_dict("records"):
                yield join_intervals(side(row, ""), side(row, "2"), cosine, row["id"] == row["other"])

    payload = ["nodes", "copies", "vectors", "leads"]
    pairs = (_near_intervals(intervals, eps)
             .join(intervals.select("id", "length", *payload), "id")
             .join(intervals.select(F.col("id").alias("other"), *[F.col(c).alias(c + "2") for c in payload]), "other"))
    links = staged(pairs.mapInPandas(join, LINKS), "embedding_links")

    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b")).filter("a <> b").distinct()
    together = connected_components(linked.select(F.col("node").alias("id")), edges)
    groups = (groups.join(linked, "node", "left").join(together, "node", "left")
              .select("label", "vector", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    placed = staged(rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "row").alias("component")), "embedding_components")
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (placed.join(smallest, "component")
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
