"""Exact top-k search by inner product over whole-number vectors.

Every vector is stored with its distances to a fixed set of pivots.  For a query
q and a candidate x, each pivot p gives |d(q, p) - d(x, p)| <= d(q, x), and the
largest of these lower bounds turns into an upper bound of the inner product,
(|q|^2 + |x|^2 - d(q, x)^2) / 2.  Candidates are evaluated in the order of that
bound, in steps, until the next bound lies below the k-th best score found: what
is left can't be among the k best.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group: a task holds two blocks, and returns at most k rows per
query.  The best k of those are the answer.

Defined cases: vectors that are null, empty or hold null or non-finite
components take no part; vectors are only compared with those of equal length;
ties go to the smaller id, null last; a query never finds its own row, but
finds equal rows; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.staging import staged
from carepath.llm.vectors import matrix

PIVOTS = 16
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384
STRIP = 64           # queries handled together
FIRST_STEP = 256     # candidates evaluated first; each further step is 8 times larger
SLACK = 1e-3         # rounding of the distances, far below the spacing of whole scores
FOUND = "query_row long, query_id long, vec_id long, row long, score long"


def _exact_type(a: np.ndarray, b: np.ndarray) -> str:
    """The fastest type in which all partial sums of the inner products are exact."""
    top = np.sqrt((a ** 2).sum(1).max() * (b ** 2).sum(1).max())
    return "float32" if top < 2 ** 23 else "float64" if top < 2 ** 52 else "int64"


def _bounds(q: pd.DataFrame, x: pd.DataFrame) -> np.ndarray:
    """Upper bounds of the inner products of queries (rows) and candidates."""
    a, b = matrix(q["pivots"], "float32"), matrix(x["pivots"], "float32").T.copy()
    apart = np.abs(a[:, :1] - b[:1])
    for p in range(1, a.shape[1]):
        np.maximum(apart, np.abs(a[:, p:p + 1] - b[p:p + 1]), out=apart)
    apart = np.maximum(apart * (1 - 1e-6) - SLACK, 0)
    return (q["norm"].to_numpy()[:, None] + x["norm"].to_numpy()[None] - apart.astype("float64") ** 2) / 2


def _best(at: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores; candidates are numbered so that ties go to the smaller."""
    if len(at) > k:
        top = scores >= np.partition(scores, -k)[-k]
        at, scores = at[top], scores[top]
    order = np.lexsort((at, -scores))[:k]
    return at[order], scores[order]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of the candidates for each query: rows of FOUND."""
    candidates = candidates.sort_values(["vec_id", "row"], na_position="last")
    x = matrix(candidates["vector"])
    kind = _exact_type(matrix(queries["vector"]), x)
    x, rows, ids = x.astype(kind), candidates["row"].to_numpy(), candidates["vec_id"].array
    found = []
    for start in range(0, len(queries), STRIP):
        strip = queries.iloc[start:start + STRIP]
        bounds, vectors = _bounds(strip, candidates), matrix(strip["vector"]).astype(kind)
        for row, query_id, q, bound in zip(strip["row"], strip["vec_id"], vectors, bounds, strict=True):
            waiting, step = np.flatnonzero(rows != row), FIRST_STEP
            at, scores = np.empty(0, np.int64), np.empty(0, kind)
            while len(waiting):
                if step < len(waiting):
                    waiting = waiting[np.argpartition(-bound[waiting], step)]
                now, waiting = waiting[:step], waiting[step:]
                own = x[now] @ q if len(now) * 4 < len(x) else (x @ q)[now]
                at, scores = _best(np.append(at, now), np.append(scores, own), k)
                if len(at) == k:
                    waiting = waiting[bound[waiting] >= scores[-1]]
                step *= 8
            found.append(pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[at],
                                       "row": rows[at], "score": scores.astype("int64")}))
    return pd.concat(found)


def with_pivots(vectors: DataFrame) -> DataFrame:
    """Add ``norm`` (squared length) and ``pivots`` (distances to the pivots).

    The pivots are a few of the vectors, picked by a hash.  For vectors of another
    length they are cut or padded with zeros, which makes points of that space.
    """
    chosen = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    chosen = [np.array(r["vector"], "float64") for r in chosen]

    def measure(batches):
        for batch in batches:
            for _, own in batch.groupby(batch["vector"].map(len)):
                x = matrix(own["vector"])
                size = x.shape[1]
                points = [np.pad(p[:size], (0, max(0, size - len(p)))) for p in chosen]
                away = np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in points], 1)
                yield own.assign(norm=(x ** 2).sum(1), pivots=list(away))

    return vectors.mapInPandas(measure, "row long, vec_id long, is_query boolean, vector array<bigint>, "
                                        "norm double, pivots array<double>")


def _blocks(n: int, size: int) -> int:
    return max(1, math.ceil(n / size))


def search(vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best.

    ``vectors`` has ``vec_id``, ``vector`` (whole numbers) and ``is_query``.
    """
    rows = staged(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                                 F.coalesce("is_query", F.lit(False)).alias("is_query"), "vector"), "search_rows")
    table = staged(with_pivots(rows), "search_pivots")
    n, n_queries = table.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1))).first()
    query_blocks, candidate_blocks = _blocks(n_queries, QUERY_BLOCK), _blocks(n, CANDIDATE_BLOCK)
    table = table.withColumn("length", F.size("vector"))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    keys = ["length", "query_block", "candidate_block"]
    queries = dealt(table.filter("is_query"), "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = dealt(table, "candidate_block", candidate_blocks, "query_block", query_blocks)

    def both(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        return search_block(q, x, k)

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(both, FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
