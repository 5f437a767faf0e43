"""Graph, sampling and approximate queries against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from carepath import jobs
from carepath.operators.graph import chain_roots, connected_components
from carepath.operators.sampling import stratified_sample
from carepath.plans import analytics as an
from carepath.plans import families as fam
from support import data_dir


def brute_chain(links):
    out = {}
    for start in links:
        seen, cur, depth = {start}, start, 0
        cycle = False
        while cur in links:
            nxt = links[cur]
            if nxt in seen:
                cycle = True
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        if cycle:
            ring, x = [nxt], links[nxt]
            while x != nxt:
                ring.append(x)
                x = links[x]
            out[start] = (min(ring), depth, True)
        else:
            out[start] = (cur, depth, False)
    return out


def test_chain_roots_with_cycles(spark):
    # Made-up links: chains, a 2-cycle, a 3-cycle with a tail, a self-pointing pair.
    links = {1: 2, 2: 3, 3: 4, 10: 11, 11: 10, 20: 21, 21: 22, 22: 23, 23: 21, 30: 20,
             40: 41, 50: 40, 60: 61}
    df = spark.createDataFrame(list(links.items()), "src long, dst long")
    got = {r["src"]: (r["root"], r["depth"], r["cycle"]) for r in chain_roots(df).collect()}
    assert got == brute_chain(links)


def test_mother_account_roots_on_sample(spark):
    folder = data_dir("odd")
    acc = jobs._tables(spark, folder).accounts
    pairs = (acc.filter(F.col("account_id").isNotNull() & F.col("mother_account_id").isNotNull()
                        & (F.col("account_id") != F.col("mother_account_id")))
             .groupBy("account_id").agg(F.min("mother_account_id").alias("m")).collect())
    links = {r["account_id"]: r["m"] for r in pairs}
    got = {r["account_id"]: (r["root_account_id"], r["depth"], r["cycle"])
           for r in fam.mother_account_roots(acc).collect()}
    assert got == brute_chain(links)


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_small(spark):
    nodes = list(range(1, 13))
    edges = [(1, 2), (2, 3), (5, 4), (6, 7), (7, 8), (8, 6), (12, 11)]
    n = spark.createDataFrame([(x,) for x in nodes], "id long")
    e = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(n, e).collect()}
    want = brute_components(nodes, edges)
    assert got == {k: v[0] for k, v in want.items()}


def test_patient_account_groups_on_sample(spark):
    folder = data_dir("odd")
    rows = (jobs._tables(spark, folder).accounts
            .select("account_id", "patient_mrn", "mother_account_id").collect())
    nodes = sorted({r["account_id"] for r in rows if r["account_id"] is not None})
    node_set = set(nodes)
    by_mrn = defaultdict(list)
    edges = []
    for r in rows:
        if r["account_id"] is None:
            continue
        if r["patient_mrn"] is not None:
            by_mrn[r["patient_mrn"]].append(r["account_id"])
        if r["mother_account_id"] in node_set:
            edges.append((r["account_id"], r["mother_account_id"]))
    for accts in by_mrn.values():
        edges += [(accts[0], a) for a in accts[1:]]
    want = brute_components(nodes, edges)
    got = {r["account_id"]: (r["group_id"], r["group_size"])
           for r in jobs.patient_account_groups(spark, folder).collect()}
    assert got == want


def test_stratified_sample_sizes_and_determinism(spark):
    rows = [(i, "big") for i in range(500)] + [(1000 + i, "small") for i in range(5)] + \
           [(2000 + i, None) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, g string")
    a = stratified_sample(df, "g", 20, seed=3)
    b = stratified_sample(df, "g", 20, seed=3)
    counts = {r["g"]: r["n"] for r in a.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert counts == {"big": 20, "small": 5, None: 20}
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    sizes = {r["g"]: r["stratum_rows"] for r in a.select("g", "stratum_rows").distinct().collect()}
    assert sizes == {"big": 500, "small": 5, None: 30}


def test_stratified_sample_does_not_depend_on_partitions(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    samples = [{r["id"] for r in stratified_sample(df.repartition(n), "g", 20, seed=3).collect()} for n in (5, 8)]
    assert samples[0] == samples[1] and len(samples[0]) == 60


def test_stratified_sample_is_roughly_uniform(spark):
    df = spark.createDataFrame([(i, "s") for i in range(100)], "id long, g string")
    hits = defaultdict(int)
    for seed in range(30):
        for r in stratified_sample(df, "g", 20, seed=seed).select("id").collect():
            hits[r["id"]] += 1
    low = sum(hits[i] for i in range(50))
    high = sum(hits[i] for i in range(50, 100))
    assert abs(low - high) < 0.25 * (low + high)


def test_approx_patients_within_tolerance(spark):
    folder = data_dir("sf0.01")
    acc = jobs._tables(spark, folder).accounts
    got = {r["month"]: (r["patients"], r["accounts"])
           for r in an.approx_patients_by_month(acc).collect()}
    exact = (acc.filter(F.col("admit_ts").isNotNull())
             .groupBy(F.trunc(F.to_date("admit_ts"), "month").alias("month"))
             .agg(F.count_distinct("patient_mrn").alias("p"),
                  F.count_distinct("account_id").alias("a")).collect())
    for r in exact:
        p, a = got[r["month"]]
        assert abs(p - r["p"]) <= max(1, 0.05 * r["p"])
        assert abs(a - r["a"]) <= max(1, 0.05 * r["a"])


def test_charge_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = (jobs._tables(spark, folder).accounts.filter(F.col("account_id").isNotNull())
            .distinct().select("payor1", "total_charges").collect())
    from carepath.functions.labels import braced_id
    ids = spark.createDataFrame([(r["payor1"],) for r in rows], "payor1 string").select(
        braced_id(F.col("payor1")).alias("p")).collect()
    groups = defaultdict(list)
    for r, pid in zip(rows, ids):
        if r["total_charges"] is not None:
            groups[pid["p"]].append(r["total_charges"])
    got = {r["payor1_id"]: r for r in jobs.approx_charge_quantiles_by_payor(spark, folder).collect()}
    for pid, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[pid][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_visit_types_thresholds(spark):
    folder = data_dir("sf0.01")
    got = {(r["fiscal_year"], r["visit_type_id"]): r["rows"]
           for r in jobs.approx_top_visit_types(spark, folder).collect()}
    t = jobs._tables(spark, folder)
    rows = (t.encounters.filter((F.col("appt_status_code") == "2")
                                & F.col("visit_type_id").isNotNull() & F.col("admit_ts").isNotNull())
            .select((F.year("admit_ts") + (F.month("admit_ts") >= 7).cast("int")).alias("fy"),
                    "visit_type_id").groupBy("fy", "visit_type_id").count().collect())
    totals = defaultdict(int)
    for r in rows:
        totals[r["fy"]] += r["count"]
    for r in rows:
        key, n, total = (r["fy"], r["visit_type_id"]), r["count"], totals[r["fy"]]
        if n >= 0.01 * total:
            assert abs(got[key] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert key not in got


def test_equal_rows_are_drawn_one_by_one(spark):
    df = spark.createDataFrame([(i // 10, "a") for i in range(400)], "id int, g string")
    picked = [[r["id"] for r in stratified_sample(df, "g", 20, seed=seed).collect()] for seed in range(8)]
    assert all(len(ids) == 20 for ids in picked)
    # Ten copies each: drawn together, 20 rows would have two different ids.
    assert all(len(set(ids)) >= 8 for ids in picked)
