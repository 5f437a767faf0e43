"""Vector search and vector duplicates against brute force."""

import numpy as np

from carepath.llm import embedding_dedup, topk

ODD = [None, [], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [0.0] * 4, [1.0, 2.0]]


def test_exact_search(spark, monkeypatch):
    for name, value in (("QUERY_BLOCK", 16), ("CANDIDATE_BLOCK", 100), ("FIRST_STEP", 8)):
        monkeypatch.setattr(topk, name, value)
    x = np.random.default_rng(1).integers(-5, 6, (300, 4))
    x[100:130] = x[0]
    rows = [(i, [int(v) for v in row], i % 10 == 0) for i, row in enumerate(x)] + [(None, [9, 9, 9, 9], None), (301, [1, 2], True)]
    found = topk.search(spark.createDataFrame(rows, "vec_id long, vector array<bigint>, is_query boolean"), 5).collect()
    every = np.vstack((x, [[9, 9, 9, 9]]))
    for q in range(0, 300, 10):
        scores = every @ x[q]
        best = [i for i in np.lexsort((np.arange(301), -scores)) if i != q][:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(n + 1, None if i == 300 else i, scores[i]) for n, i in enumerate(best)]
    assert not [r for r in found if r["query_id"] == 301]


def test_linked_vectors(spark, monkeypatch):
    for name, value in (("INTERVAL", 32), ("LEAF", 8)):
        monkeypatch.setattr(embedding_dedup, name, value)
    random = np.random.default_rng(2)
    x = np.repeat(random.normal(size=(40, 4)), 5, 0) + random.normal(0, 0.15, (200, 4))
    x[50:60] = x[50]
    label = np.arange(200) // 5 % 3
    rows = [(i, [float(v) for v in row], int(k)) for i, (row, k) in enumerate(zip(x, label, strict=True))]
    rows += [(200 + i, v, 1) for i, v in enumerate(ODD)] + [(206, rows[0][1], None)]
    found = embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, vector array<double>, label int"), 0.93).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(200)
    for _ in range(200):
        root = np.where(near, root, 200).min(1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    assert got == {i: (near[i].sum() - 1, root[i], root[i] == i) for i in range(200)} | {
        i: (0, i, True) for i in range(200, 207)}
