"""The previous-row operator against a brute-force pairing in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carepath.operators.sequence import previous_within_key


def _brute_force(rows):
    """For each (key, ts, id) row: the id and ts of the row before it in its key."""
    out = {}
    by_key = {}
    for k, ts, i in rows:
        by_key.setdefault(k, []).append((ts, i))
    for k, items in by_key.items():
        items.sort()
        for pos, (ts, i) in enumerate(items):
            before = items[pos - 1] if pos and k is not None else (None, None)
            out[(k, i)] = (ts, before[1], before[0])
    return out


def _rows(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2021, 1, 1)
    rows = []
    ids = iter(range(1, 10**6))
    # One hot key holding most rows, so it spans several range partitions.
    for _ in range(900):
        rows.append((7, base + dt.timedelta(days=rnd.randrange(400)), next(ids)))
    for k in range(1, 40):
        for _ in range(rnd.randrange(1, 6)):
            rows.append((k * 1000, base + dt.timedelta(days=rnd.randrange(400)), next(ids)))
    # Equal times inside one key: the id decides the order.
    same = base + dt.timedelta(days=3)
    rows += [(5, same, 999_001), (5, same, 999_000), (5, same, 999_002)]
    # Rows without a key never pair with each other.
    rows += [(None, base, 888_001), (None, base + dt.timedelta(days=1), 888_002)]
    rnd.shuffle(rows)
    return rows


def month():
    return F.trunc("ts", "month")


def test_previous_within_key_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint")
    for slices in (F.lit(0), month(), F.to_date("ts")):
        got = previous_within_key(df, "k", ["ts", "id"], ["id", "ts"], slices)
        assert got.columns == ["k", "ts", "id", "previous_id", "previous_ts"]
        result = {(r.k, r.id): (r.ts, r.previous_id, r.previous_ts) for r in got.collect()}
        assert len(result) == len(rows)
        assert result == _brute_force(rows)


def test_result_does_not_depend_on_shuffle_reuse(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = previous_within_key(df, "k", ["ts", "id"], ["id", "ts"], month()).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {(r.k, r.id): (r.ts, r.previous_id, r.previous_ts) for r in got} == _brute_force(rows)


def test_empty_input_and_single_row(spark):
    empty = spark.createDataFrame([], "k bigint, ts timestamp_ntz, id bigint")
    assert previous_within_key(empty, "k", ["ts", "id"], ["id"], month()).count() == 0
    one = spark.createDataFrame([(1, dt.datetime(2022, 1, 1), 9)], "k bigint, ts timestamp_ntz, id bigint")
    r = previous_within_key(one, "k", ["ts", "id"], ["id"], month()).collect()
    assert [(x.k, x.id, x.previous_id) for x in r] == [(1, 9, None)]
