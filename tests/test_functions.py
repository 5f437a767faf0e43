"""Scalar edge cases: modifier slots, labels, calendar, quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepath.functions import (fiscal_month, fiscal_year, in_period, label_issue, label_name,
                                modifier_slots, month_name, strip_quotes)
from carepath.functions.labels import braced_id
from carepath.functions.modifiers import has_slot_token

MODIFIER_CASES = [
    ("95", ["95", None, None, None], True),
    ("25,GT,59,95", ["25", "GT", "59", "95"], True),
    ("95,95", ["95", "95", None, None], True),
    ("195", ["195", None, None, None], False),
    ("25.95", ["25", "95", None, None], True),
    ("25,,95", ["25", None, "95", None], True),
    ("25, 95", ["25", " 95", None, None], False),
    ("95 ,25", ["95 ", "25", None, None], False),
    ("95,25,GT,59,XU", [None, None, None, None], False),
    (None, [None, None, None, None], False),
    ("", [None, None, None, None], False),
]


def test_modifier_slots(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in MODIFIER_CASES], "modifiers string")
    slots = modifier_slots(F.col("modifiers"))
    rows = df.select("modifiers", F.array(*slots).alias("s"),
                     has_slot_token(F.col("modifiers"), "95").alias("hit")).collect()
    got = {r["modifiers"]: (list(r["s"]), r["hit"]) for r in rows}
    for m, want_slots, want_hit in MODIFIER_CASES:
        assert got[m] == (want_slots, want_hit), m


LENIENT_CASES = [
    ("25, 95", ["25", "95", None, None], True),
    ("95 ,25", ["95", "25", None, None], True),
    ("95,25,GT,59,XU", ["95", "25", "GT", "59"], True),
    ("25,GT,59,XU,95", ["25", "GT", "59", "XU"], False),
    ("25, ,95", ["25", None, "95", None], True),
    (" 195", ["195", None, None, None], False),
    (None, [None, None, None, None], False),
]


def test_lenient_modifier_slots(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in LENIENT_CASES], "modifiers string")
    slots = modifier_slots(F.col("modifiers"), lenient=True)
    rows = df.select("modifiers", F.array(*slots).alias("s"),
                     has_slot_token(F.col("modifiers"), "95", lenient=True).alias("hit")).collect()
    got = {r["modifiers"]: (list(r["s"]), r["hit"]) for r in rows}
    for m, want_slots, want_hit in LENIENT_CASES:
        assert got[m] == (want_slots, want_hit), m


LABEL_CASES = [
    ("Plan A {100}", "100", "Plan A", None),
    ("Second, Inc. {0020}", "0020", "Second, Inc.", None),
    ("Tight{31}", "31", "Tigh", "no_space"),
    ("Blank {}", "", "Blank", "empty_id"),
    ("A {1} {2}", "1", "A", None),
    ("{41}", "41", None, "no_name"),
    ("Open {5", None, "Open", "unclosed"),
    ("No braces", None, None, "no_brace"),
    (None, None, None, None),
]


def test_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in LABEL_CASES], "label string")
    rows = df.select("label", braced_id(F.col("label")).alias("id"),
                     label_name(F.col("label")).alias("name"),
                     label_issue(F.col("label")).alias("issue")).collect()
    got = {r["label"]: (r["id"], r["name"], r["issue"]) for r in rows}
    for label, want_id, want_name, want_issue in LABEL_CASES:
        assert got[label] == (want_id, want_name, want_issue), label


def test_strict_labels_fail_on_malformed_and_pass_well_formed(spark):
    import pytest
    good = spark.createDataFrame([("Plan A {100}",), (None,)], "label string")
    rows = good.select(braced_id(F.col("label"), strict=True).alias("id"),
                       label_name(F.col("label"), strict=True).alias("name")).collect()
    assert sorted(rows, key=repr) == sorted([("100", "Plan A"), (None, None)], key=repr)
    for bad in ["Open {5", "{41}", "No braces"]:
        df = spark.createDataFrame([(bad,)], "label string")
        with pytest.raises(Exception, match="malformed label"):
            df.select(braced_id(F.col("label"), strict=True),
                      label_name(F.col("label"), strict=True)).collect()


CALENDAR_CASES = [
    (dt.datetime(2021, 6, 30, 23, 59, 59), "June", 2021, "12-Jun", False),
    (dt.datetime(2021, 7, 1, 0, 0, 0), "July", 2022, "01-Jul", True),
    (dt.datetime(2021, 12, 31, 12, 0, 0), "December", 2022, "06-Dec", True),
    (dt.datetime(2022, 1, 1, 0, 0, 0), "January", 2022, "07-Jan", True),
    (dt.datetime(2022, 5, 31, 0, 0, 0), "May", 2022, "11-May", True),
    (dt.datetime(2022, 5, 31, 8, 0, 0), "May", 2022, "11-May", False),
]


def test_calendar_and_period(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES], "ts timestamp_ntz")
    ts = F.col("ts")
    rows = df.select("ts", month_name(ts).alias("m"), fiscal_year(ts).alias("fy"),
                     fiscal_month(ts).alias("fm"),
                     in_period(ts, dt.date(2021, 7, 1), dt.date(2022, 5, 31)).alias("p")
                     ).orderBy("ts").collect()
    got = [(r["ts"], r["m"], r["fy"], r["fm"], r["p"]) for r in rows]
    assert got == sorted(CALENDAR_CASES)


def test_whole_end_day_option(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 5, 31, 8, 0, 0),)], "ts timestamp_ntz")
    row = df.select(in_period(F.col("ts"), dt.date(2021, 7, 1), dt.date(2022, 5, 31),
                              whole_end_day=True).alias("p")).first()
    assert row["p"] is True


def test_fiscal_year_starting_in_january(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 12, 1),)], "ts timestamp_ntz")
    row = df.select(fiscal_year(F.col("ts"), 1).alias("fy"),
                    fiscal_month(F.col("ts"), 1).alias("fm")).first()
    assert (row["fy"], row["fm"]) == (2021, "12-Dec")


def test_strip_quotes_is_idempotent_and_only_removes_quotes(spark):
    # Made-up list lines for the test.
    lines = [",'12',\"13\"", "  ,  ", "", "plain 14", "it's \"x\""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    once = df.select(strip_quotes(F.col("line")).alias("line"))
    twice = once.select(strip_quotes(F.col("line")).alias("line"))
    a = [r["line"] for r in once.collect()]
    b = [r["line"] for r in twice.collect()]
    assert a == b == [x.replace("'", "").replace('"', "") for x in lines]
