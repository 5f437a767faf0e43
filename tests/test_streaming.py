"""Streaming jobs over a few rows written out by hand, run again as more files land."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from carepath.rules import Rules
from carepath.session import work_dir
from carepath.sources.schemas import CHARGE_LINES, ENCOUNTERS
from carepath.streaming import jobs


def _day(day):
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=day - 1)


def _encounter(account, encounter, admitted, arrived, status="2"):
    values = dict(account_id=account, encounter_id=encounter, admit_ts=_day(admitted), loaded_at=_day(arrived),
                  dept_id="7", appt_status_code=status)
    return tuple(values.get(f.name) for f in ENCOUNTERS.fields)


def _line(tx, day, amount, arrived):
    values = dict(tx_id=tx, service_date=_day(day).date(), charge_amount=Decimal(amount), loaded_at=_day(arrived))
    return tuple(values.get(f.name) for f in CHARGE_LINES.fields)


def _after_each_file(spark, schema, files, job):
    """The job's sorted result after each file, and once more when nothing is new."""
    root = f"{work_dir(spark)}/tests/stream-{uuid.uuid4().hex}"
    results = []
    for rows in [*files, None]:
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        result = job(jobs.arrival_stream(spark, f"{root}/landing", schema), f"{root}/out")
        results.append(sorted(map(tuple, result.collect()), key=repr))
    assert results[-1] == results[-2]
    return results[:-1]


ARRIVALS = [
    [_encounter(1, 10, 1, 3), _encounter(1, 10, 1, 2), _encounter(None, 11, 1, 2), _encounter(1, 12, 1, 2, "3")],
    [_encounter(1, 10, 1, 5), _encounter(1, 13, 2, 40), _encounter(1, 13, 2, 40), _encounter(2, None, 1, 5)]]


def test_encounters_are_appended_once_with_their_earliest_arrival(spark):
    first, second = _after_each_file(spark, ENCOUNTERS, ARRIVALS, jobs.deduplicated_encounters)
    want = [_encounter(1, 10, 1, 2), _encounter(None, 11, 1, 2), _encounter(1, 12, 1, 2, "3")]
    assert first == sorted(want, key=repr)
    assert second == sorted([*want, _encounter(1, 13, 2, 40)], key=repr)


def test_copies_do_not_count_again(spark):
    counts = _after_each_file(spark, ENCOUNTERS, ARRIVALS, lambda s, out: jobs.account_encounter_counts(s, Rules(), out))
    assert counts == [[(1, 1, _day(3))], [(1, 2, _day(40))]]


def test_late_rows_are_counted_apart(spark):
    volume = _after_each_file(spark, ENCOUNTERS, ARRIVALS, lambda s, out: jobs.monthly_volume(s, Rules(), out))
    january = dt.date(2022, 1, 1)
    assert volume == [[("7", january, 2, 0)], [("7", january, 2, 2)]]


def test_only_late_rows_are_kept_whole(spark):
    root, whole = f"{work_dir(spark)}/tests/late-{uuid.uuid4().hex}", [f.name for f in ENCOUNTERS.fields]
    spark.createDataFrame([_encounter(1, 10, 1, 3), _encounter(1, 13, 2, 40)], ENCOUNTERS).write.parquet(f"{root}/landing")
    jobs.monthly_volume(jobs.arrival_stream(spark, f"{root}/landing", ENCOUNTERS, 100), Rules(), f"{root}/out")
    kept = {late: [tuple(r) for r in spark.read.parquet(f"{root}/out/rows").filter(F.col("late") == late).select(whole).collect()]
            for late in (True, False)}
    on_time = {"encounter_id": 10, "dept_id": "7"}
    assert kept == {True: [_encounter(1, 13, 2, 40)], False: [tuple(on_time.get(c) for c in whole)]}


def test_a_transaction_is_charged_once(spark):
    files = [[_line(1, 1, "5.00", 2), _line(2, 1, "-1.50", 40)], [_line(1, 1, "5.00", 2), _line(3, 2, "2.00", 3)]]
    charges = _after_each_file(spark, CHARGE_LINES, files, jobs.daily_charges)
    first = (dt.date(2022, 1, 1), 2, Decimal("3.50"), 1)
    assert charges == [[first], [first, (dt.date(2022, 1, 2), 1, Decimal("2.00"), 0)]]
