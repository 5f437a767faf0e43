"""Pipeline behaviour on small hand-built rows and invariants on samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepath import jobs
from carepath.operators import priority as prio
from carepath.operators import telehealth as th
from carepath.plans import extracts as ex
from carepath.rules import Rules
from carepath.sources.schemas import CLINIC_GROUPS, ENCOUNTERS
from support import data_dir

RULES = Rules(
    telehealth_visit_types=("16", "17", "18"),
    lab_depts=("0", "7", "26"), aid_depts=("1", "10"),
    priority1_service_lines=("01_Community", "02_Hospital", "03_Specialty", "04_Integrated"),
)


def _encounters(spark, rows):
    full = [(a, e, dt.datetime(2020, 1, 1), None, None, d, f"Dept {d}", et, None, v,
             f"Visit {v}", "2", "Completed", dt.datetime(2020, 1, 2))
            for a, e, d, v, et in rows]
    return spark.createDataFrame(full, ENCOUNTERS)


def _groups(spark):
    lines = {0: "01_Community", 1: "02_Hospital", 2: "03_Specialty", 3: "04_Integrated",
             4: "05_Other"}
    rows = [(str(n), f"Group {n % 4}", lines.get(n % 6)) for n in range(25)]
    return spark.createDataFrame(rows, CLINIC_GROUPS)


def _tiers(spark):
    rows = ([(str(i), 1) for i in range(0, 16)] + [(str(i), 2) for i in range(16, 38)]
            + [(str(i), 3) for i in range(38, 41)] + [(str(i), 4) for i in range(41, 43)])
    return spark.createDataFrame(rows, "visit_type_id string, visit_priority int")


def test_priority_chain(spark):
    rows = [(1, 11, "2", "1", "101"), (1, 12, "0", "20", "101"),
            (2, 21, "2", "1", "101"), (2, 21, "2", "1", "70"),
            (3, 31, "28", "44", "101"),
            (None, 41, "1", "38", "101"), (None, 51, "4", "41", "101")]
    completed = prio.completed_encounters(_encounters(spark, rows), _groups(spark),
                                          _tiers(spark), RULES)
    got = {(r["account_id"], r["encounter_id"], r["enc_type_code"]):
           (r["n_encounters"], r["n_depts"], r["dept_priority"], r["visit_priority"])
           for r in completed.collect()}
    assert got == {
        (1, 11, "101"): (2, 1, 1, 1), (1, 12, "101"): (2, 1, 2, 2),
        (2, 21, "101"): (2, 2, 1, 1), (2, 21, "70"): (2, 2, 1, 1),
        (3, 31, "101"): (1, 1, 3, None),
        (None, 41, "101"): (2, 1, 3, 3), (None, 51, "101"): (2, 1, 3, 4),
    }
    scored = {(r["account_id"], r["encounter_id"], r["enc_type_code"]):
              (r["score"], r["top_priority"])
              for r in prio.scored_encounters(completed).collect()}
    assert scored == {
        (1, 11, "101"): (2, 2), (1, 12, "101"): (4, 2),
        (2, 21, "101"): (4, 4), (2, 21, "70"): (4, 4),
        (3, 31, "101"): (None, None),
    }


def test_flags_keep_row_count(spark):
    folder = data_dir("odd")
    t = jobs._tables(spark, folder)
    period = ex.period_accounts(t.accounts, t.rules)
    flags = th.account_telehealth_flags(t.charge_lines, t.rules)
    flagged = th.attach_billing_flags(period, flags, key="account_id")
    assert flagged.count() == period.count()


def test_histogram_buckets_sum_to_accounts(spark):
    folder = data_dir("odd")
    t = jobs._tables(spark, folder)
    row = jobs.encounters_per_account(spark, folder).first()
    buckets = sum(v for v in row.asDict().values())
    accounts = (t.encounters.filter((F.col("appt_status_code") == "2")
                                    & F.col("account_id").isNotNull()
                                    & F.col("encounter_id").isNotNull())
                .select("account_id").distinct().count())
    assert buckets == accounts


def test_histogram_of_empty_input_is_one_null_row(spark):
    empty = spark.createDataFrame([], ENCOUNTERS)
    rows = ex.encounters_per_account(empty, RULES).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_prioritized_drops_exactly_the_null_account_rows(spark):
    folder = data_dir("odd")
    t = jobs._tables(spark, folder)
    completed = jobs._completed(t)
    prioritized = prio.prioritized_encounters(completed)
    nulls = completed.filter(F.col("account_id").isNull()).count()
    assert completed.count() - prioritized.count() == nulls


def test_payment_extract_keeps_every_period_account(spark):
    folder = data_dir("odd")
    t = jobs._tables(spark, folder)
    period = ex.period_accounts(t.accounts, t.rules)
    payment = jobs.payment_extract(spark, folder)
    assert payment.count() >= period.count()
    assert payment.select("account_id").distinct().count() == \
        period.select("account_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    t = jobs._tables(spark, folder)
    tiers = prio.visit_tiers(prio.load_priority_list(t.priority_list_lines))
    a = prio.completed_encounters(t.encounters, t.clinic_groups, tiers, t.rules)
    b = prio.completed_encounters(t.encounters.repartition(7, "dept_id"), t.clinic_groups,
                                  tiers, t.rules)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_empty_inputs_work(spark):
    empty = spark.createDataFrame([], ENCOUNTERS)
    tiers = _tiers(spark)
    assert prio.completed_encounters(empty, _groups(spark), tiers, RULES).count() == 0


def test_lenient_modifier_flags_extend_the_default_ones(spark):
    t = jobs._tables(spark, data_dir("odd"))
    default = th.account_telehealth_flags(t.charge_lines, t.rules).filter("by_modifier")
    lenient = th.account_telehealth_flags(t.charge_lines, t.rules, lenient=True) \
        .filter("by_modifier")
    assert default.select("account_id").subtract(lenient.select("account_id")).count() == 0
    lines = th.telehealth_modifier_lines(t.charge_lines, t.rules, lenient=True)
    assert lines.filter(F.col("modifier_1").isNull() & F.col("modifier_2").isNull()
                        & F.col("modifier_3").isNull() & F.col("modifier_4").isNull()).count() == 0


def test_strict_labels_fail_only_when_a_label_is_malformed(spark):
    from carepath.functions.labels import label_issue
    folder = data_dir("odd")
    t = jobs._tables(spark, folder)
    period = ex.period_accounts(t.accounts, t.rules)
    cols = ["fin_class", "payor1", "payor2", "payor3", "payor4"]
    issues = period.select(*[label_issue(F.col(c)).alias(c) for c in cols])
    hard = ["no_brace", "no_name", "unclosed"]
    any_hard = None
    for c in cols:
        test = F.col(c).isin(hard)
        any_hard = test if any_hard is None else any_hard | test
    malformed = issues.filter(any_hard).count()
    prioritized = prio.prioritized_encounters(jobs._completed(t))
    flags = th.account_telehealth_flags(t.charge_lines, t.rules)
    strict = ex.payment_extract(period, prioritized, flags, t.rules, strict_labels=True)
    if malformed:
        import pytest
        with pytest.raises(Exception, match="malformed label"):
            strict.write.format("noop").mode("overwrite").save()
    else:
        strict.write.format("noop").mode("overwrite").save()
