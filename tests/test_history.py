"""Past states of the encounter extract, on the sample tables and on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath import jobs
from carepath.plans import history
from carepath.plans.loads_sql import ARRIVAL_COUNT_DRIFT_SQL
from carepath.sources.sinks import read_partitions, staging
from carepath.sources.tables import Tables
from support import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_past_day_gives_that_days_extract(spark, folder, tmp_path):
    states = jobs.encounter_extract_history(spark, data_dir(folder)).cache()
    tables = Tables(spark, data_dir(folder))
    for time in ("2021-12-01 00:00:00", "2022-06-23 00:00:00", "2030-01-01 00:00:00"):
        arrived = [t.filter(F.col("loaded_at") <= history.moment(time)) for t in (tables.encounters, tables.charge_lines)]
        flags = jobs.th.account_telehealth_flags(arrived[1], tables.rules)
        extract = jobs.ex.encounter_extract(arrived[0], tables.clinic_groups, tables.fqhc_sites, flags, tables.rules)
        assert history.extract_at(states, time).columns == extract.columns
        assert rows_of_spark(history.extract_at(states, time)) == rows_of_spark(extract)
    keys = [c for c in states.columns if c not in ("valid_to", "telehealth_modifier", "telehealth_procedure")]
    assert states.select(keys).distinct().count() == states.count()


def test_flags_start_new_spans(spark):
    """Encounters and charge lines made up for the test: (account, day) and (account, day, modifier, procedure)."""
    tables = Tables(spark, data_dir("sf0.001"))
    rules, visit = tables.rules, tables.encounters.filter("visit_type_id is not null").limit(1)

    def at(day):
        return dt.datetime(2022, 1, day)

    arrivals = spark.createDataFrame([(1, at(5)), (1, at(3)), (2, at(5)), (3, at(5)), (None, at(5))], "account_id long, loaded_at timestamp_ntz")
    encounters = visit.drop("account_id", "loaded_at").withColumn("admit_ts", F.lit(at(1)).cast("timestamp_ntz")).crossJoin(arrivals)
    lines = spark.createDataFrame([(1, at(4), "95", None), (1, at(9), "95", None), (1, at(7), None, "99441"), (2, at(5), "95", "99442"), (3, at(6), "195", "x")],
                                  "account_id long, loaded_at timestamp_ntz, modifiers string, hcpcs_code string")
    found = history.encounter_extract_history(encounters, lines, tables.clinic_groups, tables.fqhc_sites, rules)
    spans = {(r["account_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["telehealth_modifier"], r["telehealth_procedure"])
             for r in found.collect()}
    assert spans == {(1, 3, 4, None, None), (1, 4, 7, "Y", None), (1, 7, None, "Y", "Y"), (2, 5, None, "Y", "Y"),
                     (3, 5, None, None, None), (None, 5, None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_changed_months_are_written_again(spark, folder, tmp_path):
    root, day1, day2 = str(tmp_path / "export"), "2022-06-10 00:00:00", "2022-06-24 00:00:00"
    states = jobs.encounter_extract_history(spark, data_dir(folder)).cache()
    assert all(r["rewritten"] and r["rows_before"] == 0 for r in history.refresh_months(states, root, None, day1).collect())
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "export" / "versions").rglob("*.parquet")}
    months = history.refresh_months(states, root, day1, day2).collect()
    published = read_partitions(spark, root, "month")
    assert rows_of_spark(published.drop("month")) == rows_of_spark(history.extract_at(states, day2))
    old, new = ({} for _ in range(2))
    for day, groups in ((day1, old), (day2, new)):
        for row, n in rows_of_spark(history.extract_at(states, day)).items():
            groups.setdefault(row[2][:7], {})[row] = n
    assert {str(r["month"])[:7]: (r["rows_before"], r["rows_after"], r["rewritten"]) for r in months} == {
        m: (sum(old.get(m, {}).values()), sum(own.values()), old.get(m) != own) for m, own in new.items()}
    assert before == {p: p.stat().st_mtime_ns for p in before}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sizes_at_two_days(spark, folder):
    assert_same_rows(jobs.arrival_count_drift(spark, data_dir(folder)), duck(data_dir(folder)), ARRIVAL_COUNT_DRIFT_SQL)


def test_staged_tables_go_also_after_a_failure(spark):
    with staging(spark, "kept_for_a_while") as stage:
        folder = stage(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
    with pytest.raises(ZeroDivisionError), staging(spark, "failing") as stage:
        failed = stage(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
        raise ZeroDivisionError
    import os
    assert folder != failed and not os.path.exists(folder) and not os.path.exists(failed)
