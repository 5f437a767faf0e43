"""Work is dealt out by the size of the tables, not by the session's number of shuffle partitions."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carepath.plans import analytics, families, history, ingest, reports
from carepath.plans.incremental import append_new_rows, read_grown
from carepath.rules import Rules
from carepath.session import new_run_dir
from carepath.sources import arranged
from carepath.sources.schemas import ACCOUNTS, CLINIC_GROUPS, ENCOUNTERS, FQHC_SITES
from carepath.sources.tables import Tables
from carepath.streaming import jobs
from support import data_dir


@pytest.fixture
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _encounters(spark, rows):
    values = {"encounter_id": F.col("id"), "account_id": F.col("id"), "admit_ts": F.lit(dt.datetime(2022, 1, 1)),
              "loaded_at": F.lit(dt.datetime(2022, 1, 2))}
    return spark.range(rows).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENCOUNTERS.fields]).cache()


def test_large_encounter_tables_are_curated_by_more_tasks(spark, one_partition):
    curated = ingest.curate_encounters(_encounters(spark, 600_000)).curated
    assert curated.rdd.getNumPartitions() == 3 and curated.count() == 600_000


def test_first_arrivals_of_large_tables_are_found_by_more_tasks(spark, one_partition):
    staged = []

    def stage(df, name):
        staged.append(df.rdd.getNumPartitions())
        return df

    history.arrival_count_drift(_encounters(spark, 600_000), spark.createDataFrame([], CLINIC_GROUPS),
                                spark.createDataFrame([], FQHC_SITES), Rules(), "2022-01-01", "2022-01-03", stage)
    assert staged == [3]


def _arrived(spark, rows):
    """A stream of completed encounters, and the folder for a job's output."""
    run = new_run_dir(spark, "arrived")
    _encounters(spark, rows).withColumn("appt_status_code", F.lit("2")).write.parquet(f"{run}/landing")
    return jobs.arrival_stream(spark, f"{run}/landing", ENCOUNTERS, files_per_batch=100), f"{run}/out"


def test_encounters_of_many_accounts_are_counted_by_more_tasks(spark, one_partition):
    stream, out = _arrived(spark, 600_000)
    counts = jobs.account_encounter_counts(stream, Rules(), out)
    assert counts.rdd.getNumPartitions() == 3 and counts.count() == 600_000


def test_encounters_of_one_large_month_are_counted_by_more_tasks(spark, one_partition):
    stream, out = _arrived(spark, 600_000)
    volume = jobs.monthly_volume(stream, Rules(), out)
    assert [tuple(r) for r in volume.collect()] == [(None, dt.date(2022, 1, 1), 600_000, 0)]
    plan = volume._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(dept_id#\d+, month#\d+, encounter_id#\d+L, 3\)", plan)


def test_equal_rows_of_a_batch_are_added_once(spark):
    path, schema = f"{new_run_dir(spark, 'grown')}/table", "k long, v string, part int, at int"
    for rows in ([(1, None, 0, 5), (1, None, 0, 4), (2, "a", 0, 1)], [(1, None, 0, 3), (3, "b", 1, 7)]):
        append_new_rows(spark.createDataFrame(rows, schema), path, ["k", "v"], "part")
    got = sorted(map(tuple, read_grown(spark, path, schema).select("k", "v", "part", "at").collect()), key=repr)
    assert got == [(1, None, 0, 4), (2, "a", 0, 1), (3, "b", 1, 7)]


def test_larger_tables_are_arranged_in_more_account_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arranged, "ROWS_PER_BUCKET", 200)
    tables = Tables(spark, data_dir("sf0.001"))
    arranged.arrange_tables(tables, str(tmp_path / "tables"), "more_groups")
    details = {r["col_name"]: r["data_type"] for r in spark.sql("describe extended more_groups_encounters").collect()}
    largest = max(getattr(tables, name).count() for name in arranged.LARGE)
    assert int(details["Num Buckets"]) == -(-largest // 200) > arranged.LEAST_BUCKETS


def test_model_inputs_are_computed_once(spark):
    staged = []

    def stage(df, name):
        staged.append(name)
        return df.cache()

    accounts = Tables(spark, data_dir("sf0.001")).accounts
    risks = analytics.bad_debt_risk(accounts, stage)
    assert staged == ["features"]
    assert risks.count() == accounts.select("account_id").na.drop().distinct().count()


def test_things_are_moved_before_they_are_repeated_per_level(spark):
    t = Tables(spark, data_dir("sf0.001"))
    counts = reports.dashboard_drilldown(t.encounters, t.clinic_groups, t.accounts, t.rules, lambda df, name: df)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression [kind")


def test_only_links_between_patients_are_followed(spark, monkeypatch):
    followed, components = [], families.connected_components
    monkeypatch.setattr(families, "connected_components", lambda nodes, edges: followed.append(edges.count()) or components(nodes, edges))

    def groups(*rows):
        values = [dict(account_id=a, patient_mrn=mrn, mother_account_id=mother) for a, mrn, mother in rows]
        table = spark.createDataFrame([tuple(v.get(f.name) for f in ACCOUNTS.fields) for v in values], ACCOUNTS)
        return sorted(map(tuple, families.patient_account_groups(table).collect()))

    assert groups((1, "A", None), (2, "A", None), (3, None, None)) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    # 5 and 7 share B, 7 and 4 share C, and 9 is a daughter of 5; 8 names a mother that is no account.
    rows = [(5, "B", None), (7, "B", None), (7, "C", None), (4, "C", None), (9, None, 5), (8, "D", 99), (None, "B", 8)]
    assert groups(*rows) == [(4, 4, 4), (5, 4, 4), (7, 4, 4), (8, 8, 1), (9, 4, 4)]
    assert followed[0] == 0
