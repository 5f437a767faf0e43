"""Accounts with several headers count once, by rows worked out by hand."""

from decimal import Decimal

from carepath import jobs
from carepath.plans import audits
from carepath.sources.tables import Tables
from support import data_dir


def test_first_header_of_an_account_counts(spark):
    # Made-up payment rows: account 1 has two headers that tie on the row key, account 2 a smaller encounter on its second row.
    extract = jobs.extracts_of(Tables(spark, data_dir("sf0.001")))[1]
    names = ["account_id", "encounter_id", "dept_id", "primary_encounter_id", "fiscal_year", "clinic_group", "total_charges"]
    rows = [(1, 10, "d", 7, 2022, "a", Decimal(5)), (1, 10, "d", 6, 2022, "a", Decimal(3)), (2, 9, "d", 1, 2022, "b", Decimal(1)),
            (2, 8, "d", 9, 2022, "a", Decimal(20)), (3, None, None, None, 2021, None, Decimal(100)), (3, 1, None, None, 2022, "a", Decimal(9))]
    given = spark.createDataFrame(rows, extract.select(names).schema)
    payments = given.select(*[given[c] if c in names else jobs.ex.F.lit(None).cast(extract.schema[c].dataType).alias(c) for c in extract.columns])
    got = {(r["fiscal_year"], r["clinic_group"]): (r["accounts"], r["total_charges"]) for r in audits.payment_summary(payments).collect()}
    assert got == {(2022, "a"): (2, 23), (2021, None): (1, 100)}
