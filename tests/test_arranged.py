"""Extracts over tables arranged by month and account: the same rows from cheaper plans."""

import re

import pytest

from carepath import jobs
from carepath.sources.arranged import CO_LOCATED, arrange_tables, table_sizes
from carepath.sources.tables import Tables
from support import data_dir, rows_of_spark


@pytest.fixture
def settings(spark):
    """Lookups are small enough to broadcast, the large tables of the sample are not."""
    changed = CO_LOCATED | {"spark.sql.autoBroadcastJoinThreshold": "20000", "spark.sql.adaptive.autoBroadcastJoinThreshold": "20000"}
    before = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extracts_over_arranged_tables(spark, settings, tmp_path, folder):
    plain = Tables(spark, data_dir(folder))
    arranged = arrange_tables(plain, str(tmp_path / "tables"), f"arranged_{folder.replace('.', '_')}", buckets=4)
    encounters, payments = jobs.extracts_of(arranged)
    for extract in (encounters, payments):
        assert re.search(r"PartitionFilters: \[[^]]*admit_month", plan_of(extract))
    # Only the tiers of visit types are dealt out anew.
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_of(payments))
    assert not [k for k in keys if "account_id" in k], keys
    for extract, same in zip((encounters, payments), jobs.extracts_of(plain), strict=True):
        assert extract.columns == same.columns and rows_of_spark(extract) == rows_of_spark(same)
    sizes = {r["table"]: r["rows"] for r in table_sizes(arranged).collect()}
    assert sizes == {name: getattr(plain, name).count() for name in sizes}
