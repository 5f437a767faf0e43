"""Physical plans: filters reach the scan, lookups are broadcast, no
Python evaluation, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from carepath import jobs
from carepath.sources.tables import Tables
from support import data_dir

PLAIN_JOBS = [
    "encounter_extract", "completed_encounters", "prioritized_encounters", "payment_extract",
    "encounters_per_account", "telehealth_modifier_lines", "visit_priority_catalog",
    "payment_summary", "combined_extract", "top_priority_encounter", "encounter_key_audit",
    "telehealth_share_by_fiscal_month", "monthly_volume_by_department", "days_between_visits",
    "charge_volume_by_procedure", "unmatched_period_accounts", "stage_counts",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_extract_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.extracts_of(Tables(spark, data_dir("sf0.001")))[0])
    scan = [block for block in text.split("\n\n") if "encounters.parquet" in block][0]
    assert "GreaterThanOrEqual(admit_ts" in scan and "LessThanOrEqual(admit_ts" in scan
    assert "IsNotNull(visit_type_id)" in scan
    assert "loaded_at" not in scan.split("ReadSchema:")[1]
    assert "BroadcastHashJoin" in text


def test_period_filter_reaches_account_scan(spark):
    text = plan_text(jobs.period_accounts(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(admit_ts" in text and "IsNotNull(account_id)" in text


def test_completed_status_pushed_into_scan(spark):
    text = plan_text(jobs.completed_encounters(spark, data_dir("sf0.001")))
    assert "EqualTo(appt_status_code,2)" in text or "In(appt_status_code" in text
