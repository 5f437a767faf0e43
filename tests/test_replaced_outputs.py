"""Outputs that each run replaces, and the projection's months."""

from __future__ import annotations

from collections import Counter

from carepath import jobs
from carepath.sources.sinks import current_version, write_version
from support import data_dir


def test_a_new_version_takes_the_place_of_the_old(spark, tmp_path):
    root = str(tmp_path / "output")
    write_version(spark.range(3), root)
    first = current_version(spark, root)
    assert write_version(spark.range(5), root).count() == 5
    assert spark.read.parquet(current_version(spark, root)).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_running_twice_replaces_the_output(spark):
    for name in ("clean_priority_list", "update_clinic_groups", "clinic_group_history"):
        versions = []
        for _ in range(2):
            rows = getattr(jobs, name)(spark, data_dir("sf0.001"))
            versions.append(current_version(spark, jobs.output_root(spark, name)))
            read = spark.read.text if name == "clean_priority_list" else spark.read.parquet
            assert read(versions[-1]).count() == rows.count()
        assert versions[0] != versions[1]


def test_projection_has_every_month_and_bounded_growth(spark):
    rows = jobs.revenue_projection(spark, data_dir("sf0.001")).collect()
    months = {f"{(m - 7) % 12 + 1:02d}" for m in range(1, 13)}
    assert rows and set(Counter(r["clinic_group"] for r in rows).values()) == {12}
    assert {r["fiscal_month"][:2] for r in rows} == months
    for r in rows:
        low, high = sorted((float(r["basis_payments"]) / 1.5, float(r["basis_payments"]) * 1.5))
        assert low - 0.01 <= float(r["projected_payments"]) <= high + 0.01
