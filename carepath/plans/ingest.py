"""Curated loads of the raw tables: declared schemas, quarantine, reports.

Each load returns an :class:`IngestResult` with the curated table, the
quarantined rows (with a reason) and a one-row-per-check validation report.
Nothing is trimmed, re-cased or mapped: curation only removes repeats and
unusable rows, so every usable input row is represented exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.modifiers import modifier_parts
from carepath.operators.keys import deal_out
from carepath.sources.schemas import ENCOUNTER_ROW_KEY


@dataclass
class IngestResult:
    curated: DataFrame
    quarantine: DataFrame | None
    report: DataFrame


def _report(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row counts into (check, rows)."""
    parts = [df.select(F.lit(name).alias("check"), F.col("rows").cast("bigint"))
             for name, df in checks]
    return reduce(DataFrame.unionByName, parts)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def curate_encounters(encounters: DataFrame) -> IngestResult:
    """Quarantine rows lacking encounter or admission time; one row per
    13-column combination with its earliest arrival."""
    usable = F.col("encounter_id").isNotNull() & F.col("admit_ts").isNotNull()
    quarantine = encounters.filter(~usable).withColumn(
        "reason", F.when(F.col("encounter_id").isNull(), "missing_encounter_id")
        .otherwise("missing_admit_ts"))
    curated = (deal_out(encounters.filter(usable), encounters.count(), *ENCOUNTER_ROW_KEY)
               .groupBy(*ENCOUNTER_ROW_KEY).agg(F.min("loaded_at").alias("loaded_at")))
    report = _report([("rows_read", _count(encounters)),
                      ("rows_quarantined", _count(quarantine)),
                      ("rows_written", _count(curated))])
    return IngestResult(curated, quarantine, report)


def curate_charge_lines(charge_lines: DataFrame) -> IngestResult:
    """One row per transaction; odd values are counted, not removed."""
    curated = charge_lines.dropDuplicates(["tx_id"])
    report = _report([
        ("rows_read", _count(charge_lines)),
        ("rows_written", _count(curated)),
        ("null_account_id", _count(curated.filter(F.col("account_id").isNull()))),
        ("null_hcpcs_code", _count(curated.filter(F.col("hcpcs_code").isNull()))),
        ("over_four_modifiers",
         _count(curated.filter(F.size(modifier_parts(F.col("modifiers"))) > 4))),
    ])
    return IngestResult(curated, None, report)


def curate_accounts(accounts: DataFrame) -> IngestResult:
    """Quarantine headers without an account; identical rows once."""
    quarantine = accounts.filter(F.col("account_id").isNull()).withColumn(
        "reason", F.lit("missing_account_id"))
    curated = accounts.filter(F.col("account_id").isNotNull()).distinct()
    repeated = (curated.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1))
    unbalanced = curated.filter(
        (F.col("total_charges") + F.col("total_payments") + F.col("total_adjustments"))
        != F.col("balance"))
    report = _report([("rows_read", _count(accounts)),
                      ("rows_quarantined", _count(quarantine)),
                      ("rows_written", _count(curated)),
                      ("accounts_on_several_rows", _count(repeated)),
                      ("unbalanced_rows", _count(unbalanced))])
    return IngestResult(curated, quarantine, report)


def repeated_account_ids(curated_accounts: DataFrame) -> DataFrame:
    """Account ids still on several different header rows, with the count."""
    return (curated_accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def unbalanced_accounts(curated_accounts: DataFrame) -> DataFrame:
    """Header rows whose charges, payments and adjustments do not sum to the balance."""
    total = F.col("total_charges") + F.col("total_payments") + F.col("total_adjustments")
    return curated_accounts.filter(total != F.col("balance")).select(
        "account_id", "total_charges", "total_payments", "total_adjustments", "balance",
        (total - F.col("balance")).alias("difference"))


def department_lookup_keys(clinic_groups: DataFrame, fqhc_sites: DataFrame,
                           encounters: DataFrame) -> DataFrame:
    """Per lookup key: rows in each lookup and encounter rows that use it."""
    groups = clinic_groups.groupBy("dept_id").agg(F.count(F.lit(1)).alias("in_clinic_groups"))
    sites = fqhc_sites.groupBy("dept_id").agg(F.count(F.lit(1)).alias("in_fqhc_sites"))
    keys = groups.join(sites, "dept_id", "full")
    used = encounters.groupBy("dept_id").agg(F.count(F.lit(1)).alias("encounter_rows"))
    out = keys.join(used, "dept_id", "left")
    return out.select(
        "dept_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("in_clinic_groups", "in_fqhc_sites", "encounter_rows")])


class CorrectionConflict(ValueError):
    """Two corrections of one department carry the same time."""


def check_corrections(updates: DataFrame) -> None:
    """Fail when a department has two corrections at one time, equal ones included."""
    conflicts = (updates.groupBy("dept_id", "updated_at")
                 .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    if conflicts.limit(1).count() > 0:
        raise CorrectionConflict(
            "clinic group corrections repeat a (dept_id, updated_at) pair")


def apply_clinic_group_updates(clinic_groups: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each corrected department's rows by its latest correction.

    Departments without corrections keep their rows as they are, repeats
    included; corrected ids not in the lookup are added.
    """
    check_corrections(updates)
    latest = (updates.groupBy("dept_id")
              .agg(F.max(F.struct("updated_at", "clinic_group", "service_line")).alias("m"))
              .select("dept_id", "m.clinic_group", "m.service_line"))
    kept = clinic_groups.join(latest.select("dept_id"), "dept_id", "left_anti")
    return kept.select("dept_id", "clinic_group", "service_line").unionByName(
        latest.select("dept_id", "clinic_group", "service_line"))


def clinic_group_history(clinic_groups: DataFrame, updates: DataFrame) -> DataFrame:
    """Dated versions of each department's grouping (type-2 history).

    Initial rows are valid from the beginning (NULL); each correction from
    its time.  A version ends where the department's next later version
    starts; versions with equal start end together.
    """
    initial = clinic_groups.distinct().select(
        "dept_id", "clinic_group", "service_line",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    corrections = updates.select("dept_id", "clinic_group", "service_line",
                                 F.col("updated_at").alias("valid_from")).distinct()
    versions = initial.unionByName(corrections)
    starts = versions.select("dept_id", "valid_from").distinct()
    w = Window.partitionBy("dept_id").orderBy(F.col("valid_from").asc_nulls_first())
    ends = starts.select("dept_id", "valid_from",
                         F.lead("valid_from").over(w).alias("valid_to"))
    renamed = ends.select(F.col("dept_id").alias("__d"), F.col("valid_from").alias("__f"),
                          "valid_to")
    out = versions.join(renamed, (versions["dept_id"] == renamed["__d"])
                        & versions["valid_from"].eqNullSafe(renamed["__f"]), "left")
    return out.select("dept_id", "clinic_group", "service_line", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
