"""Loads that write curated tables: ingest, lookup corrections, history and
the incremental encounter merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.calendar import moment, month_start
from carepath.plans import ingest
from carepath.plans.incremental import append_new_rows, arrival_windows, read_grown
from carepath.sources.schemas import ENCOUNTER_ROW_KEY, ENCOUNTERS
from carepath.sources.sinks import write_table, write_version

ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTERS.fields]


def load_encounters(encounters: DataFrame, out_dir: str) -> ingest.IngestResult:
    """Write curated encounters, quarantine and report under ``out_dir``."""
    res = ingest.curate_encounters(encounters)
    curated = write_table(res.curated.select(*ENCOUNTER_COLUMNS), f"{out_dir}/curated")
    quarantine = write_table(res.quarantine, f"{out_dir}/quarantine")
    report = write_table(res.report, f"{out_dir}/report")
    return ingest.IngestResult(curated, quarantine, report)


def load_charge_lines(charge_lines: DataFrame, out_dir: str) -> ingest.IngestResult:
    res = ingest.curate_charge_lines(charge_lines)
    curated = write_table(res.curated, f"{out_dir}/curated")
    report = write_table(res.report, f"{out_dir}/report")
    return ingest.IngestResult(curated, None, report)


def load_accounts(accounts: DataFrame, out_dir: str) -> ingest.IngestResult:
    res = ingest.curate_accounts(accounts)
    curated = write_table(res.curated, f"{out_dir}/curated")
    quarantine = write_table(res.quarantine, f"{out_dir}/quarantine")
    write_table(ingest.repeated_account_ids(curated), f"{out_dir}/repeated_account_ids")
    write_table(ingest.unbalanced_accounts(curated), f"{out_dir}/unbalanced")
    report = write_table(res.report, f"{out_dir}/report")
    return ingest.IngestResult(curated, quarantine, report)


def load_department_lookups(clinic_groups: DataFrame, fqhc_sites: DataFrame,
                            encounters: DataFrame, out_dir: str) -> DataFrame:
    """Write both lookups as tables and return the key report."""
    groups = write_table(clinic_groups, f"{out_dir}/clinic_groups")
    sites = write_table(fqhc_sites, f"{out_dir}/fqhc_sites")
    return ingest.department_lookup_keys(groups, sites, encounters)


def write_corrected_clinic_groups(clinic_groups: DataFrame, updates: DataFrame,
                                  root: str) -> DataFrame:
    """Write the corrected lookup as the current version of ``root``."""
    return write_version(ingest.apply_clinic_group_updates(clinic_groups, updates), root)


def write_clinic_group_history(clinic_groups: DataFrame, updates: DataFrame,
                               root: str) -> DataFrame:
    """Write the dated history as the current version of ``root``."""
    return write_version(ingest.clinic_group_history(clinic_groups, updates), root)


def usable_encounters(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("encounter_id").isNotNull() & F.col("admit_ts").isNotNull())


def merge_encounters(rows: DataFrame, path: str) -> None:
    """Add a batch of arriving encounters to the curated table at ``path``.

    The table is unique on the 13 columns other than the arrival time and keeps
    the earliest arrival.  Equal rows share their admission month, which partitions it.
    """
    batch = usable_encounters(rows).withColumn("admit_month", month_start(F.col("admit_ts")))
    append_new_rows(batch, path, ENCOUNTER_ROW_KEY, "admit_month")


def merged_encounters(spark: SparkSession, path: str) -> DataFrame:
    """All encounters that :func:`merge_encounters` has added so far."""
    return read_grown(spark, path, ENCOUNTERS).select(*ENCOUNTER_COLUMNS)


def upsert_encounter_batches(encounters: DataFrame, root: str, months: int = 3) -> DataFrame:
    """Merge encounter rows in batches of so many months of arrival; resumable.

    After each batch its latest arrival time is added to ``root/reached``.  The next
    run goes on from there, that time included: rows of it that are stored
    already change nothing, and those that have arrived since are added.
    """
    spark = encounters.sparkSession
    reached = read_grown(spark, f"{root}/reached", "loaded_at timestamp_ntz").agg(F.max("loaded_at")).first()[0]
    if reached is not None:
        encounters = encounters.filter(F.col("loaded_at") >= moment(reached))
    for start, end in arrival_windows(encounters, months):
        batch = encounters.filter((F.col("loaded_at") >= moment(start)) & (F.col("loaded_at") < moment(end)))
        merge_encounters(batch, f"{root}/curated")
        batch.agg(F.max("loaded_at").alias("loaded_at")).write.mode("append").parquet(f"{root}/reached")
    return merged_encounters(spark, f"{root}/curated")
