"""Named jobs: each takes a session and a folder of input tables.

Every function here opens the tables of ``source_dir`` with declared schemas,
reads the rules from its ``rule_codes`` table, and returns the lazy result
DataFrame of one report, extract or audit.  Jobs that write (exports,
curated tables, streams) write under the session's shared work area and
return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import priority as prio
from carepath.operators import telehealth as th
from carepath.plans import analytics as an
from carepath.plans import audits as au
from carepath.plans import extracts as ex
from carepath.plans import families as fam
from carepath.plans import history, ingest, ledgers, loads
from carepath.plans import reports as rp
from carepath.session import new_run_dir, work_dir
from carepath.sources.arranged import arrange_tables, table_sizes
from carepath.sources.sinks import export_csv, publish, read_csv, stage_table, staging, write_table, write_text, write_version
from carepath.sources.tables import Tables


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _tiers(t: Tables) -> DataFrame:
    return prio.visit_tiers(prio.load_priority_list(t.priority_list_lines))


def _flags(t: Tables) -> DataFrame:
    return th.account_telehealth_flags(t.charge_lines, t.rules)


def _completed(t: Tables) -> DataFrame:
    return prio.completed_encounters(t.encounters, t.clinic_groups, _tiers(t), t.rules)


def _known_completed(t: Tables) -> DataFrame:
    """Completed encounters of known accounts, without the row counts."""
    return prio.known_accounts(prio.completed_encounters(t.encounters, t.clinic_groups, _tiers(t), t.rules, counts=False))


def _staged_completed(t: Tables) -> DataFrame:
    """Completed encounters written once to the work area.

    The stage counts read them several times (their own count, then the
    scoring behind the later stages); reading a staged table avoids
    computing the scan, the lookups and the de-duplication shuffle again.
    """
    return stage_table(_completed(t), f"{new_run_dir(t.spark, 'completed_encounters')}/table")


def _staged_scores(t: Tables) -> DataFrame:
    """Scored completed rows written once to the work area.

    The score window runs once; each account's best score and the rows
    that carry it are both read from the staged table.  Rows without an
    account are staged too and dropped on reading: filtering them before
    the write would push the filter into one branch of the completed plan,
    which then scans and de-duplicates the encounters a second time.
    """
    scored = prio.with_scores(_completed(t))
    staged = stage_table(scored, f"{new_run_dir(t.spark, 'row_scores')}/table")
    return prio.known_accounts(staged)


def _prioritized(t: Tables) -> DataFrame:
    return prio.prioritized_from_scores(_staged_scores(t))


def _encounter_extract(t: Tables) -> DataFrame:
    return ex.encounter_extract(t.encounters, t.clinic_groups, t.fqhc_sites,
                                _flags(t), t.rules)


def _period_scores(t: Tables, period: DataFrame) -> DataFrame:
    """Scored rows of the period's accounts; scores never cross accounts, so no others are needed."""
    encounters = t.encounters.join(period.select("account_id"), "account_id", "left_semi")
    return prio.row_scores(prio.completed_encounters(encounters, t.clinic_groups, _tiers(t), t.rules, counts=False))


def _payment_extract(t: Tables) -> DataFrame:
    period = ex.period_accounts(t.accounts, t.rules)
    scored = _period_scores(t, period)
    return ex.payment_extract(period, scored,
                              _flags(t), t.rules, best_scores=prio.best_scores(scored))


def extracts_of(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Both extracts (encounters, payments) over tables from anywhere, such as ``arrange_tables``."""
    return _encounter_extract(tables), _payment_extract(tables)


def arranged_table_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrange the large tables by month and account, and count their rows, accounts and months."""
    run = new_run_dir(spark, "arranged")
    return table_sizes(arrange_tables(_tables(spark, source_dir), run, run.rsplit("/", 1)[-1].replace("-", "_")))


def telehealth_modifier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return th.telehealth_modifier_lines(t.charge_lines, t.rules)


def encounter_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract, written as CSV files with a header to the work area and read back."""
    extract, path = _encounter_extract(_tables(spark, source_dir)), f"{new_run_dir(spark, 'encounter_extract')}/csv"
    export_csv(extract, path)
    return read_csv(spark, path, extract.schema)


def visit_priority_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return prio.visit_priority_catalog(t.encounters, _tiers(t))


def load_priority_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return prio.load_priority_list(t.priority_list_lines)


def completed_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _completed(_tables(spark, source_dir))


def prioritized_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prioritized(_tables(spark, source_dir))


def period_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ex.period_accounts(t.accounts, t.rules)


def payment_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return _payment_extract(_tables(spark, source_dir))


def encounters_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ex.encounters_per_account(t.encounters, t.rules)


# Audits -------------------------------------------------------------------

def unassigned_visit_types(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return au.unassigned_visit_types(t.encounters, prio.load_priority_list(t.priority_list_lines))


def overlapping_dept_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return au.overlapping_dept_rules(t.clinic_groups, t.rules)


def rows_by_encounter_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.rows_by_encounter_count(_known_completed(_tables(spark, source_dir)))


def top_priority_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.top_priority_encounter(prio.with_scores(_known_completed(_tables(spark, source_dir))))


def duplicate_payment_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.duplicate_payment_keys(_known_completed(_tables(spark, source_dir)))


def combined_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return au.combined_extract(_encounter_extract(t), ex.period_accounts(t.accounts, t.rules))


def _payment_report(spark: SparkSession, source_dir: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A report that reads the payment extract several times, from one staged copy."""
    with staging(spark, "payment_report") as stage:
        payments = stage(_payment_extract(_tables(spark, source_dir)), "payments")
        return write_table(report(payments), f"{new_run_dir(spark, 'report')}/table")


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _payment_report(spark, source_dir, au.payment_summary)


def encounter_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.encounter_key_audit(_tables(spark, source_dir).encounters)


def visit_type_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.visit_type_name_conflicts(_tables(spark, source_dir).encounters)


def modifier_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.modifier_parse_audit(_tables(spark, source_dir).charge_lines)


def payor_label_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return au.payor_label_parse_audit(_tables(spark, source_dir).accounts)


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    completed = _staged_completed(t)
    prioritized = stage_table(prio.prioritized_encounters(completed),
                              f"{new_run_dir(spark, 'prioritized_encounters')}/table")
    period = ex.period_accounts(t.accounts, t.rules)
    return au.stage_counts({
        "in_period_encounters": ex.in_period_encounters(t.encounters, t.rules),
        "encounter_extract": _encounter_extract(t),
        "telehealth_modifier_lines": th.telehealth_modifier_lines(t.charge_lines, t.rules),
        "completed_encounters": completed,
        "prioritized_encounters": prioritized,
        "period_accounts": period,
        "payment_extract": ex.payment_extract(period, prioritized, _flags(t), t.rules),
    })


# Reports ------------------------------------------------------------------

def telehealth_share_by_fiscal_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.telehealth_share_by_fiscal_month(_encounter_extract(t), t.rules)


def telehealth_share_by_clinic_group(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.telehealth_share_by_clinic_group(_encounter_extract(t), t.rules)


def telehealth_method_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.telehealth_method_overlap(_encounter_extract(t), t.rules)


def fqhc_share_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.fqhc_share_by_fiscal_year(_encounter_extract(t), t.rules)


def payor_mix_by_service_line(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.payor_mix_by_service_line(_encounter_extract(t), t.rules)


def visit_tier_mix_by_clinic_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.visit_tier_mix_by_clinic_group(_completed(_tables(spark, source_dir)))


def revenue_by_payor_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _payment_report(spark, source_dir, rp.revenue_by_payor_fiscal_year)


def payor_revenue_by_service_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _payment_report(spark, source_dir, rp.payor_revenue_by_service_line)


def dashboard_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drill-down as CSV for the dashboard, read back."""
    t, path = _tables(spark, source_dir), f"{new_run_dir(spark, 'dashboard_drilldown')}/csv"
    with staging(spark, "drilldown") as stage:
        counts = rp.dashboard_drilldown(t.encounters, t.clinic_groups, t.accounts, t.rules, stage)
        export_csv(counts, path)
        return read_csv(spark, path, counts.schema)


def collection_rate_by_fin_class(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.collection_rate_by_fin_class(ex.period_accounts(t.accounts, t.rules))


def balance_aging_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.balance_aging_buckets(_tables(spark, source_dir).accounts)


def provider_account_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.provider_account_volume(t.accounts, t.rules)


def bad_debt_rate_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.bad_debt_rate_by_payor(_tables(spark, source_dir).accounts)


def zero_balance_days_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.zero_balance_days_by_payor(_tables(spark, source_dir).accounts)


def unbilled_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.unbilled_accounts(_tables(spark, source_dir).accounts)


def monthly_volume_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.monthly_volume_by_department(t.encounters, t.rules)


def cancellation_rate_by_visit_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.cancellation_rate_by_visit_type(_tables(spark, source_dir).encounters)


def encounters_per_account_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.encounters_per_account_by_fiscal_year(t.encounters, t.rules)


def fiscal_year_growth_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.fiscal_year_growth_by_department(t.encounters, t.rules)


def days_between_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.days_between_visits(t.encounters, t.rules)


def return_visit_rate_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.return_visit_rate_by_fiscal_year(t.encounters, t.rules)


def charge_volume_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.charge_volume_by_procedure(t.charge_lines, t.rules)


def unmatched_period_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rp.unmatched_period_accounts(_payment_extract(t), t.encounters)


def open_accounts_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.open_accounts_by_month_end(_tables(spark, source_dir).accounts)


def reconcile_account_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledgers.reconcile_account_charges(t.accounts, t.charge_lines)


def reimbursement_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    period = ex.period_accounts(t.accounts, t.rules)
    return ledgers.reimbursement_schedule(period, au.top_priority_encounter(_period_scores(t, period)))


def volume_by_group_at_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    history = ingest.clinic_group_history(t.clinic_groups, t.clinic_group_updates)
    return ledgers.volume_by_group_at_admission(t.encounters, history, t.rules)


# Loads and curated tables -------------------------------------------------

def _out(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def output_root(spark: SparkSession, name: str) -> str:
    """Where the versions of an output that each run replaces are kept."""
    return f"{work_dir(spark)}/carepath/outputs/{name}"


def publish_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both extracts as CSV, in place of the earlier ones, and count what the files hold."""
    t = _tables(spark, source_dir)
    exports = {"encounters": _encounter_extract(t), "payments": _payment_extract(t)}

    def write(path: str) -> DataFrame:
        for name, extract in exports.items():
            export_csv(extract, f"{path}/{name}")
        return ledgers.count_exports(*[read_csv(spark, f"{path}/{name}", extract.schema)
                                       for name, extract in exports.items()])

    return publish(spark, output_root(spark, "exports"), write)


def clean_priority_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote-free priority-list lines, also written as text in place of the earlier output."""
    t = _tables(spark, source_dir)
    cleaned = prio.clean_priority_lines(t.priority_list_lines)
    write_version(cleaned.orderBy("line_no").select("line"), output_root(spark, "clean_priority_list"), write_text)
    return cleaned


def ingest_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.load_encounters(t.encounters, _out(spark, "ingest_encounters")).curated


def ingest_charge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.load_charge_lines(t.charge_lines, _out(spark, "ingest_charge_lines")).curated


def ingest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.load_accounts(t.accounts, _out(spark, "ingest_accounts")).curated


def ingest_department_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.load_department_lookups(t.clinic_groups, t.fqhc_sites, t.encounters,
                                         _out(spark, "ingest_department_lookups"))


def update_clinic_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.write_corrected_clinic_groups(
        t.clinic_groups, t.clinic_group_updates, output_root(spark, "update_clinic_groups"))


def clinic_group_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return loads.write_clinic_group_history(
        t.clinic_groups, t.clinic_group_updates, output_root(spark, "clinic_group_history"))


def upsert_encounter_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the curated encounters in ``root`` up to date; without it, a new table is filled."""
    t = _tables(spark, source_dir)
    return loads.upsert_encounter_batches(t.encounters, root or _out(spark, "upsert_encounter_batches"), months=12)


def arrival_count_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    with staging(spark, "arrival_count_drift") as stage:
        counts = history.arrival_count_drift(t.encounters, t.clinic_groups, t.fqhc_sites, t.rules, ARRIVAL_DAY1, ARRIVAL_DAY2, stage)
        return write_table(counts, f"{new_run_dir(spark, 'arrival_counts')}/table")


def encounter_extract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of the encounter extract as rows arrived; ``history.extract_at`` gives any past day's."""
    t = _tables(spark, source_dir)
    return history.encounter_extract_history(t.encounters, t.charge_lines, t.clinic_groups, t.fqhc_sites, t.rules)


def refresh_export_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the encounter extract by month as of the first day, then bring it to the second."""
    root = f"{new_run_dir(spark, 'encounter_months')}/export"
    with staging(spark, "refresh_export_months") as stage:
        states = stage(encounter_extract_history(spark, source_dir), "history")
        history.refresh_months(states, root, None, ARRIVAL_DAY1)
        months = history.refresh_months(states, root, ARRIVAL_DAY1, ARRIVAL_DAY2)
        return write_table(months, f"{new_run_dir(spark, 'refreshed_months')}/table")


# The two daily cutoffs compared by default: the runs of consecutive days.
ARRIVAL_DAY1 = "2022-06-23 00:00:00"
ARRIVAL_DAY2 = "2022-06-24 00:00:00"


# Families -----------------------------------------------------------------

def mother_account_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return fam.mother_account_roots(_tables(spark, source_dir).accounts)


def patient_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return fam.patient_account_groups(_tables(spark, source_dir).accounts)


# Approximate counts, sampling and models ----------------------------------

def approx_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.approx_patients_by_month(_tables(spark, source_dir).accounts)


def approx_charge_quantiles_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.approx_charge_quantiles_by_payor(_tables(spark, source_dir).accounts)


def approx_top_visit_types(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return an.top_visit_types(t.encounters, t.rules)


def review_sample_by_clinic_group(spark: SparkSession, source_dir: str) -> DataFrame:
    with staging(spark, "review_sample") as stage:
        rows = stage(_payment_extract(_tables(spark, source_dir)).select("account_id", "primary_encounter_id", "clinic_group"), "rows")
        return write_table(an.review_sample_by_clinic_group(rows), f"{new_run_dir(spark, 'drawn_sample')}/table")


def bad_debt_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    with staging(spark, "bad_debt_risk") as stage:
        return write_table(an.bad_debt_risk(_tables(spark, source_dir).accounts, stage), f"{new_run_dir(spark, 'account_risks')}/table")


def revenue_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return an.revenue_projection(t.accounts, _completed(t), t.rules)
