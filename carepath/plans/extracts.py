"""The encounter extract (export 1) and the payment extract (export 2).

The encounter extract lists in-period encounters with department lookups,
calendar fields and four telehealth flags.  The payment extract lists the
in-period accounts of valid patients, each joined to its primary encounter's
prioritized row, with parsed labels, calendar fields and billing flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.calendar import (calendar_year, fiscal_month, fiscal_year,
                                         in_period, month_name)
from carepath.functions.labels import braced_id, label_name
from carepath.functions.text import normalized
from carepath.operators.lookups import attach_department_lookups
from carepath.operators.priority import attach_best_score
from carepath.operators.telehealth import attach_billing_flags, yes_no
from carepath.rules import Rules
from carepath.sources.arranged import MONTH

ENCOUNTER_EXTRACT_KEYS = [
    "account_id", "encounter_id", "admit_ts", "payor_id", "payor_name", "dept_id",
    "dept_name", "enc_type_code", "enc_type", "visit_type_id", "visit_type_name",
    "appt_status_code", "appt_status", "site_name", "clinic_group", "service_line",
]


def calendar_columns(ts: str, rules: Rules) -> list:
    c = F.col(ts)
    return [month_name(c).alias("month_name"),
            calendar_year(c).alias("calendar_year"),
            fiscal_year(c, rules.fiscal_start_month).alias("fiscal_year"),
            fiscal_month(c, rules.fiscal_start_month).alias("fiscal_month")]


def admitted_in_period(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows admitted in the reporting period; a table kept by admission month is read for its months only."""
    rows = df.filter(in_period(F.col("admit_ts"), rules.period_start, rules.period_end))
    if MONTH in df.columns:
        rows = rows.filter(F.col(MONTH).between(rules.period_start.replace(day=1), rules.period_end.replace(day=1)))
    return rows.drop(MONTH)


def in_period_encounters(encounters: DataFrame, rules: Rules) -> DataFrame:
    """Encounter rows admitted in the reporting period, any status."""
    return admitted_in_period(encounters, rules)


def encounter_extract_columns(rules: Rules, type_code: bool = False) -> list[str | Column]:
    """The extract's columns in order, over rows that carry both billing flags."""
    return ["account_id", "encounter_id", "admit_ts", "payor_id", "payor_name", "dept_id", "dept_name",
            *["enc_type_code"] * type_code, "enc_type", "visit_type_id", "visit_type_name",
            "site_name", "clinic_group", "service_line", *calendar_columns("admit_ts", rules), "appt_status_code", "appt_status",
            yes_no(F.col("visit_type_id").isin(list(rules.telehealth_visit_types))).alias("telehealth_visit"),
            "telehealth_modifier", "telehealth_procedure",
            yes_no(F.col("enc_type_code").isin(list(rules.telehealth_enc_types)), None).alias("telehealth_encounter")]


def encounter_extract(encounters: DataFrame, clinic_groups: DataFrame,
                      fqhc_sites: DataFrame, account_flags: DataFrame,
                      rules: Rules) -> DataFrame:
    """Export 1: one row per distinct in-period encounter row with a visit type.

    Rows are deduplicated on the 13 source columns and the three lookup
    columns, then projected without the encounter type code, so identical
    output rows can remain.  ``account_flags`` is the per-account result of
    ``account_telehealth_flags``.
    """
    rows = (in_period_encounters(encounters, rules)
            .filter(F.col("visit_type_id").isNotNull()))
    rows = attach_department_lookups(rows, clinic_groups=clinic_groups,
                                     fqhc_sites=fqhc_sites)
    rows = rows.select(*ENCOUNTER_EXTRACT_KEYS).distinct()
    return attach_billing_flags(rows, account_flags).select(*encounter_extract_columns(rules))


def period_accounts(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Account headers of valid patients admitted in the period; all columns."""
    valid = sorted({v.rstrip(" ").upper() for v in rules.valid_patient})
    return admitted_in_period(accounts, rules).filter(
        F.col("account_id").isNotNull()
        & normalized(F.col("is_valid_patient")).isin(valid))


PAYMENT_EXTRACT_COLUMNS = [
    "enc_account_id", "encounter_id", "account_id", "primary_encounter_id", "admit_ts",
    "discharge_ts", "month_name", "calendar_year", "fiscal_year", "fiscal_month",
    "bill_status", "bill_ind", "billed_date", "stop_bill", "patient_mrn",
    "patient_last_name", "patient_first_name", "base_class", "account_class",
    "fin_class_id", "fin_class_name", "service_provider_title", "service_provider_name",
    "admit_provider_name", "admit_provider_title", "attending_provider_name",
    "attending_provider_title", "dept_id", "dept_name", "clinic_group", "service_line",
    "dept_priority", "enc_type_code", "enc_type", "visit_type_id", "visit_type_name",
    "telehealth_encounter", "visit_priority", "top_priority", "telehealth_visit",
    "telehealth_modifier", "telehealth_procedure", "location_name", "billing_type",
    "hospital_service", "length_of_stay", "admit_source", "admit_type",
    "patient_status", "total_charges", "total_payments", "insurance_payments",
    "patient_payments", "total_adjustments", "insurance_adjustments",
    "patient_adjustments", "balance", "zero_balance_date", "payor1_id", "payor1_name",
    "payor2_id", "payor2_name", "payor3_id", "payor3_name", "payor4_id", "payor4_name",
    "payor1_aid_code", "payor2_aid_code", "bad_debt", "mother_account_id", "run_date",
]

_ENCOUNTER_SIDE = [
    "encounter_id", "dept_id", "dept_name", "clinic_group", "service_line",
    "dept_priority", "enc_type_code", "enc_type", "visit_type_id", "visit_type_name",
    "telehealth_encounter", "visit_priority", "top_priority", "telehealth_visit",
]


def payment_extract(period: DataFrame, prioritized: DataFrame, account_flags: DataFrame,
                    rules: Rules, flags_from_header: bool = False,
                    strict_labels: bool = False,
                    best_scores: DataFrame | None = None) -> DataFrame:
    """Export 2: each in-period account with its primary encounter's row.

    ``period`` is ``period_accounts``; ``prioritized`` is
    ``prioritized_encounters``.  The left join matches the account and its
    primary encounter, so an account keeps every prioritized row of that
    encounter (amounts then repeat) or gets NULL encounter fields.  The
    billing flags test the matched encounter's account, as the original
    extract did, so an unmatched account has none; ``flags_from_header``
    tests the header's own account instead.  Malformed payor and class
    labels give NULL parts, or fail the query with ``strict_labels``.

    With ``best_scores`` (``account_id``, ``top_priority``), ``prioritized``
    may be the scored rows without ``top_priority``; the best score is then
    joined to the extract's rows (the period's accounts) instead of to every
    completed row, which is the same result with a much smaller join.
    """
    side = [c for c in _ENCOUNTER_SIDE if not (best_scores is not None and c == "top_priority")]
    enc = prioritized.select(F.col("account_id").alias("enc_account_id"), *side)
    joined = period.join(
        enc,
        (period["account_id"] == enc["enc_account_id"])
        & (period["primary_encounter_id"] == enc["encounter_id"]),
        "left")
    # A matched encounter has the header's account, so all joins can use that one key.
    of_encounter = []
    if best_scores is not None:
        joined = attach_best_score(joined, best_scores)
        of_encounter.append("top_priority")
    joined = attach_billing_flags(joined, account_flags)
    if not flags_from_header:
        of_encounter += ["telehealth_modifier", "telehealth_procedure"]
    joined = joined.withColumns({c: F.when(F.col("enc_account_id").isNotNull(), F.col(c)) for c in of_encounter})
    labels = []
    for i in range(1, 5):
        labels += [braced_id(F.col(f"payor{i}"), strict_labels).alias(f"payor{i}_id"),
                   label_name(F.col(f"payor{i}"), strict_labels).alias(f"payor{i}_name")]
    derived = {
        "fin_class_id": braced_id(F.col("fin_class"), strict_labels),
        "fin_class_name": label_name(F.col("fin_class"), strict_labels),
    }
    out = joined.select(
        "*", *calendar_columns("admit_ts", rules),
        *[v.alias(k) for k, v in derived.items()], *labels)
    return out.select(*PAYMENT_EXTRACT_COLUMNS)


def encounters_per_account(encounters: DataFrame, rules: Rules, cap: int = 10) -> DataFrame:
    """Histogram of distinct completed encounters per known account, one row."""
    from carepath.operators.histograms import distinct_count_per_key, pivot_count_buckets
    completed = encounters.filter(
        F.col("appt_status_code").isin(list(rules.completed_status))
        & F.col("account_id").isNotNull())
    per_account = distinct_count_per_key(completed, "account_id", "encounter_id")
    return pivot_count_buckets(per_account, "c", cap)
