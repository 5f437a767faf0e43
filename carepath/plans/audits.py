"""Audits of keys, rules and parsed text, and run checks of the extracts.

These answer the questions the extracts raise: which visit types no tier
covers, which departments match several rules, which keys repeat, which
labels or modifier lists do not parse, and how many rows each stage kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.labels import label_issue
from carepath.functions.modifiers import modifier_parts
from carepath.operators.keys import first_row_per_key
from carepath.operators.priority import ROW_ORDER, department_priority, department_rule_matches
from carepath.rules import Rules
from carepath.sources.schemas import ENCOUNTER_ROW_KEY, ENCOUNTERS


def unassigned_visit_types(encounters: DataFrame, priority_list: DataFrame) -> DataFrame:
    """Observed (visit type, name) pairs whose id is in no tier, with row counts."""
    listed = priority_list.select("visit_type_id").distinct()
    pairs = (encounters.filter(F.col("visit_type_id").isNotNull())
             .groupBy("visit_type_id", "visit_type_name")
             .agg(F.count(F.lit(1)).alias("rows")))
    return pairs.join(listed, "visit_type_id", "left_anti").select(
        "visit_type_id", "visit_type_name", "rows")


def overlapping_dept_rules(clinic_groups: DataFrame, rules: Rules) -> DataFrame:
    """Departments matching two or more department-priority rules."""
    pairs = clinic_groups.select("dept_id", "service_line").distinct()
    scored = pairs.select("dept_id", "service_line",
                          department_rule_matches(rules).cast("int").alias("matches"),
                          department_priority(rules).alias("dept_priority"))
    return scored.filter(F.col("matches") >= 2)


def rows_by_encounter_count(completed: DataFrame) -> DataFrame:
    """Completed rows of known accounts at each per-account encounter count."""
    per_account = completed.groupBy("account_id").agg(
        F.count("encounter_id").alias("n_encounters"), F.count(F.lit(1)).alias("rows"))
    return per_account.groupBy("n_encounters").agg(F.sum("rows").alias("rows"))


def top_priority_encounter(scored: DataFrame) -> DataFrame:
    """One row per account: lowest score (NULL last), ties by the row keys.

    ``scored`` is ``row_scores``.  The picked row holds the account's
    smallest score, so ``top_priority`` is that row's score and needs no
    separate per-account minimum and join.
    """
    cols = ["encounter_id", "dept_id", "visit_type_id", "enc_type_code", "dept_priority",
            "visit_priority", "score"]
    order = [F.col("score").isNull(), "score", *ROW_ORDER]
    picked = first_row_per_key(scored, "account_id", order, keep=cols)
    return picked.select("account_id", *cols, F.col("score").alias("top_priority"))


def duplicate_payment_keys(completed: DataFrame) -> DataFrame:
    """(account, encounter) pairs on several completed rows of known accounts."""
    return (completed.groupBy("account_id", "encounter_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def one_row_per_account(payment: DataFrame) -> DataFrame:
    """The payment row of each account that comes first in row-key order.

    The nine key columns choose; whole rows are compared only for the few accounts with
    several headers, whose rows tie on them.  ``payment`` is read more than once, so keep it staged.
    """
    key = F.struct(*ROW_ORDER)
    best = payment.groupBy("account_id").agg(F.min(key).alias("__best"))
    first = payment.withColumn("__key", key).join(best.withColumnRenamed("account_id", "__account"), (
        F.col("account_id") == F.col("__account")) & (F.col("__key") == F.col("__best"))).select(*payment.columns)
    several = first.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("account_id")
    tied = first_row_per_key(first.join(several, "account_id", "left_semi"), "account_id", ROW_ORDER)
    return first.join(several, "account_id", "left_anti").unionByName(tied)


def combined_extract(encounter_rows: DataFrame, period: DataFrame) -> DataFrame:
    """Payment keys of both exports, marked by which side has them.

    ``encounter_rows`` is the encounter extract; ``period`` the account
    headers behind the payment extract, whose distinct rows give each key's
    amounts once however many encounter rows the payment extract repeats
    them on.
    """
    enc = (encounter_rows
           .filter(F.col("account_id").isNotNull() & F.col("encounter_id").isNotNull())
           .groupBy("account_id", "encounter_id")
           .agg(F.count(F.lit(1)).alias("encounter_rows")))
    pay = (period.distinct()
           .filter(F.col("account_id").isNotNull()
                   & F.col("primary_encounter_id").isNotNull())
           .groupBy(F.col("account_id").alias("p_account_id"),
                    F.col("primary_encounter_id").alias("p_encounter_id"))
           .agg(F.sum("total_charges").alias("total_charges"),
                F.sum("balance").alias("balance"),
                F.lit(True).alias("p_found")))
    joined = enc.join(pay, (enc["account_id"] == pay["p_account_id"])
                      & (enc["encounter_id"] == pay["p_encounter_id"]), "full")
    status = (F.when(F.col("encounter_rows").isNotNull() & F.col("p_found"), "both")
              .when(F.col("encounter_rows").isNotNull(), "encounter_only")
              .otherwise("payment_only"))
    return joined.select(
        F.coalesce("account_id", "p_account_id").alias("account_id"),
        F.coalesce("encounter_id", "p_encounter_id").alias("encounter_id"),
        status.alias("status"),
        F.coalesce("encounter_rows", F.lit(0)).cast("bigint").alias("encounter_rows"),
        "total_charges", "balance")


MONEY = [("total_charges", "total_charges"), ("total_payments", "total_payments"),
         ("insurance_payments", "total_insurance_payments"),
         ("patient_payments", "total_patient_payments"),
         ("total_adjustments", "total_adjustments"),
         ("insurance_adjustments", "total_insurance_adjustments"),
         ("patient_adjustments", "total_patient_adjustments"),
         ("balance", "total_balance")]


def payment_summary(payment: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Accounts and the eight money totals by ``dims``, each account once."""
    dims = dims or ["fiscal_year", "clinic_group"]
    firsts = one_row_per_account(payment)
    return firsts.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("accounts"),
        *[F.sum(src).alias(dst) for src, dst in MONEY])


def encounter_key_audit(encounters: DataFrame) -> DataFrame:
    """One-row profile of encounter keys, repeats and re-sent rows."""
    full = [f.name for f in ENCOUNTERS.fields]
    exact = encounters.groupBy(*full).agg(F.count(F.lit(1)).alias("n"))
    rows13 = exact.groupBy(*ENCOUNTER_ROW_KEY).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d14"))
    per_encounter = rows13.groupBy("encounter_id").agg(
        F.sum("n").alias("n"), F.sum("d14").alias("d14"),
        F.count(F.lit(1)).alias("d13"),
        F.sum(F.when(F.col("account_id").isNull(), F.col("n")).otherwise(0)).alias("null_acct"))
    known = F.col("encounter_id").isNotNull()
    return per_encounter.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("null_acct"), F.lit(0)).cast("bigint").alias("null_account_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_encounter_rows"),
        F.count("encounter_id").cast("bigint").alias("encounters"),
        F.count(F.when(known & (F.col("d13") > 1), F.lit(1))).cast("bigint")
        .alias("multi_row_encounters"),
        F.coalesce(F.sum(F.col("n") - F.col("d14")), F.lit(0)).cast("bigint")
        .alias("exact_repeats"),
        F.coalesce(F.sum(F.col("d14") - F.col("d13")), F.lit(0)).cast("bigint")
        .alias("resent_repeats"))


def visit_type_name_conflicts(encounters: DataFrame) -> DataFrame:
    """Visit types recorded under two or more names.

    Names are reduced to distinct (id, name) pairs before they are gathered,
    so each id carries only its few names, never its rows.
    """
    pairs = (encounters.filter(F.col("visit_type_id").isNotNull()
                               & F.col("visit_type_name").isNotNull())
             .groupBy("visit_type_id", "visit_type_name")
             .agg(F.count(F.lit(1)).alias("rows")))
    per_id = pairs.groupBy("visit_type_id").agg(
        F.sort_array(F.collect_list("visit_type_name")).alias("names"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("n_names"))
    return per_id.filter(F.col("n_names") >= 2).select("visit_type_id", "names", "rows")


def modifier_parse_audit(charge_lines: DataFrame) -> DataFrame:
    """Modifier lists whose form defeats the four-slot test, per problem."""
    lists = (charge_lines.filter(F.col("modifiers").isNotNull())
             .groupBy("modifiers").agg(F.count(F.lit(1)).alias("lines")))
    parts = modifier_parts(F.col("modifiers"))
    checks = [
        ("too_many_parts", F.size(parts) > 4),
        ("empty_part", F.array_contains(parts, F.lit(""))),
        ("padded_part", F.exists(parts, lambda p: p.rlike(r"^\s|\s$"))),
        ("dot_separator", F.col("modifiers").contains(".")),
        ("repeated_code", F.size(F.array_distinct(parts)) < F.size(parts)),
    ]
    issues = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks]))
    return (lists.select("modifiers", F.explode(issues).alias("issue"), "lines"))


LABEL_COLUMNS = ["fin_class", "payor1", "payor2", "payor3", "payor4"]


def payor_label_parse_audit(accounts: DataFrame) -> DataFrame:
    """Labels of the financial class and payor columns not in 'Name {id}' form."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))
        for c in LABEL_COLUMNS]))
    labels = (accounts.select(pairs.alias("p"))
              .select("p.column_name", "p.label")
              .filter(F.col("label").isNotNull())
              .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows")))
    return (labels.withColumn("issue", label_issue(F.col("label")))
            .filter(F.col("issue").isNotNull())
            .select("column_name", "label", "issue", "rows"))


def stage_counts(stages: dict[str, DataFrame], account_cols: dict[str, str] | None = None
                 ) -> DataFrame:
    """Rows and distinct non-NULL accounts of each named stage."""
    account_cols = account_cols or {}
    parts = []
    for name, df in stages.items():
        acct = account_cols.get(name, "account_id")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(acct).alias("accounts"))
                     .select(F.lit(name).alias("stage"), "rows", "accounts"))
    return reduce(DataFrame.unionByName, parts)
