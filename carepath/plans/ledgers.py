"""Billing headers followed over time, against their detail and by payor.

Accounts are first reduced to one row per group and account, then counted, so
that a group with very many accounts is summed from many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.calendar import fiscal_year
from carepath.functions.labels import braced_id
from carepath.plans.reports import one_row_per_transaction
from carepath.rules import Rules


def open_accounts_by_month_end(accounts: DataFrame) -> DataFrame:
    """Accounts billed and not yet at a zero balance at each month's end, by financial class.

    A row counts at every month end from its billing to the day before it
    reached zero, as far as its run date.
    """
    rows = accounts.filter(F.col("account_id").isNotNull() & F.col("billed_date").isNotNull()
                           & F.col("run_date").isNotNull()).distinct()
    until = F.least("run_date", F.date_sub("zero_balance_date", 1))
    rows = rows.select("account_id", "total_charges", "billed_date", braced_id(F.col("fin_class")).alias("fin_class_id"),
                       until.alias("until")).filter(F.col("until") >= F.last_day("billed_date"))
    months = F.sequence(F.trunc("billed_date", "month"), F.col("until"), F.expr("interval 1 month"))
    ends = (rows.withColumn("month_end", F.explode(F.transform(months, F.last_day)))
            .filter(F.col("month_end") <= F.col("until")))
    per_account = ends.groupBy("month_end", "fin_class_id", "account_id").agg(F.sum("total_charges").alias("charges"))
    return per_account.groupBy("month_end", "fin_class_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("charges").cast("decimal(28,2)").alias("charges"))


def reconcile_account_charges(accounts: DataFrame, charge_lines: DataFrame) -> DataFrame:
    """Per account the charges on its headers and on its transactions, and how they differ.

    The NULL account is one more account, so that no money is left out.
    """
    none = F.lit(None).cast("decimal(18,2)")
    headers = accounts.distinct().select(
        "account_id", F.coalesce("total_charges", F.lit(0)).cast("decimal(18,2)").alias("header"), none.alias("line"))
    lines = one_row_per_transaction(charge_lines.select("tx_id", "account_id", "charge_amount")).select(
        "account_id", none.alias("header"), F.coalesce("charge_amount", F.lit(0)).cast("decimal(18,2)").alias("line"))
    both = headers.unionByName(lines).groupBy("account_id").agg(
        F.sum("header").alias("header_charges"), F.sum("line").alias("line_charges"))
    difference = F.coalesce("header_charges", F.lit(0)) - F.coalesce("line_charges", F.lit(0))
    status = (F.when(F.col("line_charges").isNull(), "header_only").when(F.col("header_charges").isNull(), "lines_only")
              .when(F.col("header_charges") == F.col("line_charges"), "equal").otherwise("different"))
    return both.select("account_id", "header_charges", "line_charges",
                       difference.cast("decimal(28,2)").alias("difference"), status.alias("status"))


def reimbursement_schedule(period: DataFrame, top_encounters: DataFrame) -> DataFrame:
    """What each payor pays per department and visit type.

    An account's money is credited to its most important encounter, whatever
    encounter its header names.  ``top_encounters`` has one row per account.
    """
    rows = period.distinct().select("account_id", braced_id(F.col("payor1")).alias("payor1_id"),
                                    "total_charges", "total_payments")
    credited = rows.join(top_encounters.select("account_id", "dept_id", "visit_type_id"), "account_id", "left")
    keys = ["payor1_id", "dept_id", "visit_type_id"]
    per_account = credited.groupBy(*keys, "account_id").agg(
        F.sum("total_charges").alias("charges"), F.sum("total_payments").alias("payments"))
    out = per_account.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("charges").cast("decimal(28,2)").alias("charges"),
        F.sum("payments").cast("decimal(28,2)").alias("payments"))
    return out.withColumn("payment_per_account", -F.col("payments").cast("double") / F.col("accounts"))


def volume_by_group_at_admission(encounters: DataFrame, history: DataFrame, rules: Rules) -> DataFrame:
    """Completed encounters per clinic group, as grouped at admission and as grouped today.

    ``history`` holds the dated versions of each department's grouping.
    """
    rows = encounters.filter(F.col("appt_status_code").isin(list(rules.completed_status))
                             & F.col("encounter_id").isNotNull() & F.col("admit_ts").isNotNull())
    versions = history.groupBy("dept_id").agg(
        F.collect_list(F.struct("clinic_group", "valid_from", "valid_to", "is_current")).alias("versions"))
    rows = rows.select("dept_id", "encounter_id", "admit_ts").join(versions, "dept_id", "left")

    def groups(holds, at_admission: bool):
        found = F.transform(F.filter(F.coalesce("versions", F.array()), holds), lambda v: v["clinic_group"])
        found = F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))
        return F.transform(found, lambda g: F.struct(g.alias("clinic_group"), F.lit(at_admission).alias("at_admission")))

    admitted = groups(lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= F.col("admit_ts")))
                      & (v["valid_to"].isNull() | (v["valid_to"] > F.col("admit_ts"))), True)
    belongs = rows.select(fiscal_year(F.col("admit_ts"), rules.fiscal_start_month).alias("fiscal_year"), "encounter_id",
                          F.explode(F.concat(admitted, groups(lambda v: v["is_current"], False))).alias("way"))
    once = belongs.select("fiscal_year", "way.*", "encounter_id").distinct()
    return once.groupBy("fiscal_year", "clinic_group").agg(
        F.count(F.when(F.col("at_admission"), 1)).alias("encounters_at_admission"),
        F.count(F.when(~F.col("at_admission"), 1)).alias("encounters_current"))


def count_exports(encounters: DataFrame, payments: DataFrame) -> DataFrame:
    """Records and accounts of both exports by fiscal month."""
    keys = ["export", "fiscal_year", "fiscal_month"]
    both = (encounters.select(F.lit("encounters").alias("export"), *keys[1:], "account_id")
            .unionByName(payments.select(F.lit("payments").alias("export"), *keys[1:], "account_id")))
    per_account = both.groupBy(*keys, "account_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_account.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count("account_id").alias("accounts"))
