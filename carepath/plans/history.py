"""Past states of the encounter extract.

Rows arrive late and are sent again, so the extract of one day differs from the
next day's.  An extract row can only appear, when its first source row arrives,
and then gain a billing flag, when its account's first telehealth line arrives.
So the earliest arrivals say what the extract was at any time: one pass over the
inputs answers for all days, without keeping a copy per day.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.calendar import in_period, month_start
from carepath.operators.keys import deal_out
from carepath.operators.lookups import attach_department_lookups
from carepath.operators.telehealth import telehealth_since
from carepath.plans.extracts import ENCOUNTER_EXTRACT_KEYS, encounter_extract_columns, in_period_encounters
from carepath.rules import Rules
from carepath.sources.sinks import write_partitions


def moment(time: str) -> Column:
    return F.lit(time).cast("timestamp_ntz")


def encounter_extract_history(encounters: DataFrame, charge_lines: DataFrame, clinic_groups: DataFrame,
                              fqhc_sites: DataFrame, rules: Rules) -> DataFrame:
    """Every state of every extract row, with ``valid_from`` and ``valid_to`` (null for the present one)."""
    rows = in_period_encounters(encounters, rules).filter(F.col("visit_type_id").isNotNull())
    # Repeats go before the lookups are attached, so that the wide rows are shuffled once.
    source = [c for c in ENCOUNTER_EXTRACT_KEYS if c in encounters.columns]
    rows = rows.groupBy(*source).agg(F.min("loaded_at").alias("first"))
    rows = attach_department_lookups(rows, clinic_groups=clinic_groups.select("dept_id", "clinic_group", "service_line").distinct(),
                                     fqhc_sites=fqhc_sites.select("dept_id", "site_name").distinct())
    rows = rows.join(telehealth_since(charge_lines, rules), "account_id", "left")
    changes = [F.when(F.col(c) > F.col("first"), F.col(c)) for c in ("modifier_since", "procedure_since")]
    starts = F.array_sort(F.array_distinct(F.array_compact(F.array("first", *changes))))
    spans = rows.withColumn("starts", starts).select("*", F.posexplode("starts").alias("span", "valid_from"))
    flags = {name: F.when(F.col(since) <= F.col("valid_from"), "Y")
             for name, since in (("telehealth_modifier", "modifier_since"), ("telehealth_procedure", "procedure_since"))}
    return spans.withColumns({**flags, "valid_to": F.get("starts", F.col("span") + 1)}).select(
        *encounter_extract_columns(rules, type_code=True), "valid_from", "valid_to")


def valid_at(time: str) -> Column:
    return (F.col("valid_from") <= moment(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment(time)))


def extract_at(history: DataFrame, time: str) -> DataFrame:
    """The encounter extract as it was at a time."""
    return history.filter(valid_at(time)).drop("enc_type_code", "valid_from", "valid_to")


def refresh_months(history: DataFrame, root: str, before: str | None, after: str) -> DataFrame:
    """Bring the extract published at ``root`` by admission month from one time to a later one.

    Only months in which a row appeared or gained a flag are written again; without
    ``before``, all are.  Returns each month with its rows at both times and whether it was rewritten.
    """
    month = month_start(F.col("admit_ts")).alias("month")
    earlier = F.lit(False) if before is None else valid_at(before)
    changed = (F.col("valid_from") <= moment(after)) & (F.lit(True) if before is None else F.col("valid_from") > moment(before))
    months = (history.groupBy(month).agg(F.count_if(earlier).alias("rows_before"), F.count_if(valid_at(after)).alias("rows_after"),
                                         F.bool_or(changed).alias("rewritten")).filter("rows_after > 0"))
    rewritten = [row["month"] for row in months.filter("rewritten").select("month").collect()]  # months of one period
    if rewritten:
        write_partitions(extract_at(history, after).withColumn("month", month).filter(F.col("month").isin(rewritten)), root, "month")
    return months


def arrival_count_drift(encounters: DataFrame, clinic_groups: DataFrame, fqhc_sites: DataFrame, rules: Rules,
                        day1: str, day2: str, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Stage sizes over the rows that had arrived by each of two times, from one scan of the encounters.

    Rows are first put together by all columns but their arrival, of which the earliest stays; ``stage``
    keeps that table, which all stages are counted from.
    """
    days = {"rows_day1": moment(day1), "rows_day2": moment(day2)}
    source = [c for c in ENCOUNTER_EXTRACT_KEYS if c in encounters.columns]
    rows = deal_out(encounters, encounters.count(), *source).groupBy(*source).agg(F.min("loaded_at").alias("first"), *[
        F.count_if(F.col("loaded_at") <= day).alias(name) for name, day in days.items()])
    rows = stage(rows, "first_arrivals")
    period = rows.filter(in_period(F.col("admit_ts"), rules.period_start, rules.period_end))
    extract = attach_department_lookups(
        period.filter("visit_type_id is not null").select("dept_id", "first"),
        clinic_groups=clinic_groups.select("dept_id", "clinic_group", "service_line").distinct(),
        fqhc_sites=fqhc_sites.select("dept_id", "site_name").distinct())
    accounts = (rows.filter(F.col("appt_status_code").isin(list(rules.completed_status)))
                .filter("account_id is not null and encounter_id is not null").groupBy("account_id").agg(F.min("first").alias("first")))

    def arrived(df: DataFrame) -> DataFrame:
        return df.agg(*[F.count_if(F.col("first") <= day).alias(name) for name, day in days.items()])

    sizes = {"in_period_encounters": period.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in days]),
             "encounter_extract": arrived(extract), "encounters_per_account_accounts": arrived(accounts)}
    counts = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("stage"), "*") for name, df in sizes.items()])
    return counts.withColumn("added", F.col("rows_day2") - F.col("rows_day1"))
