"""Dashboard summaries over the extracts and the source tables.

Distinct counts are computed in two steps (first one row per (group,
entity), then a count per group) so that partial aggregation shrinks every
shuffle, and a large group (a busy department, the NULL group) is summed
from many tasks' partial results instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.calendar import fiscal_year, month_start
from carepath.functions.labels import braced_id, label_name
from carepath.operators.keys import attach_per_key, deal_out
from carepath.operators.sequence import previous_within_key
from carepath.functions.modifiers import has_slot_token
from carepath.plans.audits import one_row_per_account, payment_summary
from carepath.rules import Rules

TELEHEALTH_FLAGS = ["telehealth_visit", "telehealth_modifier", "telehealth_procedure",
                    "telehealth_encounter"]


def _is_yes(name: str) -> Column:
    return F.coalesce(F.col(name) == F.lit("Y"), F.lit(False))


def completed_extract_rows(extract: DataFrame, rules: Rules) -> DataFrame:
    """Encounter-extract rows of completed visits with an encounter id."""
    return extract.filter(F.col("appt_status_code").isin(list(rules.completed_status))
                          & F.col("encounter_id").isNotNull())


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def telehealth_share_by_fiscal_month(extract: DataFrame, rules: Rules) -> DataFrame:
    """One pass: per encounter, whether any row is telehealth and the
    (few) fiscal months it has rows in; then counts per month."""
    rows = completed_extract_rows(extract, rules)
    any_test = None
    for f in TELEHEALTH_FLAGS:
        any_test = _is_yes(f) if any_test is None else any_test | _is_yes(f)
    per_encounter = rows.groupBy("encounter_id").agg(
        F.bool_or(any_test).alias("tele"),
        F.collect_set(F.struct("fiscal_year", "fiscal_month")).alias("months"))
    months = per_encounter.select("tele", F.explode("months").alias("m"))
    out = months.groupBy(F.col("m.fiscal_year").alias("fiscal_year"),
                         F.col("m.fiscal_month").alias("fiscal_month")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(F.when(F.col("tele"), F.lit(1))).alias("telehealth"))
    return out.withColumn("share", _ratio("telehealth", "encounters"))


def telehealth_share_by_clinic_group(extract: DataFrame, rules: Rules) -> DataFrame:
    rows = completed_extract_rows(extract, rules)
    names = ["by_visit_type", "by_modifier", "by_procedure", "by_encounter_type"]
    per = rows.groupBy("clinic_group", "encounter_id").agg(
        *[F.bool_or(_is_yes(f)).alias(n) for f, n in zip(TELEHEALTH_FLAGS, names)])
    any_test = F.col(names[0]) | F.col(names[1]) | F.col(names[2]) | F.col(names[3])
    out = per.groupBy("clinic_group").agg(
        F.count(F.lit(1)).alias("encounters"),
        *[F.count(F.when(F.col(n), F.lit(1))).alias(n) for n in names],
        F.count(F.when(any_test, F.lit(1))).alias("any_test"))
    return out.withColumn("share", _ratio("any_test", "encounters"))


def telehealth_method_overlap(extract: DataFrame, rules: Rules) -> DataFrame:
    rows = completed_extract_rows(extract, rules)
    names = ["by_visit_type", "by_modifier", "by_procedure", "by_encounter_type"]
    per = rows.groupBy("encounter_id").agg(
        *[F.bool_or(_is_yes(f)).alias(n) for f, n in zip(TELEHEALTH_FLAGS, names)])
    return per.groupBy(*names).agg(F.count(F.lit(1)).alias("encounters"))


def fqhc_share_by_fiscal_year(extract: DataFrame, rules: Rules) -> DataFrame:
    rows = completed_extract_rows(extract, rules)
    per = rows.groupBy("fiscal_year", "encounter_id").agg(
        F.bool_or(F.col("site_name").isNotNull()).alias("fqhc"))
    out = per.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(F.when(F.col("fqhc"), F.lit(1))).alias("fqhc_encounters"))
    return out.withColumn("share", _ratio("fqhc_encounters", "encounters"))


def payor_mix_by_service_line(extract: DataFrame, rules: Rules) -> DataFrame:
    rows = completed_extract_rows(extract, rules)
    per_payor = (rows.select("service_line", "payor_id", "payor_name", "encounter_id")
                 .distinct().groupBy("service_line", "payor_id", "payor_name")
                 .agg(F.count(F.lit(1)).alias("encounters")))
    per_line = (rows.select("service_line", "encounter_id").distinct()
                .groupBy("service_line").agg(F.count(F.lit(1)).alias("__line")))
    out = attach_per_key(per_payor, per_line, "service_line")
    return out.select("service_line", "payor_id", "payor_name", "encounters",
                      _ratio("encounters", "__line").alias("share"))


def visit_tier_mix_by_clinic_group(completed: DataFrame) -> DataFrame:
    rows = completed.filter(F.col("encounter_id").isNotNull())
    per_tier = (rows.select("clinic_group", "visit_priority", "encounter_id").distinct()
                .groupBy("clinic_group", "visit_priority")
                .agg(F.count(F.lit(1)).alias("encounters")))
    per_group = (rows.select("clinic_group", "encounter_id").distinct()
                 .groupBy("clinic_group").agg(F.count(F.lit(1)).alias("__group")))
    out = attach_per_key(per_tier, per_group, "clinic_group")
    return out.select("clinic_group", "visit_priority", "encounters",
                      _ratio("encounters", "__group").alias("share"))


def revenue_by_payor_fiscal_year(payment: DataFrame) -> DataFrame:
    firsts = one_row_per_account(payment)
    out = firsts.groupBy("fiscal_year", "payor1_id", "payor1_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("total_charges").alias("charges"),
        F.sum("total_payments").alias("payments"))
    return out.withColumn("collection_rate", _collection_rate())


def payor_revenue_by_service_line(payment: DataFrame) -> DataFrame:
    """Accounts and money totals per service line and primary payor.

    Pairs the payor mix of each service line with its charges, payments,
    adjustments and balances.  Each account counts once (its first payment
    row), so repeated payment keys do not double its amounts.
    """
    return payment_summary(payment, ["service_line", "payor1_id", "payor1_name"])


def _collection_rate() -> Column:
    return F.when(F.col("charges") != 0,
                  -F.col("payments").cast("double") / F.col("charges").cast("double"))


def _distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Identical header rows once; headers without an account dropped."""
    return accounts.filter(F.col("account_id").isNotNull()).distinct()


def collection_rate_by_fin_class(period: DataFrame) -> DataFrame:
    rows = period.distinct().select(
        braced_id(F.col("fin_class")).alias("fin_class_id"),
        label_name(F.col("fin_class")).alias("fin_class_name"),
        "account_id", "total_charges", "total_payments", "total_adjustments", "balance")
    keys = ["fin_class_id", "fin_class_name"]
    sums = rows.groupBy(*keys).agg(
        F.sum("total_charges").alias("charges"), F.sum("total_payments").alias("payments"),
        F.sum("total_adjustments").alias("adjustments"), F.sum("balance").alias("balance"))
    accts = _count_distinct_by(rows, keys, "account_id", "accounts")
    out = _join_on_groups(accts, sums, keys)
    return out.select(*keys, "accounts", "charges", "payments", "adjustments", "balance",
                      _collection_rate().alias("collection_rate"))


def _count_distinct_by(df: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """Distinct non-NULL ``counted`` per group, in two partially aggregated steps."""
    return (df.filter(F.col(counted).isNotNull()).select(*keys, counted).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def _join_on_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two per-group results (few rows) on nullable group keys."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__g_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__g_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "full")
    return joined.select(*[F.coalesce(F.col(k), F.col(f"__g_{k}")).alias(k) for k in keys],
                         *[c for c in joined.columns
                           if c not in keys and not c.startswith("__g_")])


AGE_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"),
               (180, "121-180"), (365, "181-365")]


def balance_aging_buckets(accounts: DataFrame) -> DataFrame:
    rows = _distinct_accounts(accounts).filter(F.col("balance") != 0)
    age = F.datediff(F.col("run_date"), F.to_date(F.col("discharge_ts")))
    bucket = F.when(F.col("discharge_ts").isNull(), F.lit("unknown"))
    for limit, name in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_365"))
    rows = rows.select(bucket.alias("bucket"), "account_id", "balance")
    sums = rows.groupBy("bucket").agg(F.sum("balance").alias("balance"))
    accts = _count_distinct_by(rows, ["bucket"], "account_id", "accounts")
    return accts.join(sums, "bucket").select("bucket", "accounts", "balance")


def provider_account_volume(accounts: DataFrame, rules: Rules) -> DataFrame:
    keys = ["attending_provider_name", "fiscal_year"]
    rows = _distinct_accounts(accounts).select(
        "attending_provider_name",
        fiscal_year(F.col("admit_ts"), rules.fiscal_start_month).alias("fiscal_year"),
        "account_id", "total_charges", "balance")
    sums = rows.groupBy(*keys).agg(F.sum("total_charges").alias("charges"),
                                   F.sum("balance").alias("balance"))
    accts = _count_distinct_by(rows, keys, "account_id", "accounts")
    return _join_on_groups(accts, sums, keys).select(*keys, "accounts", "charges", "balance")


def _payor1_rows(accounts: DataFrame) -> DataFrame:
    return _distinct_accounts(accounts).withColumn("payor1_id", braced_id(F.col("payor1")))


def bad_debt_rate_by_payor(accounts: DataFrame) -> DataFrame:
    per = (_payor1_rows(accounts).groupBy("payor1_id", "account_id")
           .agg(F.bool_or(F.coalesce(F.col("bad_debt") == "Y", F.lit(False))).alias("bad")))
    out = per.groupBy("payor1_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("bad_debt_accounts"))
    return out.withColumn("rate", _ratio("bad_debt_accounts", "accounts"))


def zero_balance_days_by_payor(accounts: DataFrame) -> DataFrame:
    rows = (_payor1_rows(accounts)
            .filter(F.col("billed_date").isNotNull() & F.col("zero_balance_date").isNotNull())
            .withColumn("days", F.datediff("zero_balance_date", "billed_date")))
    stats = rows.groupBy("payor1_id").agg(F.avg("days").alias("mean_days"),
                                          F.max("days").cast("int").alias("max_days"))
    accts = _count_distinct_by(rows, ["payor1_id"], "account_id", "accounts")
    return _join_on_groups(accts, stats, ["payor1_id"]).select(
        "payor1_id", "accounts", "mean_days", "max_days")


def unbilled_accounts(accounts: DataFrame) -> DataFrame:
    rows = _distinct_accounts(accounts).filter(F.col("billed_date").isNull())
    return rows.select(
        "account_id", "bill_status", "stop_bill", "total_charges",
        F.datediff(F.col("run_date"), F.to_date(F.col("discharge_ts"))).cast("int")
        .alias("days_since_discharge"))


def monthly_volume_by_department(encounters: DataFrame, rules: Rules) -> DataFrame:
    rows = encounters.filter(F.col("admit_ts").isNotNull() & F.col("encounter_id").isNotNull())
    code = F.col("appt_status_code")
    per = rows.groupBy("dept_id", month_start(F.col("admit_ts")).alias("month"),
                       "encounter_id").agg(
        F.bool_or(F.coalesce(code.isin(list(rules.completed_status)), F.lit(False)))
        .alias("completed"),
        F.bool_or(F.coalesce(code == "3", F.lit(False))).alias("canceled"),
        F.bool_or(F.coalesce(code == "4", F.lit(False))).alias("no_show"))
    return per.groupBy("dept_id", "month").agg(
        F.count(F.lit(1)).alias("encounters"),
        *[F.count(F.when(F.col(c), F.lit(1))).alias(c)
          for c in ("completed", "canceled", "no_show")])


def cancellation_rate_by_visit_type(encounters: DataFrame) -> DataFrame:
    rows = encounters.filter(F.col("visit_type_id").isNotNull()
                             & F.col("encounter_id").isNotNull()
                             & F.col("appt_status_code").isNotNull())
    per = rows.groupBy("visit_type_id", "encounter_id").agg(
        F.bool_or(F.col("appt_status_code") == "3").alias("canceled"),
        F.bool_or(F.col("appt_status_code") == "4").alias("no_show"))
    out = per.groupBy("visit_type_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(F.when(F.col("canceled"), F.lit(1))).alias("canceled"),
        F.count(F.when(F.col("no_show"), F.lit(1))).alias("no_show"))
    return out.withColumn(
        "rate", (F.col("canceled") + F.col("no_show")).cast("double") / F.col("encounters"))


def _completed_rows(encounters: DataFrame, rules: Rules, *required: str) -> DataFrame:
    cond = F.col("appt_status_code").isin(list(rules.completed_status))
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return encounters.filter(cond)


def encounters_per_account_by_fiscal_year(encounters: DataFrame, rules: Rules,
                                          cap: int = 10) -> DataFrame:
    rows = _completed_rows(encounters, rules, "account_id", "encounter_id", "admit_ts")
    per = (rows.select(fiscal_year(F.col("admit_ts"), rules.fiscal_start_month)
                       .alias("fiscal_year"), "account_id", "encounter_id").distinct()
           .groupBy("fiscal_year", "account_id").agg(F.count(F.lit(1)).alias("c")))
    bucket = F.when(F.col("c") > cap, F.lit(f"over_{cap}")).otherwise(F.col("c").cast("string"))
    return per.groupBy("fiscal_year", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("accounts"))


def fiscal_year_growth_by_department(encounters: DataFrame, rules: Rules) -> DataFrame:
    rows = _completed_rows(encounters, rules, "encounter_id", "admit_ts")
    counts = (rows.select("dept_id", fiscal_year(F.col("admit_ts"), rules.fiscal_start_month)
                          .alias("fiscal_year"), "encounter_id").distinct()
              .groupBy("dept_id", "fiscal_year").agg(F.count(F.lit(1)).alias("encounters")))
    prior = counts.select(F.col("dept_id").alias("__dept"),
                          (F.col("fiscal_year") + 1).alias("__fy"),
                          F.col("encounters").alias("prior"))
    joined = counts.join(prior, counts["dept_id"].eqNullSafe(prior["__dept"])
                         & (counts["fiscal_year"] == prior["__fy"]), "left")
    prior_count = F.coalesce(F.col("prior"), F.lit(0)).cast("bigint")
    return joined.select("dept_id", "fiscal_year", "encounters", prior_count.alias("prior"),
                         F.when(prior_count != 0, (F.col("encounters") - prior_count)
                                .cast("double") / prior_count).alias("growth"))


def days_between_visits(encounters: DataFrame, rules: Rules) -> DataFrame:
    """Previous completed encounter of the account and the days since it.

    Encounters are first reduced to one row each (earliest time, partially
    aggregated before the shuffle).  The previous visit is then found month by
    month rather than in one window per account, so a very busy account is
    spread over many tasks.
    """
    rows = _completed_rows(encounters, rules, "account_id", "encounter_id", "admit_ts")
    visits = rows.groupBy("account_id", "encounter_id").agg(F.min("admit_ts").alias("admit_ts"))
    paired = previous_within_key(visits, "account_id", ["admit_ts", "encounter_id"],
                                 ["encounter_id", "admit_ts"], month_start(F.col("admit_ts")), prefix="__prev_")
    return paired.select(
        "account_id", "encounter_id", "admit_ts",
        F.col("__prev_encounter_id").alias("previous_encounter_id"),
        F.datediff(F.to_date(F.col("admit_ts")), F.to_date(F.col("__prev_admit_ts")))
        .cast("int").alias("days_since_previous"))


def return_visit_rate_by_fiscal_year(encounters: DataFrame, rules: Rules,
                                     within_days: int = 30) -> DataFrame:
    """Completed visits per fiscal year and the share that are return visits.

    A return visit follows the account's previous completed visit by at most
    ``within_days`` days (a measure of follow-up load and revisits).  Built on
    ``days_between_visits``, so no account is ever gathered into one task.
    """
    visits = days_between_visits(encounters, rules)
    returned = F.col("days_since_previous") <= F.lit(within_days)
    out = visits.groupBy(fiscal_year(F.col("admit_ts"), rules.fiscal_start_month)
                         .alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(returned, F.lit(1))).alias("return_visits"))
    return out.withColumn("share", _ratio("return_visits", "visits"))


def one_row_per_transaction(charge_lines: DataFrame) -> DataFrame:
    """Charge lines with each transaction once (copies share every value)."""
    return charge_lines.dropDuplicates(["tx_id"])


def charge_volume_by_procedure(charge_lines: DataFrame, rules: Rules) -> DataFrame:
    tx = one_row_per_transaction(charge_lines)
    tele = has_slot_token(F.col("modifiers"), rules.telehealth_modifier)
    return tx.groupBy("hcpcs_code", F.year("service_date").alias("service_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("units").cast("bigint")).alias("units"),
        F.sum("charge_amount").alias("amount"),
        F.count(F.when(tele, F.lit(1))).alias("telehealth_lines"))


def unmatched_period_accounts(payment: DataFrame, encounters: DataFrame) -> DataFrame:
    """Why payment rows found no prioritized encounter."""
    unmatched = payment.filter(F.col("enc_account_id").isNull()).select(
        "account_id", "primary_encounter_id")
    ids = (encounters.filter(F.col("encounter_id").isNotNull())
           .select(F.col("encounter_id").alias("__id")).distinct()
           .withColumn("__found", F.lit(True)))
    pairs = (encounters.filter(F.col("encounter_id").isNotNull()
                               & F.col("account_id").isNotNull())
             .select(F.col("encounter_id").alias("__pid"), F.col("account_id").alias("__pacct"))
             .distinct().withColumn("__same", F.lit(True)))
    j = unmatched.join(ids, unmatched["primary_encounter_id"] == ids["__id"], "left")
    j = j.join(pairs, (j["primary_encounter_id"] == pairs["__pid"])
               & (j["account_id"] == pairs["__pacct"]), "left")
    reason = (F.when(F.col("primary_encounter_id").isNull(), "no_primary_encounter")
              .when(F.col("__found").isNull(), "encounter_not_found")
              .when(F.col("__same").isNull(), "other_account")
              .otherwise("not_prioritized"))
    return j.select("account_id", "primary_encounter_id", reason.alias("reason"))


DRILLDOWN = ["fiscal_year", "service_line", "clinic_group", "dept_id"]


def dashboard_drilldown(encounters: DataFrame, clinic_groups: DataFrame, accounts: DataFrame, rules: Rules,
                        stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Distinct completed encounters, accounts and patients at every level from everything down to a department.

    Each thing counted becomes a row of its own per level.  All rows of a thing are brought to one
    task first, which makes the levels and drops repeats, and a second grouping counts; so rows are moved
    once rather than once per level, and the top level, which holds everything, is spread over all tasks too.
    """
    groups = clinic_groups.select("dept_id", "clinic_group", F.upper(F.rtrim("service_line")).alias("service_line")).distinct()
    visits = (encounters.filter(F.col("appt_status_code").isin(list(rules.completed_status)))
              .filter("encounter_id is not null and admit_ts is not null")
              .select(fiscal_year(F.col("admit_ts"), rules.fiscal_start_month).alias("fiscal_year"), "dept_id", "encounter_id", "account_id")
              .distinct().join(groups, "dept_id", "left"))
    visits = stage(visits, "visits")
    of_account = visits.filter("account_id is not null").select(*DRILLDOWN, "account_id").distinct()
    patients = accounts.filter("account_id is not null and patient_mrn is not null").select("account_id", "patient_mrn").distinct()
    counted = {"encounters": visits.select(*DRILLDOWN, F.col("encounter_id").cast("string").alias("thing")),
               "accounts": of_account.select(*DRILLDOWN, F.col("account_id").cast("string").alias("thing")),
               "patients": of_account.join(patients, "account_id").select(*DRILLDOWN, F.col("patient_mrn").alias("thing"))}
    things = reduce(DataFrame.unionByName, [df.withColumn("kind", F.lit(kind)) for kind, df in counted.items()])
    things = deal_out(things, len(counted) * visits.count(), "kind", "thing")
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(DRILLDOWN)))).alias("level")
    per_level = things.select(levels, "*").withColumns({c: F.when(F.col("level") > i, F.col(c)) for i, c in enumerate(DRILLDOWN)})
    distinct = per_level.groupBy("level", *DRILLDOWN, "kind", "thing").agg(F.lit(1))
    return distinct.groupBy("level", *DRILLDOWN).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in counted])
