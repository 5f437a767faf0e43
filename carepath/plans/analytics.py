"""Approximate dashboard counts, review sampling, bad-debt risk and a
revenue projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.calendar import fiscal_month, fiscal_year, month_start
from carepath.functions.labels import braced_id
from carepath.operators.keys import first_row_per_key
from carepath.operators.sampling import stratified_sample
from carepath.rules import Rules


def approx_patients_by_month(accounts: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ distinct patients and accounts per admission month."""
    rows = accounts.filter(F.col("admit_ts").isNotNull())
    return rows.groupBy(month_start(F.col("admit_ts")).alias("month")).agg(
        F.approx_count_distinct("patient_mrn", rsd).alias("patients"),
        F.approx_count_distinct("account_id", rsd).alias("accounts"))


def approx_charge_quantiles_by_payor(accounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of charges per primary payor.

    percentile_approx keeps a bounded summary per group (rank error about
    n / accuracy), merged across tasks, so large payors cost no more memory
    than small ones.
    """
    rows = (accounts.filter(F.col("account_id").isNotNull()).distinct()
            .withColumn("payor1_id", braced_id(F.col("payor1"))))
    q = rows.groupBy("payor1_id").agg(
        F.percentile_approx("total_charges", [0.5, 0.9, 0.99], accuracy).alias("q"))
    accts = (rows.select("payor1_id", "account_id").distinct()
             .groupBy("payor1_id").agg(F.count(F.lit(1)).alias("accounts")))
    r = q.withColumnRenamed("payor1_id", "__p")
    joined = accts.join(r, accts["payor1_id"].eqNullSafe(r["__p"]))
    money = "decimal(18,2)"
    return joined.select("payor1_id", "accounts",
                         F.col("q")[0].cast(money).alias("p50"),
                         F.col("q")[1].cast(money).alias("p90"),
                         F.col("q")[2].cast(money).alias("p99"))


def top_visit_types(encounters: DataFrame, rules: Rules, share: float = 0.01) -> DataFrame:
    """Visit types holding at least ``share`` of a fiscal year's completed rows.

    Counts are exact: a grouped count with partial aggregation is as cheap
    as a sketch here and has no error.
    """
    rows = encounters.filter(F.col("appt_status_code").isin(list(rules.completed_status))
                             & F.col("visit_type_id").isNotNull()
                             & F.col("admit_ts").isNotNull())
    fy = fiscal_year(F.col("admit_ts"), rules.fiscal_start_month).alias("fiscal_year")
    counts = rows.groupBy(fy, "visit_type_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("fiscal_year").agg(F.sum("rows").alias("__n"))
    return (counts.join(totals, "fiscal_year")
            .filter(F.col("rows") >= F.col("__n") * F.lit(share))
            .select("fiscal_year", "visit_type_id", "rows"))


def review_sample_by_clinic_group(payment: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    rows = payment.select("account_id", "primary_encounter_id", "clinic_group")
    sample = stratified_sample(rows, "clinic_group", k, seed)
    return sample.select("account_id", "primary_encounter_id", "clinic_group", "stratum_rows")


CATEGORICAL = ["fin_class_id", "payor1_id", "account_class", "base_class", "billing_type",
               "admit_type", "hospital_service", "patient_status"]


def _category(c):
    """A category label for encoding: NULL and empty text become 'none'."""
    return F.concat(F.lit("v:"), F.coalesce(F.nullif(c, F.lit("")), F.lit("none")))


def account_features(accounts: DataFrame) -> DataFrame:
    """One row per account with its label and model inputs.

    The label is a bad-debt flag on any of the account's rows; features
    come from the account's first row and leave out the balance, the
    zero-balance date and the flag itself.
    """
    known = accounts.filter(F.col("account_id").isNotNull())
    label = known.groupBy("account_id").agg(
        F.max(F.coalesce(F.col("bad_debt") == "Y", F.lit(False)).cast("double")).alias("label"))
    cols = ["fin_class", "payor1", "account_class", "base_class", "billing_type", "admit_type",
            "hospital_service", "patient_status", "total_charges", "total_payments",
            "total_adjustments", "length_of_stay", "stop_bill", "payor2"]
    first = first_row_per_key(known, "account_id", cols, keep=cols)
    charges = F.coalesce(F.col("total_charges").cast("double"), F.lit(0.0))
    feats = first.select(
        "account_id",
        _category(braced_id(F.col("fin_class"))).alias("fin_class_id"),
        _category(braced_id(F.col("payor1"))).alias("payor1_id"),
        *[_category(F.col(c)).alias(c) for c in CATEGORICAL[2:]],
        F.log1p(F.greatest(charges, F.lit(0.0))).alias("log_charges"),
        F.when(charges > 0, -F.coalesce(F.col("total_payments").cast("double"), F.lit(0.0))
               / charges).otherwise(0.0).alias("paid_share"),
        F.when(charges > 0, -F.coalesce(F.col("total_adjustments").cast("double"), F.lit(0.0))
               / charges).otherwise(0.0).alias("adjusted_share"),
        F.coalesce(F.col("length_of_stay").cast("double"), F.lit(0.0)).alias("length_of_stay"),
        F.col("stop_bill").isNotNull().cast("double").alias("on_hold"),
        F.col("payor2").isNotNull().cast("double").alias("has_second_payor"))
    return feats.join(label, "account_id")


def bad_debt_risk(accounts: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Logistic-regression probability of bad debt for every account.

    ``stage`` keeps the model's inputs, which every step of the fit and the scoring read.

    Categorical inputs are one-hot encoded with an intercept and no
    regularisation, so the mean predicted risk of each financial class
    equals its observed bad-debt rate at convergence.
    """
    data = stage(account_features(accounts), "features")
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], dropLast=True)
    numeric = ["log_charges", "paid_share", "adjusted_share", "length_of_stay", "on_hold",
               "has_second_payor"]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + numeric,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            maxIter=200, tol=1e-9, standardization=True)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(data)
    scored = model.transform(data)
    return scored.select("account_id", vector_to_array("probability")[1].alias("risk"))


def revenue_projection(accounts: DataFrame, completed: DataFrame, rules: Rules,
                       most_growth: float = 1.5) -> DataFrame:
    """Monthly payments per clinic group projected for the next fiscal year.

    Each account is assigned the clinic group of its primary encounter
    (first completed row in key order; NULL when none).  Payments
    (credits, so negated) are summed by fiscal year and month of admission.
    The projection for the year after the last year with data is the same
    month of that last year, 0 where it had no payments, scaled by the group's
    growth over the year before.  Growth counts up to ``most_growth`` and down
    to its inverse, as a larger jump is rather a change of scope than a trend;
    without payments in the year before there is no scaling.  Every group
    has all 12 months.
    """
    groups = first_row_per_key(
        completed.filter(F.col("account_id").isNotNull()).withColumn(
            "__key", F.struct("account_id", "encounter_id")),
        "__key", ["dept_id", "clinic_group"], keep=["clinic_group"])
    groups = groups.select(F.col("__key.account_id").alias("__a"),
                           F.col("__key.encounter_id").alias("__e"), "clinic_group")
    acct = accounts.filter(F.col("account_id").isNotNull() & F.col("admit_ts").isNotNull()).distinct()
    joined = acct.join(groups, (acct["account_id"] == groups["__a"])
                       & (acct["primary_encounter_id"] == groups["__e"]), "left")
    fy = fiscal_year(F.col("admit_ts"), rules.fiscal_start_month)
    fm = fiscal_month(F.col("admit_ts"), rules.fiscal_start_month)
    monthly = joined.groupBy("clinic_group", fy.alias("fiscal_year"), fm.alias("fiscal_month")).agg(
        F.coalesce(-F.sum("total_payments"), F.lit(0)).alias("payments"))
    # From here on there is one row per group and month, however many accounts there are.
    monthly = monthly.withColumn("last", F.max("fiscal_year").over(Window.partitionBy(F.lit(0))))
    latest = F.col("fiscal_year") == F.col("last")
    yearly = monthly.groupBy("clinic_group", "last").agg(
        F.map_from_entries(F.collect_list(F.when(latest, F.struct("fiscal_month", "payments")))).alias("months"),
        F.sum(F.when(latest, F.col("payments"))).cast("double").alias("now"),
        F.sum(F.when(F.col("fiscal_year") == F.col("last") - 1, F.col("payments"))).cast("double").alias("before"))
    growth = F.when(F.col("before") > 0, F.greatest(
        F.lit(1 / most_growth), F.least(F.lit(most_growth), F.col("now") / F.col("before"))))
    labels = F.array(*[fiscal_month(F.lit(f"2000-{m:02d}-01").cast("date"), rules.fiscal_start_month)
                       for m in range(1, 13)])
    out = yearly.withColumn("fiscal_month", F.explode(labels))
    basis = F.coalesce(F.try_element_at("months", F.col("fiscal_month")), F.lit(0)).cast("decimal(28,2)")
    return out.select(
        "clinic_group", (F.col("last") + 1).alias("fiscal_year"), "fiscal_month", basis.alias("basis_payments"),
        F.round(basis.cast("double") * F.coalesce(growth, F.lit(1.0)), 2).cast("decimal(28,2)")
        .alias("projected_payments"))
