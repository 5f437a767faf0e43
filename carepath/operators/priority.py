"""Visit and department priorities and the per-account priority score.

A completed encounter row gets a visit tier (1 most important) from the
typed visit-priority list and a department priority from first-match rules.
Their sum, multiplied by how many rows share the encounter's keys, is the
row's score; an account's best (lowest) score is attached to all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.text import normalized, strip_quotes
from carepath.operators.keys import attach_per_key
from carepath.operators.lookups import attach_department_lookups
from carepath.operators.telehealth import yes_no
from carepath.rules import Rules

# Columns that identify a completed-encounter row.
COMPLETED_KEYS = [
    "account_id", "encounter_id", "dept_id", "dept_name", "clinic_group",
    "service_line", "visit_type_id", "visit_type_name", "visit_priority",
    "enc_type_code", "enc_type",
]

# The same keys without encounter type: rows differing only there share a score.
SCORE_KEYS = [k for k in COMPLETED_KEYS if k not in ("enc_type_code", "enc_type")]

# Deterministic order of an account's rows, used to pick one row per account.
ROW_ORDER = [
    "encounter_id", "dept_id", "dept_name", "clinic_group", "service_line",
    "visit_type_id", "visit_type_name", "enc_type_code", "enc_type",
]

COMPLETED_COLUMNS = [
    "account_id", "encounter_id", "n_encounters", "n_depts", "dept_id", "dept_name",
    "clinic_group", "service_line", "dept_priority", "visit_type_id",
    "telehealth_visit", "visit_type_name", "visit_priority", "enc_type_code",
    "enc_type", "telehealth_encounter",
]


def load_priority_list(lines: DataFrame) -> DataFrame:
    """Typed list lines to distinct (visit_type_id, tier).

    Quotes are removed, lines split at commas, pieces trimmed and blanks
    dropped; codes otherwise keep their exact text.
    """
    pieces = lines.select(
        F.col("tier"),
        F.explode(F.split(strip_quotes(F.col("line")), ",")).alias("piece"))
    return (pieces
            .select(F.regexp_replace("piece", r"^\s+|\s+$", "").alias("visit_type_id"), "tier")
            .filter(F.col("visit_type_id") != "")
            .distinct())


def visit_tiers(priority_list: DataFrame) -> DataFrame:
    """One tier per visit type: the smallest if a code is listed twice."""
    return (priority_list.groupBy("visit_type_id")
            .agg(F.min("tier").cast("int").alias("visit_priority")))


def attach_visit_priority(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Left-join the tier of ``visit_type_id``; unlisted types get NULL."""
    return df.join(tiers, "visit_type_id", "left")


def department_priority(rules: Rules, dept_id: Column | None = None,
                        service_line: Column | None = None) -> Column:
    """First matching rule: lab department 2, aid department 3, a priority
    service line 1, otherwise 3.  Never NULL."""
    dept = F.col("dept_id") if dept_id is None else dept_id
    line = F.col("service_line") if service_line is None else service_line
    priority_lines = sorted({s.rstrip(" ").upper() for s in rules.priority1_service_lines})
    return (F.when(dept.isin(list(rules.lab_depts)), F.lit(2))
            .when(dept.isin(list(rules.aid_depts)), F.lit(3))
            .when(normalized(line).isin(priority_lines), F.lit(1))
            .otherwise(F.lit(3)))


def department_rule_matches(rules: Rules) -> Column:
    """How many of the three department rules a row matches (0-3)."""
    priority_lines = sorted({s.rstrip(" ").upper() for s in rules.priority1_service_lines})
    tests = [F.col("dept_id").isin(list(rules.lab_depts)),
             F.col("dept_id").isin(list(rules.aid_depts)),
             normalized(F.col("service_line")).isin(priority_lines)]
    return sum(F.coalesce(t, F.lit(False)).cast("int") for t in tests)


def completed_encounters(encounters: DataFrame, clinic_groups: DataFrame,
                         tiers: DataFrame, rules: Rules, counts: bool = True) -> DataFrame:
    """Completed encounters with a visit type, deduplicated on their keys.

    ``n_encounters`` counts the output rows of the account (NULL accounts
    together) that have an encounter; ``n_depts`` counts the rows of the
    encounter (across accounts) that have a department.  Both are computed
    as grouped counts (partially aggregated before the shuffle) and joined
    back, so a hot key never lands whole in one task.  ``counts=False`` leaves
    both out, for callers that only need the scores.
    """
    base = (encounters
            .filter(F.col("appt_status_code").isin(list(rules.completed_status))
                    & F.col("visit_type_id").isNotNull())
            .select("account_id", "encounter_id", "dept_id", "dept_name",
                    "enc_type_code", "enc_type", "visit_type_id", "visit_type_name"))
    base = attach_department_lookups(base, clinic_groups=clinic_groups)
    base = attach_visit_priority(base, tiers)
    base = base.select(*COMPLETED_KEYS).distinct()

    if not counts:
        return _completed_columns(base, rules)
    per_encounter = base.groupBy("encounter_id").agg(F.count("dept_id").alias("n_depts"))
    per_account = base.groupBy("account_id").agg(
        F.count("encounter_id").alias("n_encounters"))
    out = attach_per_key(base, per_encounter, "encounter_id")
    out = attach_per_key(out, per_account, "account_id")
    return _completed_columns(out, rules, "n_encounters", "n_depts")


def _completed_columns(rows: DataFrame, rules: Rules, *counts: str) -> DataFrame:
    return rows.select(
        "account_id", "encounter_id", *counts, "dept_id",
        "dept_name", "clinic_group", "service_line",
        department_priority(rules).alias("dept_priority"),
        "visit_type_id",
        yes_no(F.col("visit_type_id").isin(list(rules.telehealth_visit_types)))
        .alias("telehealth_visit"),
        "visit_type_name", "visit_priority", "enc_type_code", "enc_type",
        yes_no(F.col("enc_type_code").isin(list(rules.telehealth_enc_types)))
        .alias("telehealth_encounter"))


def with_scores(completed: DataFrame) -> DataFrame:
    """Every completed row with ``score``.

    score = (visit_priority + dept_priority) x rows sharing the score keys,
    NULL when the visit type has no tier.  The score keys include the
    account, so rows without an account score among themselves only and
    never change a known account's scores.
    """
    # The score keys include the encounter, so this window has no hot partition.
    share = F.count(F.lit(1)).over(Window.partitionBy(*SCORE_KEYS))
    return completed.withColumn(
        "score",
        (F.col("visit_priority") + F.col("dept_priority")).cast("bigint") * share)


def known_accounts(scored: DataFrame) -> DataFrame:
    """Scored rows that have an account."""
    return scored.filter(F.col("account_id").isNotNull())


def row_scores(completed: DataFrame) -> DataFrame:
    """Completed rows of known accounts with ``score``."""
    return known_accounts(with_scores(completed))


def best_scores(scored: DataFrame) -> DataFrame:
    """(account_id, top_priority): each account's smallest row score.

    A plain grouped minimum, partially aggregated before the shuffle, so a
    busy account costs one row per task.
    """
    return scored.groupBy("account_id").agg(F.min("score").alias("top_priority"))


def attach_best_score(df: DataFrame, best: DataFrame, key: str = "account_id") -> DataFrame:
    """Left-join ``top_priority`` of the account in ``key`` (NULL keys get NULL)."""
    b = best.withColumnRenamed("account_id", "__acct")
    return df.join(b, df[key] == b["__acct"], "left").drop("__acct")


def scored_encounters(completed: DataFrame) -> DataFrame:
    """``row_scores`` plus ``top_priority``, the account's smallest score,
    from a grouped minimum joined back on the account."""
    scored = row_scores(completed)
    return attach_best_score(scored, best_scores(scored))


def prioritized_encounters(completed: DataFrame) -> DataFrame:
    """Completed rows of known accounts, each with its account's best score."""
    return prioritized_from_scores(row_scores(completed))


def prioritized_from_scores(scored: DataFrame) -> DataFrame:
    """``prioritized_encounters`` from already scored rows."""
    return attach_best_score(scored, best_scores(scored)).select(*COMPLETED_COLUMNS,
                                                                  "top_priority")


def visit_priority_catalog(encounters: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every observed (visit type, name) pair with its tier; any status or date."""
    pairs = (encounters.filter(F.col("visit_type_id").isNotNull())
             .select("visit_type_id", "visit_type_name").distinct())
    return attach_visit_priority(pairs, tiers).select(
        "visit_type_id", "visit_type_name", "visit_priority")


def clean_priority_lines(lines: DataFrame) -> DataFrame:
    """Priority-list lines with every quote removed, nothing else changed."""
    return lines.select("line_no", "tier", strip_quotes(F.col("line")).alias("line"))
