"""Telehealth tests on billing detail.

An account is billed as telehealth when one of its charge lines carries the
telehealth modifier in one of the first four modifier slots, or has a
procedure code starting with the telehealth prefix.  Both tests are computed
in one pass over the charge lines and reduced to one row per account, which
is then joined to encounter or payment rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.modifiers import has_slot_token, modifier_slots
from carepath.rules import Rules


def modifier_test(rules: Rules, lenient: bool = False) -> Column:
    """The modifier in one of the four slots (``lenient``: trimmed parts, any length)."""
    return has_slot_token(F.col("modifiers"), rules.telehealth_modifier, lenient=lenient)


def procedure_test(rules: Rules) -> Column:
    return F.coalesce(F.col("hcpcs_code").startswith(rules.telehealth_procedure_prefix),
                      F.lit(False))


def telehealth_modifier_lines(charge_lines: DataFrame, rules: Rules,
                              lenient: bool = False) -> DataFrame:
    """Distinct (account, modifier list) pairs that bill the modifier, with slots."""
    pairs = (charge_lines
             .filter(modifier_test(rules, lenient))
             .select("account_id", "modifiers")
             .distinct())
    slots = modifier_slots(F.col("modifiers"), lenient=lenient)
    return pairs.select("account_id", "modifiers",
                        *[s.alias(f"modifier_{i + 1}") for i, s in enumerate(slots)])


def account_telehealth_flags(charge_lines: DataFrame, rules: Rules,
                             lenient: bool = False) -> DataFrame:
    """One row per account with a telehealth line: ``by_modifier``, ``by_procedure``.

    Partial aggregation runs before the shuffle, so an account with very
    many lines costs no more than one row per task.
    """
    mod = modifier_test(rules, lenient)
    proc = procedure_test(rules)
    return (charge_lines
            .filter(F.col("account_id").isNotNull() & (mod | proc))
            .groupBy("account_id")
            .agg(F.bool_or(mod).alias("by_modifier"),
                 F.bool_or(proc).alias("by_procedure")))


def telehealth_since(charge_lines: DataFrame, rules: Rules) -> DataFrame:
    """When each account's first telehealth line of either kind arrived: ``modifier_since``, ``procedure_since``."""
    mod, proc = modifier_test(rules), procedure_test(rules)
    return (charge_lines.filter(F.col("account_id").isNotNull() & (mod | proc)).groupBy("account_id")
            .agg(F.min(F.when(mod, F.col("loaded_at"))).alias("modifier_since"),
                 F.min(F.when(proc, F.col("loaded_at"))).alias("procedure_since")))


def attach_billing_flags(df: DataFrame, flags: DataFrame, key: str = "account_id",
                         modifier_name: str = "telehealth_modifier",
                         procedure_name: str = "telehealth_procedure") -> DataFrame:
    """Add 'Y'/NULL flags for accounts found in ``flags``; keeps the row count.

    ``flags`` has one row per account, so the left join never repeats rows.
    Rows whose key is NULL never match.
    """
    f = flags.select(F.col("account_id").alias("__flag_key"),
                     F.col("by_modifier").alias("__by_modifier"),
                     F.col("by_procedure").alias("__by_procedure"))
    joined = df.join(f, df[key] == f["__flag_key"], "left")
    return (joined
            .withColumn(modifier_name, F.when(F.col("__by_modifier"), F.lit("Y")))
            .withColumn(procedure_name, F.when(F.col("__by_procedure"), F.lit("Y")))
            .drop("__flag_key", "__by_modifier", "__by_procedure"))


def yes_no(test: Column, otherwise: str | None = "N") -> Column:
    """'Y' when ``test`` holds; ``otherwise`` (default 'N', or NULL) when not."""
    flag = F.when(F.coalesce(test, F.lit(False)), F.lit("Y"))
    return flag.otherwise(F.lit(otherwise)) if otherwise is not None else flag
