"""Business rules as parameters.

The rules (which status means completed, which codes mean telehealth, the
reporting period, department priorities ...) change over time, so they are
data: a ``rule_codes`` table with one row per (rule, code), turned into one
frozen ``Rules`` value.  The rule table is configuration, a few dozen rows, so
its distinct codes are read to the driver once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

# The rules that from_pairs reads; rows of other rules stay where they are.
RULE_NAMES = ("completed_status", "valid_patient", "telehealth_modifier", "telehealth_procedure_prefix",
              "telehealth_enc_type", "telehealth_visit_type", "lab_dept", "aid_dept", "priority1_service_line",
              "period_start", "period_end", "fiscal_start_month")


@dataclass(frozen=True)
class Rules:
    completed_status: tuple[str, ...] = ("2",)
    valid_patient: tuple[str, ...] = ("Y",)
    telehealth_modifier: str = "95"
    telehealth_procedure_prefix: str = "9944"
    telehealth_enc_types: tuple[str, ...] = ("70", "76", "2532")
    telehealth_visit_types: tuple[str, ...] = ()
    lab_depts: tuple[str, ...] = ()
    aid_depts: tuple[str, ...] = ()
    priority1_service_lines: tuple[str, ...] = ()
    period_start: dt.date = dt.date(2021, 7, 1)
    period_end: dt.date = dt.date(2022, 5, 31)
    fiscal_start_month: int = 7

    @classmethod
    def from_codes(cls, rule_codes: DataFrame) -> "Rules":
        """Build the rules from a (rule, code) table."""
        rows = rule_codes.filter(rule_codes["rule"].isin(*RULE_NAMES)).select("rule", "code").collect()
        return cls.from_pairs((r["rule"], r["code"]) for r in rows)

    @classmethod
    def from_pairs(cls, pairs) -> "Rules":
        codes: dict[str, list[str]] = {}
        for rule, code in pairs:
            if rule is None or code is None:
                continue
            bucket = codes.setdefault(rule, [])
            if code not in bucket:
                bucket.append(code)

        def many(rule, default):
            return tuple(codes[rule]) if rule in codes else default

        def one(rule, default):
            values = codes.get(rule)
            if not values:
                return default
            if len(values) > 1:
                raise ValueError(f"rule {rule!r} must have one code, has {len(values)}")
            return values[0]

        base = cls()
        return cls(
            completed_status=many("completed_status", base.completed_status),
            valid_patient=many("valid_patient", base.valid_patient),
            telehealth_modifier=one("telehealth_modifier", base.telehealth_modifier),
            telehealth_procedure_prefix=one("telehealth_procedure_prefix",
                                            base.telehealth_procedure_prefix),
            telehealth_enc_types=many("telehealth_enc_type", base.telehealth_enc_types),
            telehealth_visit_types=many("telehealth_visit_type", base.telehealth_visit_types),
            lab_depts=many("lab_dept", base.lab_depts),
            aid_depts=many("aid_dept", base.aid_depts),
            priority1_service_lines=many("priority1_service_line",
                                         base.priority1_service_lines),
            period_start=dt.date.fromisoformat(one("period_start", base.period_start.isoformat())),
            period_end=dt.date.fromisoformat(one("period_end", base.period_end.isoformat())),
            fiscal_start_month=int(one("fiscal_start_month", str(base.fiscal_start_month))),
        )
