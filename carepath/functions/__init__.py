"""Column expressions shared by the pipelines (all JVM-side built-ins)."""

from carepath.functions.calendar import (calendar_year, fiscal_month, fiscal_year,
                                         in_period, month_name, month_start)
from carepath.functions.labels import braced_id, label_issue, label_name
from carepath.functions.modifiers import has_slot_token, modifier_parts, modifier_slots
from carepath.functions.text import normalized, strip_quotes

__all__ = [
    "calendar_year", "fiscal_month", "fiscal_year", "in_period", "month_name",
    "month_start", "braced_id", "label_issue", "label_name", "has_slot_token",
    "modifier_parts", "modifier_slots", "normalized", "strip_quotes",
]
