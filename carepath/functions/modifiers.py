"""Splitting of packed modifier lists such as ``25,GT,95``.

A list is cut at every comma and period into parts, left to right.  Up to
four parts fill four slots (an empty part is NULL); a list with more parts
fills none, as the four-slot parser used for the original extract did.
Nothing is trimmed or case-folded, so ``' 95'`` is not ``'95'``.

The ``lenient`` option reads lists as a person would: parts are trimmed,
and a list with more than four parts still fills its four slots from the
first four parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 4


def modifier_parts(modifiers: Column, lenient: bool = False) -> Column:
    """All parts of the list, empty ones included; NULL for a NULL list."""
    parts = F.split(modifiers, "[,.]", -1)
    return F.transform(parts, lambda p: F.trim(p)) if lenient else parts


def modifier_slots(modifiers: Column, slots: int = SLOTS, lenient: bool = False) -> list[Column]:
    parts = modifier_parts(modifiers, lenient)
    fits = F.lit(True) if lenient else F.size(parts) <= F.lit(slots)
    return [F.when(fits, F.nullif(F.get(parts, F.lit(i)), F.lit("")))
            for i in range(slots)]


def has_slot_token(modifiers: Column, token: str, slots: int = SLOTS,
                   lenient: bool = False) -> Column:
    """True when one of the first ``slots`` slots equals ``token`` exactly.

    The substring test in front is a cheap prefilter that lets most lines
    skip the split.
    """
    parts = modifier_parts(modifiers, lenient)
    if lenient:
        in_slots = F.array_contains(F.slice(parts, 1, slots), F.lit(token))
    else:
        in_slots = (F.size(parts) <= F.lit(slots)) & F.array_contains(parts, F.lit(token))
    return (F.coalesce(modifiers.contains(token), F.lit(False))
            & F.coalesce(in_slots, F.lit(False)))
