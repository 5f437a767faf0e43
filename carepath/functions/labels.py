"""Parsing of ``Name {id}`` labels (financial class and payors).

The id is the text between the first ``{`` and the first ``}``; the name is
the text before the ``{`` less one character (the separating space).  Where
the original string arithmetic would fail (no brace, a brace first, an
unclosed brace) the result is NULL; with ``strict`` the query fails on such
a label instead, naming it, as the original extract did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _or_fail(value: Column, ok: Column, label: Column, strict: bool) -> Column:
    if not strict:
        return F.when(ok, value)
    failure = F.raise_error(F.concat(F.lit("malformed label: "), label))
    return F.when(label.isNull() | ok, value).otherwise(failure.cast("string"))


def braced_id(label: Column, strict: bool = False) -> Column:
    opening = F.instr(label, "{")
    closing = F.instr(label, "}")
    return _or_fail(F.substring(label, opening + 1, closing - opening - 1),
                    (opening > 0) & (closing > opening), label, strict)


def label_name(label: Column, strict: bool = False) -> Column:
    opening = F.instr(label, "{")
    return _or_fail(F.substring(label, F.lit(1), opening - 2), opening >= 2, label, strict)


def label_issue(label: Column) -> Column:
    """First problem that keeps a label from the ``Name {id}`` form, else NULL.

    ``no_brace``, ``no_name`` (brace first), ``unclosed`` (no ``}`` after the
    first ``{``), ``empty_id`` and ``no_space`` (no space before the brace,
    so the name loses a letter).
    """
    opening = F.instr(label, "{")
    after = F.substring(label, opening + 1, F.length(label))
    return (F.when(opening == 0, F.lit("no_brace"))
            .when(opening == 1, F.lit("no_name"))
            .when(F.instr(after, "}") == 0, F.lit("unclosed"))
            .when(F.instr(after, "}") == 1, F.lit("empty_id"))
            .when(F.substring(label, opening - 1, 1) != F.lit(" "), F.lit("no_space")))
