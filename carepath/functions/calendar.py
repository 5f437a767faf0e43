"""Calendar and fiscal-calendar columns.

The fiscal year starts in ``start_month`` (July by default) and is named for
the calendar year in which it ends.  Fiscal months are labelled so that they
sort in fiscal order: ``01-Jul`` ... ``06-Dec``, ``07-Jan`` ... ``12-Jun``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. ``July``."""
    return F.date_format(ts, "MMMM")


def calendar_year(ts: Column) -> Column:
    return F.year(ts)


def fiscal_year(ts: Column, start_month: int = 7) -> Column:
    """Calendar year, plus one from ``start_month`` on (none for January)."""
    if start_month == 1:
        return F.year(ts)
    return F.year(ts) + (F.month(ts) >= F.lit(start_month)).cast("int")


def fiscal_month(ts: Column, start_month: int = 7) -> Column:
    """Sortable fiscal month label such as ``01-Jul``; NULL for a NULL time."""
    number = F.pmod(F.month(ts) - F.lit(start_month), F.lit(12)) + F.lit(1)
    return F.concat(F.lpad(number.cast("string"), 2, "0"), F.lit("-"),
                    F.date_format(ts, "MMM"))


def month_start(ts: Column) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def moment(at: dt.datetime) -> Column:
    """A point in time as a time-zone-free timestamp."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a time-zone-free timestamp."""
    return moment(dt.datetime(day.year, day.month, day.day))


def in_period(ts: Column, start: dt.date, end: dt.date,
              whole_end_day: bool = False) -> Column:
    """Closed range from midnight of ``start`` to midnight of ``end``.

    As in the original extracts, a time later on the last day is outside the
    period; ``whole_end_day`` includes the whole last day instead.
    """
    if whole_end_day:
        return (ts >= day_start(start)) & (ts < day_start(end + dt.timedelta(days=1)))
    return ts.between(day_start(start), day_start(end))
