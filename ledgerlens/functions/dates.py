"""Calendar keys.

Months and quarters are numbered on one absolute axis (``year * 12 +
month - 1`` and ``year * 4 + quarter - 1``) so that December is followed by
January of the next year and never by January of some other year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the month of ``day``, as a date."""
    return F.trunc(day, "month")


def quarter_start(day: Column) -> Column:
    """First day of the quarter of ``day``, as a date."""
    return F.trunc(day, "quarter")


def month_index(day: Column) -> Column:
    """Absolute month number; consecutive months differ by exactly one."""
    return F.year(day) * 12 + F.month(day) - 1


def quarter_index(day: Column) -> Column:
    """Absolute quarter number; consecutive quarters differ by exactly one."""
    return F.year(day) * 4 + F.quarter(day) - 1


def month_from_index(index: Column) -> Column:
    """First day of the month with absolute number ``index``."""
    return F.make_date(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1))


def quarter_from_index(index: Column) -> Column:
    """First day of the quarter with absolute number ``index``."""
    return F.make_date(
        F.floor(index / 4).cast("int"), (F.pmod(index, F.lit(4)) * 3 + 1).cast("int"), F.lit(1)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
