"""Alert identity and text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(day: Column) -> Column:
    """``YYYY-MM-DD`` text of a date (years below 1000 zero-padded)."""
    return day.cast("string")


def alert_id(alert_type: Column, vendor: Column, invoice_id: Column, alert_date: Column) -> Column:
    """Stable alert key: hex SHA-256 of type, vendor, invoice id and ISO date.

    The parts are joined by ``:`` with NULLs written as empty strings, so the
    same finding gets the same id in every run; incremental refreshes and
    streaming upserts match alerts on it.
    """
    parts = [
        F.coalesce(alert_type, F.lit("")),
        F.coalesce(vendor, F.lit("")),
        F.coalesce(invoice_id, F.lit("")),
        F.coalesce(iso_date(alert_date), F.lit("")),
    ]
    return F.sha2(F.concat_ws(":", *parts), 256)
