"""Column expressions built from Spark built-ins (no Python UDFs)."""

from ledgerlens.functions.alerts import alert_id, iso_date
from ledgerlens.functions.dates import (
    month_index,
    month_start,
    quarter_index,
    quarter_start,
    utc_date,
)
from ledgerlens.functions.money import cents_text, to_cents

__all__ = [
    "alert_id",
    "cents_text",
    "iso_date",
    "month_index",
    "month_start",
    "quarter_index",
    "quarter_start",
    "to_cents",
    "utc_date",
]
