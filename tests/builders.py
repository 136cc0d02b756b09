"""Small hand-built tables for unit tests."""

import datetime as dt

from ledgerlens.schemas import INVOICE_FEED_SCHEMA, LINE_ITEM_FEED_SCHEMA

DEFAULT_RECEIVED = dt.datetime(2025, 1, 1, 12, 0, 0)


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def invoices(spark, rows):
    """Rows of (invoice_id, vendor, invoice_date, amount[, period_end[, received_at]])."""
    out = []
    for r in rows:
        invoice_id, vendor, date, amount = r[:4]
        period_end = r[4] if len(r) > 4 else None
        received = r[5] if len(r) > 5 else DEFAULT_RECEIVED
        out.append((invoice_id, d(date), None, None, d(period_end), amount, vendor, received))
    return spark.createDataFrame(out, INVOICE_FEED_SCHEMA)


def line_items(spark, rows):
    """Rows of (invoice_id, line_item_id, period_end[, received_at])."""
    out = []
    for r in rows:
        received = r[3] if len(r) > 3 else DEFAULT_RECEIVED
        out.append((r[0], r[1], None, d(r[2]), 1.0, "item", received))
    return spark.createDataFrame(out, LINE_ITEM_FEED_SCHEMA)


def monthly(vendor, months, day=15, amount=100.0, prefix=None):
    """One invoice on ``day`` of each ``YYYY-MM`` month."""
    prefix = prefix or vendor
    return [(f"{prefix}-{m}-{day}", vendor, f"{m}-{day:02d}", amount) for m in months]
