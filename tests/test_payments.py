"""Balances, flags and expense shares on hand-worked rows."""

import datetime as dt

from ledgerlens.operators import payments
from ledgerlens.schemas import INVOICE_FEED_SCHEMA, LINE_ITEM_FEED_SCHEMA, PAYMENT_SCHEMA
from tests.builders import DEFAULT_RECEIVED, d


def headers(spark, rows):
    """Rows of (invoice_id, vendor, due_date, amount[, invoice_date, period start, period end])."""
    full = [(*r, None, None, None)[:7] for r in rows]
    out = [(i, d(date), d(due), d(start), d(end), total, vendor, DEFAULT_RECEIVED) for i, vendor, due, total, date, start, end in full]
    return spark.createDataFrame(out, INVOICE_FEED_SCHEMA)


def test_flags_and_aging(spark):
    invoices = headers(
        spark,
        [
            ("late", "v", "2025-06-01", 100.0),
            ("twice", "v", "2025-06-30", 50.0),
            ("settled", "v", None, 10.0),
            ("credit", None, None, -7.5),
            ("odd", "v", None, float("nan")),
        ],
    )
    day, after = dt.datetime(2025, 6, 30, 23), dt.datetime(2025, 7, 1)
    paid = [(1, "late", day, 40.0), (1, "late", day, 40.0), (2, "late", after, 60.0), (3, "twice", day, 50.0), (4, "twice", day, 50.0)]
    paid += [(5, "settled", day, 10.0), (6, None, day, 5.0), (7, "credit", day, None), (8, "nowhere", day, 1.0)]
    made = spark.createDataFrame(paid, PAYMENT_SCHEMA)
    flags = payments.invoice_payment_flags(invoices, made, "2025-06-30").collect()
    assert {(r.invoice_id, r.paid_cents, r.open_cents, r.unpaid, r.overdue, r.double_paid) for r in flags} == {
        ("late", 4000, 6000, False, True, False),
        ("twice", 10000, -5000, False, False, True),
    }
    aging = {tuple(r) for r in payments.vendor_payables_aging(invoices, made, "2025-06-30").collect()}
    assert aging == {("v", 2, 1000, -5000, 6000, 0, 0, 0, 0), (None, 1, -750, 0, 0, 0, 0, 0, -750)}


def test_shares_add_up_to_the_amount(spark):
    invoices = headers(
        spark,
        [
            ("a", "v", None, 999.0, "2025-01-10"),
            ("b", "v", None, -0.01, "2025-01-31", "2025-01-31", "2025-02-01"),
            ("c", "w", None, 5.0, "2025-03-05", "2025-04-01", "2025-03-01"),
            ("d", "w", None, 5.0),
        ],
    )
    lines = [("a", "1", d("2025-01-31"), d("2025-03-01"), 0.30, "item", DEFAULT_RECEIVED)]
    lines += [("a", "2", None, None, 1.0, "item", DEFAULT_RECEIVED), ("c", "3", None, None, float("nan"), "item", DEFAULT_RECEIVED)]
    found = payments.monthly_expense_schedule(invoices, spark.createDataFrame(lines, LINE_ITEM_FEED_SCHEMA)).collect()
    assert {(r.canonical_vendor_id, str(r.month), r.expense_cents) for r in found} == {
        ("v", "2025-01-01", 1 + 100 - 1),
        ("v", "2025-02-01", 28),
        ("v", "2025-03-01", 1),
        ("w", "2025-03-01", 500),
    }
