"""Building blocks with results worked out by hand, so that they don't rest on reference SQL; rows are made up for the test."""

import datetime as dt
import hashlib

from ledgerlens.operators import cadence, coverage, feed, reports, spend
from tests.builders import d, invoices, line_items


def test_calendar_of_an_invoice(spark):
    row = reports.invoice_calendar(invoices(spark, [("a", "V", "2024-08-31", 1.0)])).first().asDict()
    assert (row["invoice_year"], row["invoice_month"], row["invoice_quarter"]) == (2024, 8, 3)
    assert {d("2024-08-01"), d("2024-07-01")} <= set(row.values())


def test_tiers_and_their_multiples(spark):
    """Months of 50, 100, 1,000 and 10,000 dollars, each of its own vendor."""
    amounts = {"A": 99.99, "B": 100.0, "C": 1_000.0, "D": 10_000.0}
    flags = spend.spend_tier_flags(invoices(spark, [(v, v, "2024-01-10", a) for v, a in amounts.items()])).collect()
    assert {r.canonical_vendor_id: (r.tier, r.multiple, r.fires) for r in flags} == {
        "A": ("under_100", None, False),
        "B": ("low", 6.0, False),
        "C": ("middle", 3.0, False),
        "D": ("high", 1.5, False),
    }


def test_alert_id_is_the_hash_of_its_parts(spark):
    current = invoices(spark, [("a", "V", "2020-01-01", 1.0), ("b", "V", "2020-06-01", 1.0)])
    (row,) = feed.feed_from_current(current, line_items(spark, [])).collect()
    assert row.alert_id == hashlib.sha256(b"vendor_not_seen_in_a_while:V:b:2020-06-01").hexdigest()


def test_billing_history_is_sorted(spark):
    days = ["2024-05-03", "2023-12-31", "2024-01-15", "2024-01-02", "2024-05-01"]
    (row,) = cadence.vendor_billing_history(invoices(spark, [(day, "V", day, 1.0) for day in days])).collect()
    assert row.months == [d("2023-12-01"), d("2024-01-01"), d("2024-05-01")]
    assert row.last_dates == [d("2023-12-31"), d("2024-01-15"), d("2024-05-03")]
    assert row.quarters == [d("2023-10-01"), d("2024-01-01"), d("2024-04-01")]
    assert row.month_count == 3


def test_preview_takes_the_earliest_of_each_type(spark):
    visits = [("a", "V", "2020-01-01"), ("b", "V", "2020-06-01"), ("c", "V", "2021-01-01"), ("x", "X", "2020-05-01"), ("y", "X", "2020-09-01")]
    current = invoices(spark, [(*v, 1.0) for v in visits])
    alerts = feed.feed_from_current(current, line_items(spark, [("c", "l", "2022-01-01"), ("x", "m", "2021-01-01")]))
    found = {(r.alert_type, r["rank"]): r.invoice_id for r in feed.alert_preview(alerts, 2).collect()}
    assert found == {
        ("vendor_not_seen_in_a_while", 1): "b",
        ("vendor_not_seen_in_a_while", 2): "y",
        ("accrual_alert", 1): "x",
        ("accrual_alert", 2): "c",
    }


def test_invoices_with_and_without_lines(spark):
    lines = line_items(spark, [("a", "l1", "2020-02-01"), ("a", "l2", None), ("gone", "l3", None), (None, "l4", None)])
    current = invoices(spark, [("a", "V", "2020-01-01", 1.0), ("b", "V", None, None)])
    found = coverage.invoice_line_items(current, lines).collect()
    assert sorted((r.invoice_id, r.line_item_id or "", r.line_period_end_date) for r in found if r.line_item_id != "l2") == [
        ("a", "l1", dt.date(2020, 2, 1)),
        ("b", "", None),
    ]
    assert len(found) == 3
