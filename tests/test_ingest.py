"""Merging CSV drops: the quarantine table, and odd values on their way through.

Every line here is made up for the test.
"""

from ledgerlens.functions.money import to_cents
from ledgerlens.operators import reports, spend
from ledgerlens.plans.csv_job import read_feed_csv, write_feed_csv
from ledgerlens.schemas import ALERT_SCHEMA
from tests.builders import invoices


def test_huge_amounts_count_as_unknown(spark):
    rows = spark.createDataFrame([(1e22,), (-1e22,), (12.345,), (None,)], "amount double")
    assert [r[0] for r in rows.select(to_cents(rows.amount)).collect()] == [None, None, 1235, None]


def test_large_amounts_count_and_cannot_overflow_sums(spark):
    table = invoices(spark, [("a", "v", "2025-01-01", 9e16), ("b", "v", "2025-02-01", 9e16), ("c", "w", "2025-01-01", 2e13)])
    spent = {(r.canonical_vendor_id, r.invoice_month): r.spend_cents for r in spend.vendor_monthly_spend(table).collect()}
    assert spent == {("v", 1): 9 * 10**18, ("v", 2): 9 * 10**18, ("w", 1): 2 * 10**15}
    assert {r.baseline_cents for r in spend.all_history_spend_average(table).collect()} == {9e18, 2e15}
    totals = {r.canonical_vendor_id: r.total_spend_cents for r in reports.vendor_activity_summary(table).collect()}
    assert totals == {"v": None, "w": 2 * 10**15}


def test_feed_csv_keeps_quotes_and_carriage_returns(spark, tmp_path):
    row = tuple(f'"{f.name}"\r,x' if f.dataType.simpleString() == "string" else None for f in ALERT_SCHEMA)
    write_feed_csv(spark.createDataFrame([row], ALERT_SCHEMA), str(tmp_path / "feed"))
    assert [tuple(r) for r in read_feed_csv(spark, str(tmp_path / "feed")).collect()] == [row]
