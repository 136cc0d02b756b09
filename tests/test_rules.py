"""Alert rules on hand-worked cases, including the boundaries of every threshold."""

import datetime as dt

from ledgerlens.operators import cadence, rules
from ledgerlens.operators.versions import current_invoices
from tests.builders import d, invoices, line_items, monthly


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dormant_vendor_boundaries(spark):
    inv = invoices(
        spark,
        [
            ("a1", "A", "2020-01-01", 1.0),
            ("a2", "A", "2020-03-31", 1.0),  # exactly 90 days: no alert
            ("b1", "B", "2020-01-01", 1.0),
            ("b2", "B", "2020-04-01", 1.0),  # 91 days, 3 months
            ("c1", "C", "2020-01-01", 1.0),
            ("c2", "C", "2020-04-15", 1.0),  # 105 days rounds half up to 4 months
            ("d1", "D", "2020-01-01", 1.0),  # first invoice never fires
            ("e1", "E", "2020-01-01", 1.0),
            ("e3", "E", "2020-06-01", 1.0),
            ("e2", "E", "2020-06-01", 1.0),  # same day: the smaller id carries the alert
            ("n1", None, "2020-01-01", 1.0),
            ("n2", None, "2021-01-01", 1.0),  # no vendor: skipped
            ("x1", "X", None, 1.0),
        ],
    )
    out = rules.dormant_vendor_alerts(current_invoices(inv))
    assert rows(out, "invoice_id", "days_passed", "months_passed", "alert_text") == [
        ("b2", 91, 3, "First new bill in 3 months from vendor B"),
        ("c2", 105, 4, "First new bill in 4 months from vendor C"),
        ("e2", 152, 5, "First new bill in 5 months from vendor E"),
    ]


def test_invoice_gaps_same_day_is_zero(spark):
    inv = invoices(spark, [("e1", "E", "2020-01-01", 1.0), ("e3", "E", "2020-06-01", 1.0), ("e2", "E", "2020-06-01", 1.0)])
    out = cadence.invoice_gaps(current_invoices(inv))
    assert rows(out, "invoice_id", "previous_invoice_date", "days_passed") == [
        ("e1", None, None),
        ("e2", d("2020-01-01"), 152),
        ("e3", d("2020-06-01"), 0),
    ]


def test_accrual_header_and_lines(spark):
    inv = invoices(
        spark,
        [
            ("i1", "V", "2020-01-01", 1.0, "2020-03-31"),  # exactly 90 days
            ("i2", "V", "2020-01-01", 1.0, "2020-04-01"),
            ("i3", "V", "2020-01-01", 1.0, None),
            ("i4", None, "2020-01-01", 1.0, "2020-12-31"),  # no vendor: kept, printed as unknown
            ("i5", "V", "2020-01-01", 1.0, None),
        ],
    )
    lines = line_items(
        spark,
        [
            ("i3", "l1", "2020-02-01"),
            ("i3", "l2", "2020-06-30"),
            ("i3", "l2", "2020-06-30"),  # repeated line changes nothing
            ("i4", "l3", "2020-06-30"),
            ("i5", "l4", None),
            ("i9", "l5", "2021-01-01"),  # orphan line: ignored
            (None, "l6", "2030-01-01"),
        ],
    )
    out = rules.accrual_alerts(current_invoices(inv), lines)
    assert rows(out, "invoice_id", "end_date", "canonical_vendor_id") == [
        ("i2", d("2020-04-01"), "V"),
        ("i3", d("2020-06-30"), "V"),
        ("i4", d("2020-12-31"), None),
    ]
    texts = {r["invoice_id"]: r["alert_text"] for r in out.collect()}
    assert texts["i4"] == "Line items from vendor unknown in this invoice cover future periods (through 2020-12-31)"


def _spikes(spark, inv_rows, baseline):
    out = rules.spend_spike_alerts(current_invoices(invoices(spark, inv_rows)), baseline=baseline)
    return rows(out, "canonical_vendor_id", "invoice_year", "invoice_month", "excess_cents", "percent", "alert_text")


SPIKE_CASES = (
    [("t1a", "T1", "2020-01-15", 5000.0), ("t1b", "T1", "2020-02-15", 15000.0)]  # exactly 1.5x
    + [("t2a", "T2", "2020-01-15", 5000.01), ("t2b", "T2", "2020-02-15", 15000.0)]  # just under
    + [(f"t3{i}", "T3", f"2020-0{i}-15", 200.0) for i in (1, 2, 3)]
    + [("t34", "T3", "2020-04-15", 1800.0)]  # exactly 3x
    + [(f"t4{i}", "T4", f"2020-0{i}-15", 10.0) for i in range(1, 7)]
    + [("t47", "T4", "2020-07-15", 360.0)]  # exactly 6x
    + [(f"t5{i}", "T5", f"2020-0{i}-15", 1.0) for i in range(1, 7)]
    + [("t57", "T5", "2020-07-15", 99.0)]  # under 100 never fires
    + [("t6a", "T6", "2018-01-15", 1000.0), ("t6b", "T6", "2020-01-15", 20000.0)]
    + [("t7a", "T7", "2020-01-15", 20000.0), ("t7b", "T7", "2020-02-15", 1000.0)]
    + [("t8a", "T8", "2020-01-15", -500.0), ("t8b", "T8", "2020-02-15", 500.0)]  # zero baseline
    + [("tn", "T9", "2020-01-15", float("nan")), ("ti", "T9", "2020-02-15", float("inf"))]
)


def test_spend_spike_trailing(spark):
    assert _spikes(spark, SPIKE_CASES, "trailing") == [
        ("T1", 2020, 2, 500000, 50, "Monthly spend with T1 is $5000.00 (50%) higher than average"),
        ("T3", 2020, 4, 120000, 200, "Monthly spend with T3 is $1200.00 (200%) higher than average"),
        ("T4", 2020, 7, 30000, 500, "Monthly spend with T4 is $300.00 (500%) higher than average"),
        ("T8", 2020, 2, 50000, None, "Monthly spend with T8 is $500.00 higher than average"),
    ]


def test_spend_spike_all_history_looks_ahead(spark):
    out = _spikes(spark, SPIKE_CASES, "all_history")
    assert ("T6", 2020, 1, 950000, 90, "Monthly spend with T6 is $9500.00 (90%) higher than average") in out
    assert ("T7", 2020, 1, 950000, 90, "Monthly spend with T7 is $9500.00 (90%) higher than average") in out
    assert not [r for r in out if r[0] in ("T2", "T5", "T9")]


def test_corrected_version_replaces_amount(spark):
    early = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 2, 1)
    base = [(f"s{i}", "S", f"2020-0{i}-15", 2000.0) for i in range(1, 4)]
    inv = invoices(
        spark,
        [r + (None, early) for r in base]
        + [("s4", "S", "2020-04-15", 12000.0, None, early), ("s4", "S", "2020-04-15", 2000.0, None, late)],
    )
    assert rules.spend_spike_alerts(current_invoices(inv)).count() == 0


def _missing(spark, inv_rows):
    out = rules.missing_monthly_invoice_alerts(current_invoices(invoices(spark, inv_rows)))
    got = {}
    for r in out.collect():
        key = (r["canonical_vendor_id"], r["missed_month"])
        got.setdefault(key, []).append(r)
    return got


def test_missing_monthly(spark):
    data = (
        monthly("M1", ["2020-01", "2020-02", "2020-03", "2020-05"])
        + monthly("M2", ["2019-12", "2020-01", "2020-02", "2020-03", "2020-05"])
        + monthly("M3", ["2020-01", "2020-02", "2020-03", "2020-04", "2020-07"])
        + monthly("M4", ["2020-01", "2020-02", "2020-03", "2020-04"])
        + monthly("M5", ["2020-01", "2020-02", "2020-03", "2020-04", "2021-05"])
        + [
            ("m6a", "M6", "2020-01-20", 1.0),
            ("m6b", "M6", "2020-02-20", 1.0),
            ("m6c", "M6", "2020-03-05", 1.0),
            ("m6d", "M6", "2020-04-05", 1.0),
            ("m6e", "M6", "2020-06-09", 1.0),
        ]
        + monthly("F1", ["2023-10", "2023-11", "2023-12", "2024-01", "2024-03"])
    )
    got = _missing(spark, data)
    assert {k: len(v) for k, v in got.items()} == {
        ("M2", d("2020-04-01")): 30,
        ("M3", d("2020-05-01")): 31,
        ("M5", d("2020-05-01")): 31,
        ("M6", d("2020-05-01")): 31,
        ("F1", d("2024-02-01")): 29,
    }
    m6 = sorted(got[("M6", d("2020-05-01"))], key=lambda r: r["alert_date"])
    assert m6[0]["alert_date"] == d("2020-05-01") and m6[-1]["alert_date"] == d("2020-05-31")
    assert m6[0]["usual_day"] == 5
    assert m6[0]["alert_text"] == "M6 usually bills on day 5 of the month; no invoice received as of 2020-05-01"


def test_missing_quarterly(spark):
    data = (
        monthly("Q1", ["2020-01", "2020-04", "2020-07", "2021-01"])
        + monthly("Q2", ["2020-01", "2020-04", "2020-10"])
        + monthly("Q3", ["2020-01", "2020-04", "2020-07", "2020-08"])
    )
    out = rules.missing_quarterly_invoice_alerts(current_invoices(invoices(spark, data)))
    assert rows(out, "canonical_vendor_id", "alert_date", "alert_text") == [
        ("Q1", d("2020-10-01"), "Q1 usually bills every quarter; no invoice received for the quarter starting 2020-10-01")
    ]


def test_runs_cross_year_end(spark):
    data = monthly("R", ["2019-11", "2019-12", "2020-01", "2020-02", "2020-06", "2020-07"])
    out = cadence.monthly_billing_runs(current_invoices(invoices(spark, data)))
    assert rows(out, "run_start", "run_end", "run_months", "gap_after_months") == [
        (d("2019-11-01"), d("2020-02-01"), 4, 3),
        (d("2020-06-01"), d("2020-07-01"), 2, None),
    ]
