"""Streaming upkeep and ingest on small deliveries built here.

Each delivery is written as its own Parquet file into a landing folder;
the jobs run with ``availableNow`` so every test ends when its files are
processed.
"""

import datetime as dt
import uuid

from ledgerlens.schemas import CSV_LINES_SCHEMA
from ledgerlens.session import shared_folder
from ledgerlens.streaming import jobs
from tests.builders import invoices, line_items


def _folder(spark):
    return f"{shared_folder(spark)}/test-{uuid.uuid4().hex}"


def _deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _run_upkeep(spark, folder, outputs, with_lines=False):
    lines = jobs.line_item_stream(spark, f"{folder}/lines", 1) if with_lines else None
    q = jobs.start_alert_upkeep(
        spark,
        jobs.invoice_stream(spark, f"{folder}/invoices", 1),
        lines,
        f"{folder}/tables",
        outputs,
        f"{folder}/checkpoint",
        buckets=4,
        available_now=True,
    )
    q.awaitTermination()


def test_late_invoice_retracts_dormant_alert(spark):
    folder = _folder(spark)
    t1, t2 = dt.datetime(2020, 5, 2), dt.datetime(2020, 6, 1)
    _deliver(invoices(spark, [("a", "V", "2020-01-01", 1.0, None, t1), ("b", "V", "2020-05-01", 1.0, None, t1)]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("dormant_vendor_alerts", "current_invoices"))
    first = jobs.read_output(spark, f"{folder}/tables", "dormant_vendor_alerts").collect()
    assert [(r["invoice_id"], r["days_passed"]) for r in first] == [("b", 121)]

    # A late March invoice fills the gap: the alert on b goes away.
    _deliver(invoices(spark, [("c", "V", "2020-03-01", 1.0, None, t2)]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("dormant_vendor_alerts", "current_invoices"))
    assert jobs.read_output(spark, f"{folder}/tables", "dormant_vendor_alerts").count() == 0
    assert jobs.read_output(spark, f"{folder}/tables", "current_invoices").count() == 3


def test_late_line_creates_accrual_alert(spark):
    folder = _folder(spark)
    t1, t2 = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9)
    _deliver(invoices(spark, [("i1", "V", "2020-01-01", 1.0, "2020-01-31", t1)]), f"{folder}/invoices")
    _deliver(line_items(spark, [("i0", "l0", "2020-01-31", t1)]), f"{folder}/lines")
    _run_upkeep(spark, folder, ("accrual_alerts",), with_lines=True)
    assert jobs.read_output(spark, f"{folder}/tables", "accrual_alerts").count() == 0

    _deliver(line_items(spark, [("i1", "l1", "2021-01-31", t2)]), f"{folder}/lines")
    _run_upkeep(spark, folder, ("accrual_alerts",), with_lines=True)
    (row,) = jobs.read_output(spark, f"{folder}/tables", "accrual_alerts").collect()
    assert (row["invoice_id"], row["end_date"]) == ("i1", dt.date(2021, 1, 31))


def test_ingest_resumes_without_loss_or_repeats(spark):
    folder = _folder(spark)
    header = "invoice_id,invoice_date,due_date,period_start_date,period_end_date,total_amount,canonical_vendor_id"

    def drop(name, texts, arrived):
        rows = [(name, i + 1, t, arrived) for i, t in enumerate(texts)]
        _deliver(spark.createDataFrame(rows, CSV_LINES_SCHEMA), f"{folder}/landing")

    def run():
        q = jobs.start_csv_ingest(
            jobs.csv_line_stream(spark, f"{folder}/landing", 1),
            "invoice",
            f"{folder}/table",
            f"{folder}/quarantine",
            f"{folder}/checkpoint",
            available_now=True,
        )
        q.awaitTermination()

    drop("a.csv", [header, "i1,2025-07-01,,,,10,V", "bad line"], dt.datetime(2025, 7, 1))
    run()
    drop("b.csv", [header, "i2,2025-07-02,,,,20,V"], dt.datetime(2025, 7, 2))
    run()
    run()  # nothing new: nothing changes
    got = sorted((r["file_name"], r["line_number"], r["invoice_id"]) for r in jobs.read_ingested(spark, f"{folder}/table", "invoice").collect())
    assert got == [("a.csv", 2, "i1"), ("b.csv", 2, "i2")]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


def test_corrected_amount_retracts_spike(spark):
    folder = _folder(spark)
    t1, t2 = dt.datetime(2020, 5, 1), dt.datetime(2020, 6, 1)
    base = [(f"s{m}", "S", f"2020-0{m}-15", 2000.0, None, t1) for m in (1, 2, 3)]
    _deliver(invoices(spark, base + [("s4", "S", "2020-04-15", 12000.0, None, t1)]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("spend_spike_alerts", "vendor_monthly_spend"))
    assert [r["invoice_month"] for r in jobs.read_output(spark, f"{folder}/tables", "spend_spike_alerts").collect()] == [4]

    # The April invoice is re-sent with the right amount: the spike goes away, April's spend is replaced.
    _deliver(invoices(spark, [("s4", "S", "2020-04-15", 2000.0, None, t2)]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("spend_spike_alerts", "vendor_monthly_spend"))
    assert jobs.read_output(spark, f"{folder}/tables", "spend_spike_alerts").count() == 0
    april = jobs.read_output(spark, f"{folder}/tables", "vendor_monthly_spend").where("invoice_month = 4").collect()
    assert [(r["spend_cents"], r["invoice_count"]) for r in april] == [(200000, 1)]


def test_late_invoice_removes_missing_month_alerts(spark):
    folder = _folder(spark)
    t1, t2 = dt.datetime(2020, 7, 1), dt.datetime(2020, 8, 1)
    months = ["2020-01", "2020-02", "2020-03", "2020-04", "2020-06"]
    _deliver(invoices(spark, [(f"m{m}", "M", f"{m}-15", 1.0, None, t1) for m in months]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("missing_monthly_invoice_alerts",))
    assert jobs.read_output(spark, f"{folder}/tables", "missing_monthly_invoice_alerts").count() == 31

    _deliver(invoices(spark, [("late", "M", "2020-05-20", 1.0, None, t2)]), f"{folder}/invoices")
    _run_upkeep(spark, folder, ("missing_monthly_invoice_alerts",))
    assert jobs.read_output(spark, f"{folder}/tables", "missing_monthly_invoice_alerts").count() == 0
