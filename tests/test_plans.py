"""Physical plans: no Python evaluation, pushed-down arrival filters, shared invoice shuffle."""

import pytest

from ledgerlens.operators import feed
from ledgerlens.plans import table_jobs
from ledgerlens.sources.tables import read_invoices, read_line_items

BATCH_JOBS = [
    "dormant_vendor_alerts",
    "accrual_alerts",
    "spend_spike_alerts",
    "missing_monthly_invoice_alerts",
    "missing_quarterly_invoice_alerts",
    "alert_feed",
    "vendor_activity_summary",
    "invoice_csv_validation",
    "invoice_ingest_upsert",
    "approx_invoice_amount_quantiles",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(table_jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_as_of_filter_reaches_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = feed.alert_feed_as_of(read_invoices(spark, root), read_line_items(spark, root), "2024-01-01 00:00:00")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(received_at), LessThanOrEqual(received_at" in text


def test_feed_shares_the_invoice_shuffle(spark, data_dir):
    df = table_jobs.alert_feed(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "ReusedExchange" in plan_text(df)


def test_feed_picks_current_invoices_twice_at_most(spark, data_dir):
    """Once for the vendor rules together, once for the accrual rule."""
    df = table_jobs.alert_feed_with_quarterly(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("functions=[max_by(struct(invoice_date") == 2


def test_header_to_lines_listing_has_no_outer_join(spark, data_dir):
    text = plan_text(table_jobs.invoice_line_items(spark, f"{data_dir}/sf0.001"))
    assert "LeftOuter" not in text and "FullOuter" not in text
    assert "LeftAnti" in text


def test_vendor_windows_run_over_aggregates(spark, data_dir):
    # The day table is aggregated before the vendor window: the window's input is an aggregate.
    text = plan_text(table_jobs.dormant_vendor_alerts(spark, f"{data_dir}/sf0.001"))
    window_at = text.index("Window [lag(invoice_date")
    assert "SortAggregate(key=[canonical_vendor_id" in text[window_at:]
