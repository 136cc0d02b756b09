"""Approximate reports stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.operators import approx, cadence, reports
from ledgerlens.operators.versions import current_invoices
from ledgerlens.sources.tables import read_invoices


@pytest.fixture(scope="module")
def invoices(spark, data_dir):
    return read_invoices(spark, f"{data_dir}/sf0.01")


def test_vendor_estimates_within_five_percent(invoices):
    est = approx.approx_active_vendors_by_month(current_invoices(invoices))
    exact = (
        cadence.dated_invoices(current_invoices(invoices))
        .groupBy(month_start(F.col("invoice_date")).alias("month_start"))
        .agg(F.countDistinct("canonical_vendor_id").alias("exact"))
    )
    for r in est.join(exact, "month_start", "full_outer").collect():
        assert abs(r["vendors_estimate"] - r["exact"]) <= 0.05 * r["exact"], r


def _rank_ok(values, q, got):
    n = len(values)
    below = sum(1 for v in values if v < got)
    upto = sum(1 for v in values if v <= got)
    target = q * n
    return got in values and (below - 0.01 * n <= target <= upto + 0.01 * n)


def test_amount_quantiles_within_rank_error(invoices):
    cur = current_invoices(invoices)
    out = {r["month_start"]: r for r in approx.approx_invoice_amount_quantiles(cur).collect()}
    amounts = {}
    priced = cadence.dated_invoices(cur).where(
        F.col("total_amount").isNotNull() & ~F.isnan("total_amount") & (F.abs("total_amount") != float("inf"))
    )
    for r in priced.select(month_start(F.col("invoice_date")).alias("m"), "total_amount").collect():
        amounts.setdefault(r["m"], []).append(r["total_amount"])
    assert set(out) == set(amounts)
    for m, values in amounts.items():
        assert out[m]["invoice_count"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, out[m][col]), (m, col)


def test_arrival_lag_quantiles_within_rank_error(invoices):
    out = {r["month_start"]: r for r in approx.approx_arrival_lag_quantiles(invoices).collect()}
    lags = {}
    for r in reports.first_arrivals(invoices).where(F.col("invoice_date").isNotNull()).collect():
        lags.setdefault(r["invoice_date"].replace(day=1), []).append(r["lag_days"])
    assert set(out) == set(lags)
    for m, values in lags.items():
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, q, out[m][col]), (m, col)
