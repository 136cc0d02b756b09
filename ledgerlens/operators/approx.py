"""Approximate distribution reports for dashboards at scale.

These use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna style summary behind ``percentile_approx`` for quantiles).
Each map task builds a partial sketch per month and only the sketches are
shuffled, so a month holding a large share of all invoices costs no more
network than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.operators import cadence
from ledgerlens.operators.reports import first_arrivals

# Relative standard deviation of the distinct-count sketch. 1% keeps each
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error is at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_active_vendors_by_month(current: DataFrame) -> DataFrame:
    """Estimated number of distinct vendors billing in each calendar month."""
    dated = cadence.dated_invoices(current)
    return dated.groupBy(month_start(F.col("invoice_date")).alias("month_start")).agg(
        F.approx_count_distinct("canonical_vendor_id", rsd=DISTINCT_RSD).cast("double").alias("vendors_estimate")
    )


def approx_invoice_amount_quantiles(current: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per month."""
    amount = F.col("total_amount")
    priced = cadence.dated_invoices(current).where(
        amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    )
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        priced.groupBy(month_start(F.col("invoice_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), q.alias("q"))
        .select(
            "month_start",
            "invoice_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_arrival_lag_quantiles(invoices: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag in days per month."""
    lags = first_arrivals(invoices).where(F.col("invoice_date").isNotNull())
    q = F.percentile_approx(F.col("lag_days"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        lags.groupBy(month_start(F.col("invoice_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), q.alias("q"))
        .select(
            "month_start",
            "invoice_count",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )
