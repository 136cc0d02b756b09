"""The alert rules.

Each rule takes *current* invoices (see ``versions.current_invoices``) and
returns the six alert columns followed by the evidence behind the alert.
Thresholds are keyword arguments whose defaults are the production values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.alerts import iso_date
from ledgerlens.functions.money import as_bigint, cents_text
from ledgerlens.operators import cadence, coverage, spend
from ledgerlens.schemas import (
    ACCRUAL,
    DORMANT_VENDOR,
    MISSING_MONTHLY,
    MISSING_QUARTERLY,
    SPEND_SPIKE,
)

VENDOR = "canonical_vendor_id"


def _no_invoice():
    """Vendor-level alerts carry no invoice id."""
    return F.lit(None).cast("string")


def dormant_vendor_alerts(current: DataFrame, days: int = 90) -> DataFrame:
    """An invoice dated more than ``days`` after the same vendor's previous invoice.

    Invoices are ordered by date, then id; only the first invoice of a day
    can have a positive gap, so the rule reads the per-day table directly and
    needs no join back to invoices. A vendor's first invoice never fires,
    and silence with no later invoice gives nothing.
    """
    gap = F.datediff(F.col("invoice_date"), F.col("previous_day"))
    found = cadence.vendor_days(current).where(gap > days).select(
        F.col("first_invoice_id").alias("invoice_id"),
        VENDOR,
        "invoice_date",
        gap.alias("days_passed"),
    )
    months = F.call_function("div", F.col("days_passed") + 15, F.lit(30)).cast("int")
    return found.select(
        F.col("invoice_date").alias("alert_date"),
        F.concat(
            F.lit("First new bill in "),
            months.cast("string"),
            F.lit(" months from vendor "),
            F.col(VENDOR),
        ).alias("alert_text"),
        F.lit(DORMANT_VENDOR).alias("alert_type"),
        F.lit("invoice").alias("alert_location"),
        "invoice_id",
        VENDOR,
        "days_passed",
        months.alias("months_passed"),
    )


def accrual_alerts(current: DataFrame, line_items: DataFrame | None, days: int = 90) -> DataFrame:
    """An invoice whose header or line service period ends more than ``days`` after its date.

    ``line_items`` may hold every delivered line row: only the latest end
    date per invoice matters, so repeated or superseded lines change nothing. It is
    None where ``current`` has that date already (see ``coverage.invoice_coverage_end``).
    """
    cov = coverage.invoice_coverage_end(current, line_items).where(F.col("days_ahead") > days)
    vendor_text = F.coalesce(F.col(VENDOR), F.lit("unknown"))
    return cov.select(
        F.col("invoice_date").alias("alert_date"),
        F.concat(
            F.lit("Line items from vendor "),
            vendor_text,
            F.lit(" in this invoice cover future periods (through "),
            iso_date(F.col("end_date")),
            F.lit(")"),
        ).alias("alert_text"),
        F.lit(ACCRUAL).alias("alert_type"),
        F.lit("invoice").alias("alert_location"),
        "invoice_id",
        VENDOR,
        "end_date",
        "days_ahead",
    )


def spend_spike_alerts(current: DataFrame, baseline: str = "trailing", days: int = 365) -> DataFrame:
    """A vendor-month whose spend is at least its tier's multiple of the baseline.

    ``baseline="trailing"`` averages the months whose last invoice date lies
    within ``days`` before this month's (this month included);
    ``baseline="all_history"`` averages all of the vendor's months, later
    ones included.
    """
    monthly = spend.exact_monthly_spend(current)
    if baseline == "trailing":
        frame = spend.with_trailing_baseline(monthly, days)
    elif baseline == "all_history":
        frame = spend.with_all_history_baseline(monthly)
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    s, t, n = F.col("spend_cents"), F.col("frame_total_cents"), F.col("months_in_frame")
    fired = frame.where(spend.fires(s, t, n)).select(
        VENDOR,
        "invoice_year",
        "invoice_month",
        "last_date",
        "spend_cents",
        "baseline_cents",
        spend.excess_cents(s, t, n).alias("excess_cents"),
        spend.percent_over(s, t, n).alias("percent"),
    )
    percent_text = F.when(
        F.col("percent").isNotNull(), F.concat(F.lit(" ("), F.col("percent").cast("string"), F.lit("%)"))
    ).otherwise(F.lit(""))
    return fired.select(
        F.col("last_date").alias("alert_date"),
        F.concat(
            F.lit("Monthly spend with "),
            F.col(VENDOR),
            F.lit(" is $"),
            cents_text(F.col("excess_cents")),
            percent_text,
            F.lit(" higher than average"),
        ).alias("alert_text"),
        F.lit(SPEND_SPIKE).alias("alert_type"),
        F.lit("vendor").alias("alert_location"),
        _no_invoice().alias("invoice_id"),
        VENDOR,
        "invoice_year",
        "invoice_month",
        as_bigint(F.col("spend_cents")).alias("spend_cents"),
        "baseline_cents",
        as_bigint(F.col("excess_cents")).alias("excess_cents"),
        as_bigint(F.col("percent")).alias("percent"),
    )


def missing_monthly_invoice_alerts(current: DataFrame) -> DataFrame:
    """Daily alerts through each month a regular monthly biller skipped.

    A vendor that billed four consecutive months and then skipped one gets
    one alert per day of the skipped month, once a later invoice shows the
    gap. A vendor that stops for good never fires.
    """
    missed = cadence.missed_billing_periods(current)
    expanded = missed.select(
        VENDOR,
        "missed_month",
        "usual_day",
        F.explode(F.sequence(F.col("missed_month"), F.last_day("missed_month"))).alias("day"),
    )
    return expanded.select(
        F.col("day").alias("alert_date"),
        F.concat(
            F.col(VENDOR),
            F.lit(" usually bills on day "),
            F.col("usual_day").cast("string"),
            F.lit(" of the month; no invoice received as of "),
            iso_date(F.col("day")),
        ).alias("alert_text"),
        F.lit(MISSING_MONTHLY).alias("alert_type"),
        F.lit("vendor").alias("alert_location"),
        _no_invoice().alias("invoice_id"),
        VENDOR,
        "usual_day",
        "missed_month",
    )


def missing_quarterly_invoice_alerts(current: DataFrame) -> DataFrame:
    """One alert per quarter skipped by a vendor that billed three consecutive quarters."""
    breaks = cadence.quarterly_streak_breaks(current)
    return breaks.select(
        F.col("missed_quarter").alias("alert_date"),
        F.concat(
            F.col(VENDOR),
            F.lit(" usually bills every quarter; no invoice received for the quarter starting "),
            iso_date(F.col("missed_quarter")),
        ).alias("alert_text"),
        F.lit(MISSING_QUARTERLY).alias("alert_type"),
        F.lit("vendor").alias("alert_location"),
        _no_invoice().alias("invoice_id"),
        VENDOR,
    )
