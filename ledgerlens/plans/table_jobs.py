"""Every report and alert job over a directory of stored tables.

Each function takes a ``SparkSession`` and the directory holding the
tables (``invoices``, ``line_items``, ``invoice_csv_lines``,
``line_item_csv_lines``, one Parquet dataset each) and returns a
DataFrame. Reports are lazy; jobs that store tables write them at once, in a
fresh folder under the shared one, and return what they stored.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx, billing, cadence, coverage, feed, findings, payments, reports, rules, spend
from ledgerlens.operators.versions import current_invoices as _current_invoices
from ledgerlens.operators.versions import RULE_COLUMNS
from ledgerlens.operators.versions import current_line_items as _current_line_items
from ledgerlens.plans import alert_table, csv_job, ingest
from ledgerlens.schemas import INVOICE_FIELDS, LINE_ITEM_FIELDS
from ledgerlens.session import run_folder
from ledgerlens.sources import csv_drops
from ledgerlens.sources.tables import (
    read_invoice_csv_lines,
    read_invoices,
    read_line_item_csv_lines,
    read_line_items,
    read_payments,
    table_path,
)

# Default parameters of the parameterised reports.
DEFAULT_RANGE = ("2024-01-01", "2024-06-30")
DEFAULT_AS_OF = "2024-07-01 00:00:00+00:00"
DEFAULT_CHANGES = ("2024-01-01 00:00:00+00:00", "2025-01-01 00:00:00+00:00")
DEFAULT_GAPS_AS_OF = "2025-06-30"
DEFAULT_PAYMENTS_AS_OF = "2025-06-30"


def _current(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices with the columns the rules read."""
    return _current_invoices(read_invoices(spark, root), columns=RULE_COLUMNS)


def _feed(spark: SparkSession, root: str, include_quarterly: bool = False) -> DataFrame:
    return feed.alert_feed(read_invoices(spark, root), read_line_items(spark, root), include_quarterly)


def current_invoices(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice id: the header version received last, all columns."""
    return _current_invoices(read_invoices(spark, root))


def current_line_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per line id: the line version received last, all columns."""
    return _current_line_items(read_line_items(spark, root))


def invoice_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, quarter and their first days for each current invoice."""
    return reports.invoice_calendar(_current(spark, root))


def vendor_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend in cents, invoice count and last invoice date per vendor and month."""
    return spend.vendor_monthly_spend(_current(spark, root))


def trailing_spend_average(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor-month with the mean monthly spend of the trailing 365 days."""
    return spend.trailing_spend_average(_current(spark, root))


def all_history_spend_average(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor-month with the vendor's mean monthly spend over all its months."""
    return spend.all_history_spend_average(_current(spark, root))


def spend_tier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor-month's spend tier, the tier's multiple and whether the spike test fires."""
    return spend.spend_tier_flags(_current(spark, root))


def invoice_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices left-joined to their current lines."""
    lines = _current_line_items(read_line_items(spark, root))
    return coverage.invoice_line_items(_current(spark, root), lines)


def invoice_coverage_end(spark: SparkSession, root: str) -> DataFrame:
    """Latest service-period end per current invoice over header and lines."""
    return coverage.invoice_coverage_end(_current(spark, root), read_line_items(spark, root))


def vendor_billing_history(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's active months, their last invoice dates and active quarters as sorted lists."""
    return cadence.vendor_billing_history(_current(spark, root))


def vendor_usual_billing_day(spark: SparkSession, root: str) -> DataFrame:
    """The day of the month each vendor usually bills on."""
    return cadence.vendor_usual_billing_day(_current(spark, root))


def invoice_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days since the same vendor's previous invoice, per current invoice."""
    return cadence.invoice_gaps(_current(spark, root))


def monthly_streak_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Last month of each run of four or more billing months that a later invoice shows broken."""
    return cadence.monthly_streak_breaks(_current(spark, root))


def quarterly_streak_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Last quarter of each run of three or more billing quarters that a later invoice shows broken."""
    return cadence.quarterly_streak_breaks(_current(spark, root))


def missed_billing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Months a regular monthly biller skipped, with the month's length and the usual day."""
    return cadence.missed_billing_periods(_current(spark, root))


def missed_period_days(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of every skipped month."""
    return cadence.missed_period_days(cadence.missed_billing_periods(_current(spark, root)))


def monthly_billing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's maximal runs of consecutive billing months and the gap after each."""
    return cadence.monthly_billing_runs(_current(spark, root))


def quarterly_billing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's maximal runs of consecutive billing quarters and the gap after each."""
    return cadence.quarterly_billing_runs(_current(spark, root))


def dormant_vendor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices dated more than 90 days after the vendor's previous invoice."""
    return rules.dormant_vendor_alerts(_current(spark, root))


def accrual_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices billing service periods that end more than 90 days after the invoice date."""
    return rules.accrual_alerts(_current(spark, root), read_line_items(spark, root))


def spend_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-months whose spend is a tier multiple of the trailing 365-day average."""
    return rules.spend_spike_alerts(_current(spark, root), baseline="trailing")


def spend_spike_alerts_all_history(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-months whose spend is a tier multiple of the all-history average."""
    return rules.spend_spike_alerts(_current(spark, root), baseline="all_history")


def missing_monthly_invoice_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Daily alerts through each month a regular monthly biller skipped."""
    return rules.missing_monthly_invoice_alerts(_current(spark, root))


def missing_quarterly_invoice_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per quarter a regular quarterly biller skipped."""
    return rules.missing_quarterly_invoice_alerts(_current(spark, root))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Dormant vendor, accrual, trailing spend spike and missing monthly invoice alerts in one feed."""
    return _feed(spark, root)


def alert_feed_with_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """The alert feed plus missing quarterly invoice alerts."""
    return _feed(spark, root, include_quarterly=True)


def alert_preview(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The first ``n`` alerts of each type by date, then id."""
    return feed.alert_preview(_feed(spark, root), n)


def alert_feed_date_range(
    spark: SparkSession, root: str, start_date: str = DEFAULT_RANGE[0], end_date: str = DEFAULT_RANGE[1]
) -> DataFrame:
    """Alerts of the full feed dated within a range (both ends inclusive)."""
    return feed.alert_feed_date_range(_feed(spark, root), start_date, end_date)


def alert_feed_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The feed as it stood at a moment, from rows received by then."""
    return feed.alert_feed_as_of(read_invoices(spark, root), read_line_items(spark, root), as_of)


def alert_feed_changes_between(
    spark: SparkSession, root: str, t1: str = DEFAULT_CHANGES[0], t2: str = DEFAULT_CHANGES[1]
) -> DataFrame:
    """Alerts added, removed or reworded between two moments."""
    return feed.alert_feed_changes_between(read_invoices(spark, root), read_line_items(spark, root), t1, t2)


def open_monthly_gaps_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_GAPS_AS_OF) -> DataFrame:
    """Regular monthly billers silent since before the month of a date."""
    return reports.open_monthly_gaps_as_of(_current(spark, root), as_of)


def vendor_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per vendor: span, counts, spend, longest silence, usual day."""
    return reports.vendor_activity_summary(_current(spark, root))


def vendor_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per vendor and type with the first and last alert date."""
    return reports.vendor_alert_counts(_feed(spark, root))


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per day and type with the number of vendors concerned."""
    return reports.daily_alert_counts(_feed(spark, root))


def vendor_monthly_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """One notification row per vendor and month of alerts."""
    return reports.vendor_monthly_alert_digest(_feed(spark, root))


def multi_rule_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices flagged by two or more alert types."""
    return reports.multi_rule_invoices(_feed(spark, root), _current(spark, root))


def duplicate_invoice_versions(spark: SparkSession, root: str) -> DataFrame:
    """Invoices delivered more than once: copies, versions and the fields re-sends changed."""
    return reports.duplicate_invoice_versions(read_invoices(spark, root))


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose invoice id is missing or names no known invoice."""
    lines = _current_line_items(read_line_items(spark, root))
    return reports.orphan_line_items(lines, read_invoices(spark, root))


def late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Invoices that first arrived more than ``days`` after their invoice date."""
    return reports.late_arrivals(read_invoices(spark, root), days)


def vendor_accrual_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, count, amount and latest end of invoices billing more than 90 days ahead."""
    return reports.vendor_accrual_exposure(_current(spark, root), read_line_items(spark, root))


def approx_active_vendors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vendors billing in each month."""
    return approx.approx_active_vendors_by_month(_current(spark, root))


def approx_invoice_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per month."""
    return approx.approx_invoice_amount_quantiles(_current(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag in days per month."""
    return approx.approx_arrival_lag_quantiles(read_invoices(spark, root))


def invoice_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Invoice CSV drops read with the fixed schema, fields bound by position."""
    return csv_drops.scan_invoice_lines(read_invoice_csv_lines(spark, root))


def line_item_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Line-item CSV drops read with the fixed schema, fields bound by position."""
    return csv_drops.scan_line_item_lines(read_line_item_csv_lines(spark, root))


def invoice_csv_validation(spark: SparkSession, root: str) -> DataFrame:
    """Load the invoice drops into a table and a quarantine; the status of every data line."""
    folder = run_folder(spark, "invoice_csv_validation")
    classified = csv_drops.classify_invoice_lines(read_invoice_csv_lines(spark, root))
    return ingest.store_validated(classified, INVOICE_FIELDS, f"{folder}/invoices", f"{folder}/quarantine")


def line_item_csv_validation(spark: SparkSession, root: str) -> DataFrame:
    """Load the line-item drops into a table and a quarantine; the status of every data line."""
    folder = run_folder(spark, "line_item_csv_validation")
    classified = csv_drops.classify_line_item_lines(read_line_item_csv_lines(spark, root))
    return ingest.store_validated(classified, LINE_ITEM_FIELDS, f"{folder}/line_items", f"{folder}/quarantine")


def csv_drop_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered CSV file, its lines counted by validation outcome."""
    return csv_drops.csv_drop_quality_report(
        read_invoice_csv_lines(spark, root), read_line_item_csv_lines(spark, root)
    )


def invoice_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The invoice table after merging the valid lines of the invoice drops."""
    folder = run_folder(spark, "invoice_ingest_upsert")
    stored, lines = read_invoices(spark, root), read_invoice_csv_lines(spark, root)
    ingest.merge_invoice_drop(stored, lines, f"{folder}/invoices", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/invoices")


def line_item_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The line-item table after merging the valid lines of the line-item drops."""
    folder = run_folder(spark, "line_item_ingest_upsert")
    stored, lines = read_line_items(spark, root), read_line_item_csv_lines(spark, root)
    ingest.merge_line_item_drop(stored, lines, f"{folder}/line_items", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/line_items")


def alert_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed as a partitioned table in a fresh folder and read it back."""
    table = f"{run_folder(spark, 'alert_table_write')}/alerts"
    alert_table.write_alert_table(_feed(spark, root), table)
    return alert_table.read_alert_table(spark, table)


def alert_feed_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the feed, merge the CSV drops, refresh the stored table and read it back."""
    folder = run_folder(spark, "alert_feed_incremental_refresh")
    table = f"{folder}/alerts"
    invoices, lines = read_invoices(spark, root), read_line_items(spark, root)
    alert_table.write_alert_table(feed.alert_feed(invoices, lines), table)
    ingest.merge_invoice_drop(
        invoices, read_invoice_csv_lines(spark, root), f"{folder}/invoices", f"{folder}/quarantine/invoices"
    )
    ingest.merge_line_item_drop(
        lines, read_line_item_csv_lines(spark, root), f"{folder}/line_items", f"{folder}/quarantine/line_items"
    )
    merged = (spark.read.parquet(f"{folder}/invoices"), spark.read.parquet(f"{folder}/line_items"))
    alert_table.refresh_changed_alerts(spark, table, (invoices, lines), merged)
    return alert_table.read_alert_table(spark, table).drop("alert_month")


def alert_feed_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the CSV batch job over the stored drops into a fresh folder and read its output."""
    output = f"{run_folder(spark, 'alert_feed_csv_job')}/feed"
    csv_job.run(spark, table_path(root, "invoice_csv_lines"), table_path(root, "line_item_csv_lines"), output)
    return csv_job.read_feed_csv(spark, output)


def line_item_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose current lines do not add up to the header total."""
    lines = _current_line_items(read_line_items(spark, root))
    return billing.line_item_total_mismatch(_current(spark, root), lines)


def payment_term_changes(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a vendor's usual payment terms changed."""
    return billing.payment_term_changes(_current_invoices(read_invoices(spark, root)))


def duplicate_billing_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Invoices repeating an earlier invoice of the same vendor and amount within 7 days."""
    return billing.duplicate_billing_suspects(_current(spark, root))


def overlapping_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """Lines starting while another line of the same vendor and item still runs."""
    lines = _current_line_items(read_line_items(spark, root))
    return billing.overlapping_service_periods(_current(spark, root), lines)


def billing_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings of four billing checks in one table: totals, duplicates, overlapping periods, changed terms."""
    lines = _current_line_items(read_line_items(spark, root))
    return findings.billing_findings(_current_invoices(read_invoices(spark, root)), lines)


def invoice_payment_flags(spark: SparkSession, root: str, as_of: str = DEFAULT_PAYMENTS_AS_OF) -> DataFrame:
    """Invoices that are unpaid, overdue or paid twice on a day."""
    return payments.invoice_payment_flags(read_invoices(spark, root), read_payments(spark, root), as_of)


def vendor_payables_aging(spark: SparkSession, root: str, as_of: str = DEFAULT_PAYMENTS_AS_OF) -> DataFrame:
    """What is still owed to each vendor, by how long it has been overdue."""
    return payments.vendor_payables_aging(read_invoices(spark, root), read_payments(spark, root), as_of)


def monthly_expense_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's expense per month, future months included."""
    return payments.monthly_expense_schedule(current_invoices(spark, root), current_line_items(spark, root))
