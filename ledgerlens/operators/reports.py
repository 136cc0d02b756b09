"""Reports over the feeds and the alert table, for monitoring and follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_index, month_start, utc_date
from ledgerlens.functions.money import as_bigint, exact_sum, to_cents
from ledgerlens.operators import cadence, coverage
from ledgerlens.operators.heavy_joins import join_lines
from ledgerlens.schemas import INVOICE_FIELDS, MISSING_MONTHLY

VENDOR = "canonical_vendor_id"


def invoice_calendar(current: DataFrame) -> DataFrame:
    """Calendar buckets of each current invoice's date (all NULL without a date)."""
    d = F.col("invoice_date")
    return current.select(
        "invoice_id",
        "invoice_date",
        VENDOR,
        F.year(d).alias("invoice_year"),
        F.month(d).alias("invoice_month"),
        F.quarter(d).alias("invoice_quarter"),
        month_start(d).alias("month_start"),
        F.trunc(d, "quarter").alias("quarter_start"),
    )


def vendor_activity_summary(current: DataFrame) -> DataFrame:
    """One profile row per vendor: span, counts, spend, longest silence, usual day."""
    dated = cadence.dated_invoices(current)
    base = dated.groupBy(VENDOR).agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count(F.lit(1)).alias("invoice_count"),
        as_bigint(F.coalesce(exact_sum(to_cents(F.col("total_amount"))), F.lit(0))).alias("total_spend_cents"),
    )
    gaps = cadence.vendor_days(current).groupBy(VENDOR).agg(
        F.max(F.datediff("invoice_date", "previous_day")).alias("longest_day_gap")
    )
    usual = cadence.usual_billing_day(cadence.active_months(current))
    joined = base.join(gaps, VENDOR, "left").join(usual, VENDOR, "left")
    # Several invoices on a single day give a gap of 0 between them.
    longest = F.coalesce(
        F.col("longest_day_gap"), F.when(F.col("invoice_count") > 1, F.lit(0))
    ).cast("int")
    return joined.select(
        VENDOR,
        "first_invoice_date",
        "last_invoice_date",
        "invoice_count",
        "active_months",
        "total_spend_cents",
        longest.alias("longest_gap_days"),
        "usual_day",
    )


def vendor_alert_counts(feed: DataFrame) -> DataFrame:
    """Alerts per vendor and type, with the first and last alert date."""
    return feed.groupBy(VENDOR, "alert_type").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.min("alert_date").alias("first_alert_date"),
        F.max("alert_date").alias("last_alert_date"),
    )


def daily_alert_counts(feed: DataFrame) -> DataFrame:
    """Alerts per day and type, with the number of distinct vendors concerned."""
    return feed.groupBy("alert_date", "alert_type").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.countDistinct(VENDOR).alias("vendor_count"),
    )


def vendor_monthly_alert_digest(feed: DataFrame) -> DataFrame:
    """One notification row per vendor and month instead of one per alert.

    The type list holds at most one entry per alert type, so it stays small
    however many alerts a vendor has.
    """
    return feed.groupBy(VENDOR, month_start(F.col("alert_date")).alias("alert_month")).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_set("alert_type")).alias("alert_types"),
        F.count_if(F.col("alert_type") == MISSING_MONTHLY).alias("missing_invoice_days"),
        F.countDistinct("invoice_id").alias("invoices_flagged"),
    )


def multi_rule_invoices(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Invoices flagged by at least two alert types."""
    flagged = (
        feed.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_set("alert_type")).alias("alert_types"))
        .where(F.size("alert_types") >= 2)
    )
    headers = current.select("invoice_id", VENDOR, "invoice_date")
    return flagged.join(headers, "invoice_id", "left").select(
        "invoice_id", VENDOR, "invoice_date", "alert_types", F.size("alert_types").alias("type_count")
    )


# Per-version statistics that let the per-invoice step tell whether a column changed.
_VALUE_STATS = (("min", F.min), ("max", F.max), ("count", F.count))


def duplicate_invoice_versions(invoices: DataFrame) -> DataFrame:
    """Invoices delivered more than once: copies, versions and the fields re-sends changed.

    A column changed when its values differ among the rows of the invoice:
    two different values, or a value and a NULL. NaN equals NaN.

    Rows are first reduced per (invoice id, arrival time), which collapses
    exact copies with map-side partial aggregation; the second aggregation
    per invoice then counts versions without a distinct-count expansion.
    """
    compared = [c for c in INVOICE_FIELDS if c != "invoice_id"]
    per_version = (
        invoices.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id", "received_at")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            *[agg(c).alias(f"_{name}_{c}") for c in compared for name, agg in _VALUE_STATS],
        )
    )
    rows = F.sum("_copies")
    grouped = per_version.groupBy("invoice_id").agg(
        rows.alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        *[
            F.coalesce(
                (F.min(f"_min_{c}") != F.max(f"_max_{c}"))
                | ((F.sum(f"_count_{c}") > 0) & (F.sum(f"_count_{c}") < rows)),
                F.lit(False),
            ).alias(f"_changed_{c}")
            for c in compared
        ],
    )
    names = F.array(*[F.when(F.col(f"_changed_{c}"), F.lit(c)) for c in compared])
    return grouped.where(F.col("row_count") > 1).select(
        "invoice_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        "version_count",
        (F.col("row_count") - F.col("version_count")).cast("bigint").alias("exact_copies"),
        "first_received_at",
        "last_received_at",
        F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("changed_columns"),
    )


def orphan_line_items(current_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Current lines whose invoice id is NULL or names no known invoice."""
    # Distinct ids: an invoice re-sent many times must not become a hot key.
    known = invoices.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()
    null_id = current_lines.where(F.col("invoice_id").isNull()).withColumn("reason", F.lit("null_invoice_id"))
    named = current_lines.where(F.col("invoice_id").isNotNull())
    unknown = join_lines(named, known, "left_anti").withColumn("reason", F.lit("unknown_invoice"))
    cols = [
        "line_item_id",
        "invoice_id",
        "period_start_date",
        "period_end_date",
        "total_amount",
        "canonical_line_item_id",
        "received_at",
        "reason",
    ]
    return null_id.select(*cols).unionByName(unknown.select(*cols))


def first_arrivals(invoices: DataFrame) -> DataFrame:
    """Per invoice id: earliest arrival, and vendor and date of the current version."""
    latest = F.max_by(F.struct(F.col("invoice_date"), F.col(VENDOR)), F.col("received_at"))
    return (
        invoices.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min("received_at").alias("first_received_at"), latest.alias("current"))
        .select(
            "invoice_id",
            F.col(f"current.{VENDOR}").alias(VENDOR),
            F.col("current.invoice_date").alias("invoice_date"),
            "first_received_at",
            F.datediff(utc_date(F.col("first_received_at")), F.col("current.invoice_date")).alias("lag_days"),
        )
    )


def late_arrivals(invoices: DataFrame, days: int = 30) -> DataFrame:
    """Invoices that first arrived more than ``days`` after their invoice date."""
    return first_arrivals(invoices).where(F.col("lag_days") > days)


def vendor_accrual_exposure(current: DataFrame, line_items: DataFrame, days: int = 90) -> DataFrame:
    """Per vendor, invoices billing more than ``days`` ahead, their amount and latest end."""
    cov = coverage.invoice_coverage_end(current, line_items, extra_columns=("total_amount",))
    flagged = cov.where(F.col("days_ahead") > days)
    return flagged.groupBy(VENDOR).agg(
        F.count(F.lit(1)).alias("accrual_invoices"),
        as_bigint(F.coalesce(exact_sum(to_cents(F.col("total_amount"))), F.lit(0))).alias("accrual_cents"),
        F.max("end_date").alias("latest_end_date"),
    )


def open_monthly_gaps_as_of(current: DataFrame, as_of, min_run: int = 4) -> DataFrame:
    """Regular monthly billers silent since before the month of ``as_of``.

    The closed-gap rule waits for the next invoice; this report lists the
    vendors whose latest month ends a run of at least ``min_run`` months and
    who have not billed since.
    """
    as_of_date = F.lit(as_of).cast("date")
    upto = current.where(F.col("invoice_date") <= as_of_date)
    runs = cadence.with_runs(cadence.with_usual_day(cadence.active_months(upto)))
    last = runs.where(
        F.col("next_index").isNull()
        & (F.col("run_length") >= min_run)
        & (F.col("month") < month_start(as_of_date))
    )
    return last.select(
        VENDOR,
        F.col("month").alias("last_active_month"),
        F.add_months(F.col("month"), 1).alias("missed_month"),
        (month_index(as_of_date) - F.col("period_index")).cast("int").alias("months_silent"),
        "usual_day",
    )

