"""Billing cadence: gaps between invoices, active periods, runs and breaks.

Scale note. Per-vendor ordering is the one place where a hot vendor (one
vendor may hold a third of all invoices) could pile its rows into a single
task. Every window here therefore runs over a per-vendor *aggregate* whose
size is bounded by the calendar, not by the data: distinct invoice days
(``vendor_day_totals``), distinct months or distinct quarters. The aggregates are
built with partial (map-side) aggregation, so a hot vendor is reduced to at
most one row per day or month in each map task before anything is shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    month_from_index,
    month_index,
    month_start,
    quarter_from_index,
    quarter_index,
    quarter_start,
)
from ledgerlens.functions.money import exact_sum, to_cents

VENDOR = "canonical_vendor_id"


def dated_invoices(current: DataFrame) -> DataFrame:
    """Current invoices that can be placed on a vendor's timeline."""
    return current.where(F.col(VENDOR).isNotNull() & F.col("invoice_date").isNotNull())


def vendor_day_totals(current: DataFrame) -> DataFrame:
    """One row per vendor and invoice date with all that the vendor rules need of that day's invoices.

    ``first_invoice_id`` is the smallest invoice id of the day, which comes first on that date
    when invoices are ordered by date and then by id as a string; ``priced_invoices`` counts the
    invoices with a finite amount and ``cents`` is their sum (NULL without any). Every function here and
    in ``spend`` that takes current invoices and returns rows per vendor takes this table as well, so
    several of them can share it.
    """
    if "first_invoice_id" in current.columns:
        return current
    cents = to_cents(F.col("total_amount"))
    return dated_invoices(current).groupBy(VENDOR, "invoice_date").agg(
        F.min("invoice_id").alias("first_invoice_id"),
        F.count(F.lit(1)).alias("invoices_on_day"),
        F.count(cents).alias("priced_invoices"),
        exact_sum(cents).alias("cents"),
    )


def vendor_days(current: DataFrame) -> DataFrame:
    """``vendor_day_totals`` with ``previous_day``, the vendor's latest earlier invoice date (NULL on its first day)."""
    w = Window.partitionBy(VENDOR).orderBy("invoice_date")
    return vendor_day_totals(current).withColumn("previous_day", F.lag("invoice_date").over(w))


def invoice_gaps(current: DataFrame) -> DataFrame:
    """Per invoice, the previous invoice date of the same vendor and the days between.

    Invoices are ordered by date, then id. Only the first invoice of a day
    looks back to an earlier day; the others follow an invoice of the same
    day, so their gap is 0. The per-day table is joined back on
    (vendor, date), a key that spreads even a hot vendor over its billing
    days; adaptive execution broadcasts it when it is small and splits
    skewed keys otherwise.
    """
    days = vendor_days(current).select(VENDOR, "invoice_date", "first_invoice_id", "previous_day")
    inv = dated_invoices(current).select("invoice_id", VENDOR, "invoice_date")
    joined = inv.join(days, [VENDOR, "invoice_date"], "inner")
    previous = F.when(F.col("invoice_id") == F.col("first_invoice_id"), F.col("previous_day")).otherwise(
        F.col("invoice_date")
    )
    return joined.select(
        "invoice_id",
        VENDOR,
        "invoice_date",
        previous.alias("previous_invoice_date"),
        F.datediff(F.col("invoice_date"), previous).alias("days_passed"),
    )


def active_months(current: DataFrame) -> DataFrame:
    """One row per vendor and calendar month with an invoice, and its latest date."""
    return (
        dated_invoices(current)
        .groupBy(VENDOR, month_start(F.col("invoice_date")).alias("month"))
        .agg(F.max("invoice_date").alias("last_date"))
        .withColumn("period_index", month_index(F.col("month")))
    )


def active_quarters(current: DataFrame) -> DataFrame:
    """One row per vendor and calendar quarter with an invoice."""
    return (
        dated_invoices(current)
        .groupBy(VENDOR, quarter_start(F.col("invoice_date")).alias("quarter"))
        .agg(F.max("invoice_date").alias("last_date"))
        .withColumn("period_index", quarter_index(F.col("quarter")))
    )


def with_runs(periods: DataFrame) -> DataFrame:
    """Annotate active periods with their run (maximal block of consecutive periods).

    Adds ``prev_index``/``next_index`` (neighbouring active periods),
    ``run_start_index`` and ``run_length`` (length of the run up to and
    including this period). Both windows share one partitioning and
    ordering, so Spark sorts once.
    """
    w = Window.partitionBy(VENDOR).orderBy("period_index")
    idx = F.col("period_index")
    with_neighbours = periods.withColumn("prev_index", F.lag(idx).over(w)).withColumn(
        "next_index", F.lead(idx).over(w)
    )
    starts = F.when(F.col("prev_index").isNull() | (idx - F.col("prev_index") != 1), idx)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_neighbours.withColumn("run_start_index", F.max(starts).over(running)).withColumn(
        "run_length", (idx - F.col("run_start_index") + 1).cast("int")
    )


def _run_ends(periods: DataFrame) -> DataFrame:
    runs = with_runs(periods)
    nxt = F.col("next_index")
    return runs.where(nxt.isNull() | (nxt - F.col("period_index") != 1))


def monthly_billing_runs(current: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive active months of a vendor."""
    ends = _run_ends(active_months(current))
    return ends.select(
        VENDOR,
        month_from_index(F.col("run_start_index")).alias("run_start"),
        F.col("month").alias("run_end"),
        F.col("run_length").alias("run_months"),
        (F.col("next_index") - F.col("period_index") - 1).cast("int").alias("gap_after_months"),
    )


def quarterly_billing_runs(current: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive active quarters of a vendor."""
    ends = _run_ends(active_quarters(current))
    return ends.select(
        VENDOR,
        quarter_from_index(F.col("run_start_index")).alias("run_start"),
        F.col("quarter").alias("run_end"),
        F.col("run_length").alias("run_quarters"),
        (F.col("next_index") - F.col("period_index") - 1).cast("int").alias("gap_after_quarters"),
    )


def monthly_streak_breaks(current: DataFrame, min_run: int = 4) -> DataFrame:
    """Last month of each run of at least ``min_run`` months that a later invoice shows broken.

    A run still open at the end of the data (no later active month) is not
    a break: the vendor may simply not have billed yet.
    """
    return monthly_breaks_from_months(active_months(current), min_run)


def monthly_breaks_from_months(months: DataFrame, min_run: int = 4) -> DataFrame:
    """``monthly_streak_breaks`` over an ``active_months`` table."""
    ends = _run_ends(months).where(
        F.col("next_index").isNotNull() & (F.col("run_length") >= min_run)
    )
    return ends.select(
        VENDOR,
        F.col("month").alias("run_end_month"),
        F.add_months(F.col("month"), 1).alias("missed_month"),
        month_from_index(F.col("next_index")).alias("next_active_month"),
        F.col("run_length").alias("run_months"),
    )


def quarterly_streak_breaks(current: DataFrame, min_run: int = 3) -> DataFrame:
    """Last quarter of each run of at least ``min_run`` quarters that a later invoice shows broken."""
    ends = _run_ends(active_quarters(current)).where(
        F.col("next_index").isNotNull() & (F.col("run_length") >= min_run)
    )
    return ends.select(
        VENDOR,
        F.col("quarter").alias("run_end_quarter"),
        F.add_months(F.col("quarter"), 3).alias("missed_quarter"),
        quarter_from_index(F.col("next_index")).alias("next_active_quarter"),
        F.col("run_length").alias("run_quarters"),
    )


def with_usual_day(months: DataFrame) -> DataFrame:
    """Add each vendor's usual billing day to its ``active_months`` rows.

    Deterministic ``mode`` (ties to the smallest day) over the vendor
    window: it shares the hash partitioning on the vendor with the run
    windows, so no extra aggregation, shuffle or join is needed.
    """
    w = Window.partitionBy(VENDOR)
    return months.withColumn("usual_day", F.mode(F.dayofmonth("last_date"), True).over(w).cast("int"))


def usual_billing_day(months: DataFrame) -> DataFrame:
    """Most frequent day of month of each active month's latest invoice, per vendor.

    Ties go to the smallest day. Input is ``active_months``. The usual day
    comes from a window on the vendor and the counts from an aggregation on
    the same key, which reuses the window's partitioning.
    """
    day = F.dayofmonth("last_date")
    return (
        with_usual_day(months)
        .groupBy(VENDOR)
        .agg(
            F.max("usual_day").alias("usual_day"),
            F.count_if(day == F.col("usual_day")).alias("usual_day_months"),
            F.count(F.lit(1)).alias("active_months"),
        )
    )


def vendor_usual_billing_day(current: DataFrame) -> DataFrame:
    """The day of the month on which each vendor usually bills."""
    return usual_billing_day(active_months(current))


def vendor_billing_history(current: DataFrame) -> DataFrame:
    """Each vendor's active months, their last invoice dates and active quarters, as sorted lists.

    The lists are bounded by the number of calendar months in the data, not
    by the number of invoices, so collecting them per vendor is safe.
    """
    months = active_months(current)
    packed = months.groupBy(VENDOR).agg(
        F.sort_array(F.collect_list(F.struct(F.col("month"), F.col("last_date")))).alias("pairs"),
        F.array_sort(F.collect_set(quarter_start(F.col("month")))).alias("quarters"),
    )
    return packed.select(
        VENDOR,
        F.transform("pairs", lambda p: p["month"]).alias("months"),
        F.transform("pairs", lambda p: p["last_date"]).alias("last_dates"),
        F.col("quarters"),
        F.size("pairs").alias("month_count"),
    )


def missed_billing_periods(current: DataFrame) -> DataFrame:
    """One row per vendor and month it was expected to bill but did not."""
    ends = _run_ends(with_usual_day(active_months(current))).where(
        F.col("next_index").isNotNull() & (F.col("run_length") >= 4)
    )
    missed = F.add_months(F.col("month"), 1)
    return ends.select(
        VENDOR,
        missed.alias("missed_month"),
        F.dayofmonth(F.last_day(missed)).alias("days_in_month"),
        "usual_day",
    )


def missed_period_days(missed: DataFrame) -> DataFrame:
    """Expand each missed month into one row per calendar day of that month."""
    return missed.select(
        VENDOR,
        "missed_month",
        F.explode(F.sequence(F.col("missed_month"), F.last_day("missed_month"))).alias("day"),
    )
