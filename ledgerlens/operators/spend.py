"""Monthly spend per vendor and the spike test against its baseline.

Spend is summed in integer cents, and the spike test is evaluated exactly:
with month spend ``S``, frame total ``T`` and frame size ``N`` (so the
baseline is ``T / N``), a month fires when ``2*S*N >= k*T`` where ``k`` is
twice the tier multiple (12, 6 or 3). The products are formed as
``decimal(38,0)`` so no realistic total can overflow.

Windows here are per vendor over its *months*, at most a dozen or so rows
per vendor-year, so a hot vendor cannot overload a task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import as_bigint, exact_sum, to_cents

VENDOR = "canonical_vendor_id"
EXACT = "decimal(38,0)"

# Spend tier bounds in cents: 100.00, 1,000.00 and 10,000.00.
LOW_TIER_CENTS = 10_000
MIDDLE_TIER_CENTS = 100_000
HIGH_TIER_CENTS = 1_000_000


def priced_invoices(current: DataFrame) -> DataFrame:
    """Current invoices with vendor, date and a finite amount, as ``cents``."""
    return current.where(F.col(VENDOR).isNotNull() & F.col("invoice_date").isNotNull()).select(
        VENDOR, "invoice_id", "invoice_date", to_cents(F.col("total_amount")).alias("cents")
    ).where(F.col("cents").isNotNull())


def exact_monthly_spend(current: DataFrame) -> DataFrame:
    """As ``vendor_monthly_spend``, with ``spend_cents`` as ``decimal(38,0)`` to reckon with."""
    if "priced_invoices" in current.columns:  # already one row per vendor and day
        priced = current.where("priced_invoices > 0")
    else:
        priced = priced_invoices(current).withColumn("priced_invoices", F.lit(1).cast("long"))
    return (
        priced.groupBy(
            VENDOR,
            F.year("invoice_date").alias("invoice_year"),
            F.month("invoice_date").alias("invoice_month"),
        )
        .agg(
            exact_sum(F.col("cents")).alias("spend_cents"),
            F.sum("priced_invoices").alias("invoice_count"),
            F.max("invoice_date").alias("last_date"),
        )
    )


def vendor_monthly_spend(current: DataFrame) -> DataFrame:
    """Spend in cents, invoice count and last invoice date per vendor and calendar month."""
    return exact_monthly_spend(current).withColumn("spend_cents", as_bigint(F.col("spend_cents")))


def _with_frame(monthly: DataFrame, window: Window) -> DataFrame:
    return (
        monthly.withColumn("frame_total_cents", exact_sum(F.col("spend_cents")).over(window))
        .withColumn("months_in_frame", F.count(F.lit(1)).over(window))
        .withColumn(
            "baseline_cents",
            F.col("frame_total_cents").cast("double") / F.col("months_in_frame").cast("double"),
        )
    )


def with_trailing_baseline(monthly: DataFrame, days: int = 365) -> DataFrame:
    """Add the mean monthly spend over months whose last date lies within ``days`` before.

    The frame is anchored on each month's last invoice date and includes
    the month itself; months without invoices do not count.
    """
    w = Window.partitionBy(VENDOR).orderBy(F.unix_date("last_date")).rangeBetween(-days, 0)
    return _with_frame(monthly, w)


def with_all_history_baseline(monthly: DataFrame) -> DataFrame:
    """Add the mean monthly spend over all of the vendor's months, later ones included."""
    return _with_frame(monthly, Window.partitionBy(VENDOR))


def trailing_spend_average(current: DataFrame, days: int = 365) -> DataFrame:
    """Each vendor-month's spend with the trailing 365-day baseline."""
    return with_trailing_baseline(exact_monthly_spend(current), days).select(
        VENDOR,
        "invoice_year",
        "invoice_month",
        as_bigint(F.col("spend_cents")).alias("spend_cents"),
        "last_date",
        "months_in_frame",
        "baseline_cents",
    )


def all_history_spend_average(current: DataFrame) -> DataFrame:
    """Each vendor-month's spend with the vendor's all-history baseline."""
    return with_all_history_baseline(exact_monthly_spend(current)).select(
        VENDOR,
        "invoice_year",
        "invoice_month",
        as_bigint(F.col("spend_cents")).alias("spend_cents"),
        "last_date",
        "months_in_frame",
        "baseline_cents",
    )


def tier_name(spend: Column) -> Column:
    """Spend tier of a month's spend in cents."""
    return (
        F.when(spend < LOW_TIER_CENTS, F.lit("under_100"))
        .when(spend < MIDDLE_TIER_CENTS, F.lit("low"))
        .when(spend < HIGH_TIER_CENTS, F.lit("middle"))
        .otherwise(F.lit("high"))
    )


def doubled_multiple(spend: Column) -> Column:
    """Twice the tier's spike multiple (6x, 3x, 1.5x); NULL under 100.00, which never fires."""
    return (
        F.when(spend < LOW_TIER_CENTS, F.lit(None).cast("int"))
        .when(spend < MIDDLE_TIER_CENTS, F.lit(12))
        .when(spend < HIGH_TIER_CENTS, F.lit(6))
        .otherwise(F.lit(3))
    )


def fires(spend: Column, total: Column, count: Column) -> Column:
    """Exact spike test: ``spend >= multiple * total / count``."""
    k = doubled_multiple(spend)
    lhs = F.lit(2).cast(EXACT) * spend.cast(EXACT) * count.cast(EXACT)
    rhs = k.cast(EXACT) * total.cast(EXACT)
    return F.coalesce(k.isNotNull() & (lhs >= rhs), F.lit(False))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers (``b`` > 0)."""
    return ((a - F.pmod(a, b)) / b).cast(EXACT)


def excess_cents(spend: Column, total: Column, count: Column) -> Column:
    """``spend - total / count`` in cents, rounded half up."""
    s, t, n = spend.cast(EXACT), total.cast(EXACT), count.cast(EXACT)
    return floor_div(F.lit(2) * (s * n - t) + n, F.lit(2) * n)


def percent_over(spend: Column, total: Column, count: Column) -> Column:
    """``100 * (spend - baseline) / baseline`` rounded half up; NULL when the baseline is not positive."""
    s, t, n = spend.cast(EXACT), total.cast(EXACT), count.cast(EXACT)
    return F.when(t > 0, floor_div(F.lit(200) * (s * n - t) + t, F.lit(2) * t))


def spend_tier_flags(current: DataFrame) -> DataFrame:
    """Every vendor-month with its tier, the tier's multiple and whether it fires."""
    frame = with_trailing_baseline(exact_monthly_spend(current))
    spend = F.col("spend_cents")
    k = doubled_multiple(spend)
    return frame.select(
        VENDOR,
        "invoice_year",
        "invoice_month",
        as_bigint(F.col("spend_cents")).alias("spend_cents"),
        "baseline_cents",
        tier_name(spend).alias("tier"),
        (k.cast("double") / F.lit(2.0)).alias("multiple"),
        fires(spend, F.col("frame_total_cents"), F.col("months_in_frame")).alias("fires"),
    )
