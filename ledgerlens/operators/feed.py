"""The alert feed: every rule's alerts stacked into one table with a stable id.

Rules are independent; their outputs are stacked with ``unionByName``, so
one invoice may appear under two alert types. Nothing is collected: the
feed stays a lazy plan until the caller writes or reads it.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.alerts import alert_id
from ledgerlens.operators import cadence, rules
from ledgerlens.operators.versions import RULE_COLUMNS, current_invoices, received_by
from ledgerlens.schemas import ALERT_BODY_COLUMNS, ALERT_COLUMNS


def as_feed_rows(alerts: DataFrame) -> DataFrame:
    """Cut a rule's output to the six alert columns and prepend ``alert_id``."""
    key = alert_id(
        F.col("alert_type"), F.col("canonical_vendor_id"), F.col("invoice_id"), F.col("alert_date")
    )
    return alerts.select(key.alias("alert_id"), *ALERT_BODY_COLUMNS)


def vendor_alerts(days: DataFrame, include_quarterly: bool = False) -> DataFrame:
    """Feed rows of all rules that look at a vendor's timeline, from its ``vendor_day_totals``."""
    parts = [
        rules.dormant_vendor_alerts(days),
        rules.spend_spike_alerts(days, baseline="trailing"),
        rules.missing_monthly_invoice_alerts(days),
    ]
    if include_quarterly:
        parts.append(rules.missing_quarterly_invoice_alerts(days))
    return reduce(DataFrame.unionByName, [as_feed_rows(p) for p in parts])


def shared_vendor_days(current: DataFrame) -> DataFrame:
    """``vendor_day_totals`` for several rules at once.

    Left alone, the optimizer would cut the table down to other columns for each rule and compute it anew
    each time; the condition, true for every row, asks for all columns, so the plans are equal and
    Spark runs them once.
    """
    return cadence.vendor_day_totals(current).where(
        "invoices_on_day >= priced_invoices and (priced_invoices = 0) = (cents is null) and first_invoice_id >= ''"
    )


def feed_from_current(current: DataFrame, line_items: DataFrame, include_quarterly: bool = False) -> DataFrame:
    """The feed over current invoices and the (possibly versioned) line rows."""
    days = shared_vendor_days(current)
    accruals = as_feed_rows(rules.accrual_alerts(current, line_items))
    return vendor_alerts(days, include_quarterly).unionByName(accruals)


def alert_feed(invoices: DataFrame, line_items: DataFrame, include_quarterly: bool = False) -> DataFrame:
    """Dormant vendor, accrual, trailing spend spike and missing monthly invoice alerts.

    ``invoices`` is the versioned invoice feed; the current version of each
    invoice is taken first. ``include_quarterly`` adds missing quarterly
    invoice alerts.
    """
    return feed_from_current(current_invoices(invoices, columns=RULE_COLUMNS), line_items, include_quarterly)


def alert_feed_date_range(feed: DataFrame, start_date, end_date) -> DataFrame:
    """Alerts dated from ``start_date`` through ``end_date``, both inclusive.

    Filter the *finished* feed: gaps, runs and baselines must see invoices
    outside the range. Catalyst still pushes the date test into each rule
    as far as it is correct to do so.
    """
    day = F.col("alert_date")
    return feed.where((day >= F.lit(start_date).cast("date")) & (day <= F.lit(end_date).cast("date")))


def alert_feed_as_of(invoices: DataFrame, line_items: DataFrame, as_of, include_quarterly: bool = False) -> DataFrame:
    """The feed as it stood at ``as_of``: only rows received by then count.

    The arrival filter reaches the Parquet scans as a pushed filter.
    """
    return alert_feed(received_by(invoices, as_of), received_by(line_items, as_of), include_quarterly)


def alert_feed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts added, removed or reworded between two feeds, matched by ``alert_id``."""
    old = before.select(F.col("alert_id"), F.struct(*ALERT_BODY_COLUMNS).alias("old"))
    new = after.select(F.col("alert_id"), F.struct(*ALERT_BODY_COLUMNS).alias("new"))
    both = old.join(new, "alert_id", "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old.alert_text").eqNullSafe(F.col("new.alert_text")), F.lit("changed"))
    )
    shown = F.when(F.col("new").isNull(), F.col("old")).otherwise(F.col("new"))
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "change",
            "alert_id",
            *[shown[c].alias(c) for c in ALERT_BODY_COLUMNS],
            F.when(F.col("change") == "changed", F.col("old.alert_text")).alias("previous_text"),
        )
    )


def alert_feed_changes_between(invoices: DataFrame, line_items: DataFrame, t1, t2) -> DataFrame:
    """What rows received between ``t1`` and ``t2`` changed in the feed."""
    return alert_feed_changes(
        alert_feed_as_of(invoices, line_items, t1), alert_feed_as_of(invoices, line_items, t2)
    )


def alert_preview(feed: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` alerts of each type by date, then id, with their rank.

    The row-number limit is applied per map task before the shuffle, so even
    though there are only a handful of alert types, no task receives more
    than ``n`` rows per type from each input partition.
    """
    w = Window.partitionBy("alert_type").orderBy("alert_date", "alert_id")
    return (
        feed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*ALERT_COLUMNS, F.col("rank").cast("int").alias("rank"))
    )
