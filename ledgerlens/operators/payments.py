"""What has been paid, what is still owed, and which months an amount belongs to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import as_bigint, exact_sum, to_cents
from ledgerlens.operators.versions import latest_version

VENDOR = "canonical_vendor_id"


def _by_end_of(column: str, day: str) -> Column:
    """Whether a moment lies before the end of ``day`` in UTC."""
    return F.col(column) < F.lit(f"{day} 00:00:00+00:00").cast("timestamp") + F.expr("interval 24 hours")


def invoice_balances(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Total, paid and open cents of every invoice with a finite total, as known on ``as_of``; the last two are exact decimals.

    ``repeats`` says that two payments of the invoice have the same positive amount. Payments are
    counted per invoice and amount first, so an invoice paid in very many parts stays small.
    """
    columns = ("invoice_id", VENDOR, "due_date", "total_amount")
    current = latest_version(invoices.where(_by_end_of("received_at", as_of)), "invoice_id", columns=columns)
    made = payments.where(_by_end_of("paid_at", as_of)).dropDuplicates(["payment_id"])
    amounts = made.select("invoice_id", to_cents(F.col("paid_amount")).alias("cents")).where("invoice_id is not null and cents is not null")
    per_amount = amounts.groupBy("invoice_id", "cents").agg(F.count("*").alias("n"))
    paid = per_amount.groupBy("invoice_id").agg(
        exact_sum(F.col("cents").cast("decimal(19,0)") * F.col("n")).alias("paid"), F.max((F.col("cents") > 0) & (F.col("n") > 1)).alias("repeats")
    )
    total = current.withColumn("total_cents", to_cents(F.col("total_amount"))).where("total_cents is not null")
    return total.join(paid, "invoice_id", "left").select(
        "invoice_id",
        VENDOR,
        "due_date",
        "total_cents",
        F.coalesce("paid", F.lit(0)).alias("paid_cents"),
        (F.col("total_cents") - F.coalesce("paid", F.lit(0))).alias("open_cents"),
        F.coalesce("repeats", F.lit(False)).alias("repeats"),
    )


def invoice_payment_flags(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Invoices above zero that are unpaid, overdue or paid twice on the day ``as_of``."""
    flags = {
        "unpaid": F.col("paid_cents") <= 0,
        "overdue": F.coalesce((F.col("open_cents") > 0) & (F.col("due_date") < F.lit(as_of).cast("date")), F.lit(False)),
        "double_paid": (F.col("open_cents") < 0) & F.col("repeats"),
    }
    flagged = invoice_balances(invoices, payments, as_of).where("total_cents > 0").withColumns(flags)
    whole = {name: as_bigint(F.col(name)) for name in ("paid_cents", "open_cents")}
    return flagged.where("unpaid or overdue or double_paid").drop("repeats").withColumns(whole)


def vendor_payables_aging(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Open amounts per vendor, split by the days since they were due; credit notes count as negative."""
    balances = invoice_balances(invoices, payments, as_of).where("open_cents <> 0")
    late = F.datediff(F.lit(as_of).cast("date"), "due_date")
    parts = {
        "not_due_cents": late <= 0,
        "overdue_1_30_cents": late.between(1, 30),
        "overdue_31_60_cents": late.between(31, 60),
        "overdue_61_90_cents": late.between(61, 90),
        "overdue_over_90_cents": late > 90,
        "no_due_date_cents": F.col("due_date").isNull(),
    }
    split = [as_bigint(exact_sum(F.when(holds, F.col("open_cents")).otherwise(0))).alias(name) for name, holds in parts.items()]
    return balances.groupBy(VENDOR).agg(F.count("*").alias("open_invoices"), as_bigint(exact_sum(F.col("open_cents"))).alias("open_cents"), *split)


def monthly_expense_schedule(current: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Billed cents per vendor and month, spread by day over the service periods that they cover.

    Lines with a finite amount count; an invoice without any counts with its own total and
    period. Without a usable period the invoice date stands for it. Each month gets what is used
    up by its end less what was used up before, so the shares of an amount add up to it.
    """
    fields = [F.col("period_start_date").alias("start"), F.col("period_end_date").alias("end"), to_cents(F.col("total_amount")).alias("cents")]
    lines = current_lines.select("invoice_id", F.struct(*fields).alias("line")).where("line.cents is not null")
    headers = current.select("invoice_id", VENDOR, "invoice_date", F.struct(*fields).alias("header"))
    items = headers.join(lines, "invoice_id", "left").select(VENDOR, "invoice_date", F.coalesce("line", "header").alias("item"))
    usable = F.coalesce(F.col("item.start") <= F.col("item.end"), F.lit(False))
    first, last = (F.when(usable, F.col(f"item.{side}")).otherwise(F.col("invoice_date")) for side in ("start", "end"))
    items = items.select(VENDOR, first.alias("first"), last.alias("last"), F.col("item.cents").alias("cents"))
    items = items.where("first is not null and cents is not null")
    months = F.expr("explode(sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month))")
    spread = items.select("*", months.alias("month"))

    days = F.datediff("last", "first") + 1

    def used(end: Column) -> Column:
        """Cents used up before the day ``end``, rounded half away from zero."""
        passed = F.greatest(F.lit(0), F.least(F.datediff(end, "first"), days))
        exact = F.abs("cents").cast("decimal(20,0)") * passed.cast("decimal(10,0)")
        whole = F.floor((exact * 2 + days) / (days * 2).cast("decimal(10,0)"))
        return (F.signum("cents").cast("bigint") * whole.cast("bigint")).cast("bigint")

    share = used(F.add_months("month", 1)) - used(F.col("month"))
    return spread.groupBy(VENDOR, "month").agg(as_bigint(exact_sum(share)).alias("expense_cents"))
