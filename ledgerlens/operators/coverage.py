"""Service-period coverage of invoices: headers joined to their lines.

Lines are aggregated to one row per invoice *before* the coverage join
(the latest line end date), so that join is one-to-one and its input
shrinks with map-side partial aggregation. Both sides end up hash-partitioned on
``invoice_id`` (the header side by the version pick, the line side by the
aggregate), so the sort-merge join adds no exchange of its own; adaptive
execution switches to a broadcast when the line side turns out small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.heavy_joins import join_lines


def latest_line_end(line_items: DataFrame) -> DataFrame:
    """Latest line ``period_end_date`` per invoice id, over every line row given."""
    return (
        line_items.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.max("period_end_date").alias("max_line_end_date"))
    )


def invoice_coverage_end(current: DataFrame, line_items: DataFrame | None, extra_columns=()) -> DataFrame:
    """Per current invoice, the latest period end over header and lines and its distance.

    ``end_date`` is the later of the header end and the latest line end,
    ignoring NULLs; ``days_ahead`` counts days from the invoice date to it.
    ``extra_columns`` are further header columns carried through.
    Lines whose invoice is not a current invoice are ignored. Without ``line_items``,
    ``current`` has the latest line end already, as ``max_line_end_date``.
    """
    joined = current if line_items is None else current.join(latest_line_end(line_items), "invoice_id", "left")
    end_date = F.greatest(F.col("period_end_date"), F.col("max_line_end_date"))
    return joined.select(
        "invoice_id",
        "canonical_vendor_id",
        "invoice_date",
        "period_end_date",
        "max_line_end_date",
        end_date.alias("end_date"),
        F.datediff(end_date, F.col("invoice_date")).alias("days_ahead"),
        *extra_columns,
    )


def invoice_line_items(current: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Left join of current invoices to their current lines; invoices without lines kept once.

    Built as an inner join plus the invoices without lines, which are found
    against the *distinct* invoice ids of the lines. An invoice with very many
    lines does not gather them in one task (see ``heavy_joins``).
    """
    headers = current.select(
        "invoice_id", "invoice_date", "period_end_date", "total_amount", "canonical_vendor_id"
    )
    line_columns = {
        "line_item_id": F.col("line_item_id"),
        "line_period_start_date": F.col("period_start_date"),
        "line_period_end_date": F.col("period_end_date"),
        "line_total_amount": F.col("total_amount"),
        "canonical_line_item_id": F.col("canonical_line_item_id"),
    }
    lines = current_lines.where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", *[c.alias(name) for name, c in line_columns.items()]
    )
    matched = join_lines(lines, headers).select(*headers.columns, *line_columns)
    without_lines = headers.join(lines.select("invoice_id").distinct(), "invoice_id", "left_anti").select(
        *headers.columns,
        *[F.lit(None).cast(lines.schema[name].dataType).alias(name) for name in line_columns],
    )
    return matched.unionByName(without_lines)
