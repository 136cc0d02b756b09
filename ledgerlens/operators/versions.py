"""Current versions of re-sent rows.

Vendors re-send invoices and lines, later and sometimes corrected, so the
feeds hold several versions per id. Every rule works on the *current*
version: per id, the row received last. Rows equal in id and arrival time
are exact copies, so any one of them may stand for the group.

The pick is one aggregation per id, ``max_by(struct(values), struct(order
keys))``: map tasks pre-aggregate (only their latest version of each id is
shuffled) and a single hash exchange on the id finishes the job. Because
the values travel as one struct, every consumer of the current versions
shares the same scan-and-exchange subtree, and adaptive execution runs it
once for a job that applies several rules to the same invoices. The output
stays hash-partitioned on the id, which a later join on the same key
(header to lines) reuses without another shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import INVOICE_FIELDS, LINE_ITEM_FIELDS

# Header columns the alert rules read, in the order current versions return them.
RULE_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "period_end_date",
    "total_amount",
    "canonical_vendor_id",
    "received_at",
)


def latest_version(df: DataFrame, key: str, order_by=("received_at",), columns=None) -> DataFrame:
    """One row per non-null ``key``: the row that sorts last by ``order_by``.

    NULLs in an ordering column sort before any value, so a row with a value
    wins over one without. ``columns`` (default: all) are returned in order.
    """
    columns = list(columns or df.columns)
    values = [c for c in columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order_by])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_latest"))
    )
    return picked.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in columns])


def received_by(df: DataFrame, as_of) -> DataFrame:
    """Rows received at or before ``as_of`` (the feed as it stood then)."""
    return df.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))


def current_invoices(invoices: DataFrame, columns=None) -> DataFrame:
    """Per ``invoice_id``, the header version received last, columns unchanged."""
    return latest_version(invoices, "invoice_id", columns=columns or (*INVOICE_FIELDS, "received_at"))


def current_line_items(line_items: DataFrame) -> DataFrame:
    """Per ``line_item_id``, the line version received last, columns unchanged."""
    return latest_version(line_items, "line_item_id", columns=(*LINE_ITEM_FIELDS, "received_at"))
