"""Schemas and fixed names shared by every job."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Invoice header columns in CSV order (the order a positional CSV read binds).
INVOICE_FIELDS = (
    "invoice_id",
    "invoice_date",
    "due_date",
    "period_start_date",
    "period_end_date",
    "total_amount",
    "canonical_vendor_id",
)

# Line-item columns in CSV order.
LINE_ITEM_FIELDS = (
    "invoice_id",
    "line_item_id",
    "period_start_date",
    "period_end_date",
    "total_amount",
    "canonical_line_item_id",
)

INVOICE_SCHEMA = StructType(
    [
        StructField("invoice_id", StringType()),
        StructField("invoice_date", DateType()),
        StructField("due_date", DateType()),
        StructField("period_start_date", DateType()),
        StructField("period_end_date", DateType()),
        StructField("total_amount", DoubleType()),
        StructField("canonical_vendor_id", StringType()),
    ]
)

LINE_ITEM_SCHEMA = StructType(
    [
        StructField("invoice_id", StringType()),
        StructField("line_item_id", StringType()),
        StructField("period_start_date", DateType()),
        StructField("period_end_date", DateType()),
        StructField("total_amount", DoubleType()),
        StructField("canonical_line_item_id", StringType()),
    ]
)

# The versioned feeds add the arrival time of each row.
INVOICE_FEED_SCHEMA = StructType(INVOICE_SCHEMA.fields + [StructField("received_at", TimestampType())])
LINE_ITEM_FEED_SCHEMA = StructType(LINE_ITEM_SCHEMA.fields + [StructField("received_at", TimestampType())])

# Raw CSV drops kept one row per physical line.
CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", IntegerType()),
        StructField("line", StringType()),
        StructField("file_received_at", TimestampType()),
    ]
)

PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("invoice_id", StringType()),
        StructField("paid_at", TimestampType()),
        StructField("paid_amount", DoubleType()),
    ]
)

ALERT_SCHEMA = StructType(
    [
        StructField("alert_id", StringType()),
        StructField("alert_date", DateType()),
        StructField("alert_text", StringType()),
        StructField("alert_type", StringType()),
        StructField("alert_location", StringType()),
        StructField("invoice_id", StringType()),
        StructField("canonical_vendor_id", StringType()),
    ]
)

# The six alert columns every rule emits, and the feed's seven with the id first.
ALERT_BODY_COLUMNS = (
    "alert_date",
    "alert_text",
    "alert_type",
    "alert_location",
    "invoice_id",
    "canonical_vendor_id",
)
ALERT_COLUMNS = ("alert_id",) + ALERT_BODY_COLUMNS

# Alert type names, one per rule.
DORMANT_VENDOR = "vendor_not_seen_in_a_while"
ACCRUAL = "accrual_alert"
SPEND_SPIKE = "large_month_increase_mtd"
MISSING_MONTHLY = "no_invoice_received"
MISSING_QUARTERLY = "no_quarterly_invoice_received"

# Header line each CSV drop is expected to start with.
INVOICE_CSV_HEADER = ",".join(INVOICE_FIELDS)
LINE_ITEM_CSV_HEADER = ",".join(LINE_ITEM_FIELDS)
