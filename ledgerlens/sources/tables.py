"""Readers for the stored Parquet tables.

A table directory holds one Parquet dataset per table, named
``<name>.parquet``. Readers only bind the data lazily; column pruning and
filter pushdown into the scan are left to Catalyst.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import CSV_LINES_SCHEMA, INVOICE_FEED_SCHEMA, LINE_ITEM_FEED_SCHEMA, PAYMENT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The invoice feed: every delivered header version, with ``received_at``."""
    return _read(spark, root, "invoices", INVOICE_FEED_SCHEMA)


def read_line_items(spark: SparkSession, root: str) -> DataFrame:
    """The line-item feed: every delivered line version, with ``received_at``."""
    return _read(spark, root, "line_items", LINE_ITEM_FEED_SCHEMA)


def read_invoice_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice CSV drops, one row per physical line."""
    return _read(spark, root, "invoice_csv_lines", CSV_LINES_SCHEMA)


def read_line_item_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw line-item CSV drops, one row per physical line."""
    return _read(spark, root, "line_item_csv_lines", CSV_LINES_SCHEMA)


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments made on invoices; some rows are exact copies."""
    return _read(spark, root, "payments", PAYMENT_SCHEMA)
