"""The batch alert job over CSV drops, end to end.

Reads invoice and line-item drops, binds their fields by position with the
fixed schemas, computes the alert feed and writes it as CSV with a header
row. The output location is replaced as a whole: Spark's commit protocol
only publishes a complete output, so a rerun after a stop part way leaves
one complete result.

Usage::

    python -m ledgerlens.plans.csv_job --invoices IN_INV --line-items IN_LINES --output OUT [--format lines|csv]

``--format lines`` (default) reads drops stored as line tables
(``file_name``, ``line_number``, ``line``, ``file_received_at``) in Parquet;
``--format csv`` reads the raw CSV files themselves, taking each file's
modification time as its arrival time.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.feed import feed_from_current
from ledgerlens.operators.versions import latest_version
from ledgerlens.schemas import ALERT_SCHEMA
from ledgerlens.sources.csv_drops import read_raw_csv_files, scan_invoice_lines, scan_line_item_lines


def feed_from_csv_lines(invoice_lines: DataFrame, line_item_lines: DataFrame) -> DataFrame:
    """The alert feed over CSV drops instead of the stored tables.

    Per invoice id the row from the latest file wins (then the later file
    name, then the later line); every parsed line row counts for accrual.
    """
    invoices = scan_invoice_lines(invoice_lines).withColumn("received_at", F.col("file_received_at"))
    current = latest_version(invoices, "invoice_id", order_by=("file_received_at", "file_name", "line_number"))
    lines = scan_line_item_lines(line_item_lines)
    return feed_from_current(current, lines)


def read_drop(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A drop as line rows: stored line tables (``lines``) or raw CSV files (``csv``)."""
    if fmt == "lines":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_raw_csv_files(spark, path)
    raise ValueError(f"unknown input format {fmt!r}")


# Values are written and read exactly: vendor ids may carry blanks, which
# Spark's CSV writer would otherwise trim, and carriage returns. Quotes are doubled,
# as other CSV readers expect.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "escape": '"',
}


def write_feed_csv(feed: DataFrame, output: str) -> None:
    """Write the feed as headed CSV, replacing what was at ``output``."""
    feed.write.mode("overwrite").options(**CSV_OPTIONS).csv(output)


def read_feed_csv(spark: SparkSession, output: str) -> DataFrame:
    """Read a feed written by ``write_feed_csv`` back with the alert schema."""
    return spark.read.schema(ALERT_SCHEMA).options(**CSV_OPTIONS).csv(output)


def run(spark: SparkSession, invoice_input: str, line_item_input: str, output: str, fmt: str = "lines") -> None:
    """Read both drops, compute the feed and write it to ``output``."""
    feed = feed_from_csv_lines(read_drop(spark, invoice_input, fmt), read_drop(spark, line_item_input, fmt))
    write_feed_csv(feed, output)


def main(argv=None) -> None:
    """Command-line entry point."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--invoices", required=True, help="invoice drop location")
    parser.add_argument("--line-items", required=True, help="line-item drop location")
    parser.add_argument("--output", required=True, help="output folder for the feed CSV")
    parser.add_argument("--format", default="lines", choices=("lines", "csv"))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ledgerlens-csv-job").getOrCreate()
    run(spark, args.invoices, args.line_items, args.output, args.format)


if __name__ == "__main__":
    main()
