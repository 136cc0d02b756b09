"""The batch alert job over stored tables: compute the feed and store it.

Usage::

    python -m ledgerlens.plans.alert_job --tables FOLDER --alerts TABLE [--with-quarterly] [--refresh | --changed-since OLD]

``FOLDER`` holds ``invoices.parquet`` and ``line_items.parquet``. Without
these options the feed is written as ``TABLE`` (partitioned by alert type
and month), replacing all that was there; with ``--refresh`` an
existing ``TABLE`` is brought up to date by rewriting only the partitions
whose alerts changed. ``OLD`` is the folder of the tables that ``TABLE`` was last made
from: then only the vendors and invoices that differ between both folders are judged again.
"""

import argparse

from pyspark.sql import SparkSession

from ledgerlens.operators.feed import alert_feed
from ledgerlens.plans.alert_table import refresh_alert_table, refresh_changed_alerts, write_alert_table
from ledgerlens.sources.tables import read_invoices, read_line_items


def run(
    spark: SparkSession,
    tables: str,
    alerts: str,
    include_quarterly: bool = False,
    refresh: bool = False,
    changed_since: str | None = None,
) -> None:
    """Compute the feed over ``tables`` and write or refresh the table at ``alerts``."""
    if changed_since:
        before, after = ((read_invoices(spark, folder), read_line_items(spark, folder)) for folder in (changed_since, tables))
        refresh_changed_alerts(spark, alerts, before, after, include_quarterly)
        return
    feed = alert_feed(read_invoices(spark, tables), read_line_items(spark, tables), include_quarterly)
    if refresh:
        refresh_alert_table(spark, alerts, feed)
    else:
        write_alert_table(feed, alerts)


def main(argv=None) -> None:
    """Command-line entry point."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding the invoice and line-item tables")
    parser.add_argument("--alerts", required=True, help="location of the partitioned alert table")
    parser.add_argument("--with-quarterly", action="store_true", help="add missing quarterly invoice alerts")
    parser.add_argument("--refresh", action="store_true", help="rewrite only partitions whose alerts changed")
    parser.add_argument("--changed-since", help="folder of the tables that the alert table was last made from")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ledgerlens-alert-job").getOrCreate()
    run(spark, args.tables, args.alerts, args.with_quarterly, args.refresh, args.changed_since)


if __name__ == "__main__":
    main()
