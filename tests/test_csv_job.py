"""The CSV batch job end to end over raw CSV files.

All file contents are made up for the test.
"""

import datetime as dt
import os

from ledgerlens.plans import csv_job
from ledgerlens.schemas import INVOICE_CSV_HEADER, LINE_ITEM_CSV_HEADER


def test_job_over_raw_files(spark, tmp_path):
    inv_dir, line_dir, out = tmp_path / "invoices", tmp_path / "lines", str(tmp_path / "out")
    inv_dir.mkdir()
    line_dir.mkdir()
    (inv_dir / "drop1.csv").write_text(
        INVOICE_CSV_HEADER
        + "\r\na1,2020-01-01,,,2020-01-31,10,V\r\na2,2020-06-01,,,2020-06-30,10,V\r\nb1,2020-01-01,,,,10,W\r\n"
    )
    (line_dir / "drop1.csv").write_text(LINE_ITEM_CSV_HEADER + "\nb1,l1,,2021-01-01,5,P\n")
    os.utime(inv_dir / "drop1.csv", (0, dt.datetime(2025, 7, 1).timestamp()))
    csv_job.run(spark, str(inv_dir), str(line_dir), out, fmt="csv")
    csv_job.run(spark, str(inv_dir), str(line_dir), out, fmt="csv")  # a rerun replaces the output
    got = sorted((r["alert_type"], r["invoice_id"], r["alert_date"]) for r in csv_job.read_feed_csv(spark, out).collect())
    assert got == [
        ("accrual_alert", "b1", dt.date(2020, 1, 1)),
        ("vendor_not_seen_in_a_while", "a2", dt.date(2020, 6, 1)),
    ]
