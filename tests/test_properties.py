"""Properties: results ignore partitioning, ids are unique, rules match plain loops."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cadence, feed, rules
from ledgerlens.operators.versions import current_invoices
from ledgerlens.plans import csv_job, table_jobs
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import read_invoices, read_line_items


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_ignores_partition_count(spark, data_dir):
    root = f"{data_dir}/odd"
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(table_jobs.alert_feed_with_quarterly(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_alert_ids_are_unique(spark, data_dir):
    df = table_jobs.alert_feed_with_quarterly(spark, f"{data_dir}/sf0.01")
    assert df.count() == df.select("alert_id").distinct().count()


def test_monthly_breaks_match_a_plain_loop(spark, data_dir):
    cur = cadence.dated_invoices(current_invoices(read_invoices(spark, f"{data_dir}/sf0.01")))
    months = {}
    for r in cur.select("canonical_vendor_id", "invoice_date").collect():
        months.setdefault(r[0], set()).add(r[1].year * 12 + r[1].month - 1)
    expected = []
    for vendor, active in months.items():
        ordered = sorted(active)
        run = 0
        for i, m in enumerate(ordered):
            run = run + 1 if i and m == ordered[i - 1] + 1 else 1
            following = ordered[i + 1] if i + 1 < len(ordered) else None
            if following is not None and following != m + 1 and run >= 4:
                expected.append((vendor, m, following, run))
    got = [
        (
            r["canonical_vendor_id"],
            r["run_end_month"].year * 12 + r["run_end_month"].month - 1,
            r["next_active_month"].year * 12 + r["next_active_month"].month - 1,
            r["run_months"],
        )
        for r in cadence.monthly_breaks_from_months(cadence.active_months(cur)).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_building_a_rule_runs_no_job(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    invoices, lines = read_invoices(spark, root), read_line_items(spark, root)
    group = f"build-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "building plans only")
    try:
        feed.alert_feed(invoices, lines, include_quarterly=True)
        rules.spend_spike_alerts(current_invoices(invoices), baseline="all_history")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == []


def test_feed_csv_round_trip_keeps_text(spark):
    # Made-up vendor ids with a comma, a quote and blanks, to exercise CSV quoting.
    rows = [
        ("id1", "2020-01-01", 'text with "quotes", and commas', "accrual_alert", "invoice", "i1", 'v,"1"'),
        ("id2", "2020-01-02", "plain", "no_invoice_received", "vendor", None, "v2"),
        ("id3", "2020-01-03", "padded vendor ", "accrual_alert", "invoice", "i3", "  v3 "),
    ]
    df = spark.createDataFrame(rows, "alert_id string, d string, alert_text string, alert_type string, "
                               "alert_location string, invoice_id string, canonical_vendor_id string")
    df = df.select("alert_id", F.col("d").cast("date").alias("alert_date"), *df.columns[2:])
    out = f"{shared_folder(spark)}/test-{uuid.uuid4().hex}/feed"
    csv_job.write_feed_csv(df, out)
    csv_job.write_feed_csv(df, out)  # a rerun replaces the output
    assert _rows(csv_job.read_feed_csv(spark, out)) == _rows(df)


@pytest.mark.parametrize("name", ["dormant_vendor_alerts", "spend_spike_alerts", "missing_monthly_invoice_alerts", "alert_preview"])
def test_no_range_shuffle(spark, data_dir, name):
    plan = getattr(table_jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
