"""Streaming jobs over landing folders of invoice, line-item and CSV-line files.

Sources are file streams: each new Parquet file in a landing folder is a
delivery. ``max_files_per_trigger`` bounds the work of one micro-batch.

* ``start_csv_ingest`` validates CSV lines as they land, appends the valid
  rows to the feed table and the rejected lines to a quarantine table.
  Each micro-batch writes its own ``batch_id`` partition with overwrite,
  so a replayed batch replaces its own output instead of adding to it.

* ``start_alert_upkeep`` keeps the current invoices, each with the latest end of its
  lines, and any of the alert tables current. Per micro-batch it merges the new
  rows (latest arrival wins) and judges again the vendors and invoices that share a
  bucket with one they changed; the alerts of those buckets are written anew.
  A late invoice that fills a gap retracts the alert it invalidates;
  a late line can create or move an accrual alert; a corrected amount replaces
  its month's spend. All tables change at once (see ``keyed_tables``), so a job
  stopped anywhere goes on as if it had not been.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from ledgerlens.operators import cadence, feed, rules, spend
from ledgerlens.operators.coverage import latest_line_end
from ledgerlens.schemas import (
    CSV_LINES_SCHEMA,
    INVOICE_FEED_SCHEMA,
    INVOICE_FIELDS,
    LINE_ITEM_FEED_SCHEMA,
    LINE_ITEM_FIELDS,
)
from ledgerlens.sources import csv_drops
from ledgerlens.streaming.keyed_tables import SCOPE, TableSet

VENDOR = "canonical_vendor_id"

#: A current invoice with the latest end of any line ever seen; ``has_header`` is false while only lines have arrived.
#: ``changed_in`` is the version of the tables that changed it last, and ``left_vendor`` the vendor it then had before.
KEPT_INVOICE_SCHEMA = StructType(
    [
        *INVOICE_FEED_SCHEMA.fields,
        StructField("max_line_end_date", DateType()),
        StructField("has_header", BooleanType()),
        StructField("changed_in", LongType()),
        StructField("left_vendor", StringType()),
    ]
)


def invoice_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New invoice feed files landing at ``path``."""
    return _file_stream(spark, path, INVOICE_FEED_SCHEMA, max_files_per_trigger)


def line_item_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New line-item feed files landing at ``path``."""
    return _file_stream(spark, path, LINE_ITEM_FEED_SCHEMA, max_files_per_trigger)


def csv_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV drops, stored as line tables, landing at ``path``."""
    return _file_stream(spark, path, CSV_LINES_SCHEMA, max_files_per_trigger)


def _file_stream(spark, path, schema, max_files):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def start_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Start ``handler`` on each micro-batch: once over what is there (``available_now``) or every ``interval``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# CSV ingest -----------------------------------------------------------------


def start_csv_ingest(
    lines: DataFrame,
    kind: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Validate landing CSV lines (``kind`` is ``invoice`` or ``line_item``) and append them."""
    classify, fields = {
        "invoice": (csv_drops.classify_invoice_lines, INVOICE_FIELDS),
        "line_item": (csv_drops.classify_line_item_lines, LINE_ITEM_FIELDS),
    }[kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        csv_drops.accepted(classified, fields).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        csv_drops.quarantined(classified).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )
        classified.unpersist()

    return start_stream(lines, handle, checkpoint, available_now, interval)


def read_ingested(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """The rows appended by ``start_csv_ingest``."""
    fields = INVOICE_FIELDS if kind == "invoice" else LINE_ITEM_FIELDS
    schema = INVOICE_FEED_SCHEMA if kind == "invoice" else LINE_ITEM_FEED_SCHEMA
    columns = ["file_name", "line_number", *fields, "received_at"]
    stored = StructType(
        [StructField("file_name", CSV_LINES_SCHEMA["file_name"].dataType),
         StructField("line_number", CSV_LINES_SCHEMA["line_number"].dataType)]
        + [schema[c] for c in fields]
        + [schema["received_at"]]
    )
    return spark.read.schema(stored).parquet(table_path).select(*columns)


# Alert upkeep ---------------------------------------------------------------

OUTPUTS = (
    "current_invoices",
    "dormant_vendor_alerts",
    "accrual_alerts",
    "vendor_monthly_spend",
    "spend_spike_alerts",
    "missing_monthly_invoice_alerts",
    "alert_feed",
)


VENDOR_OUTPUTS = {
    "dormant_vendor_alerts": rules.dormant_vendor_alerts,
    "vendor_monthly_spend": spend.vendor_monthly_spend,
    "spend_spike_alerts": rules.spend_spike_alerts,
    "missing_monthly_invoice_alerts": rules.missing_monthly_invoice_alerts,
    "alert_feed": lambda current: feed.vendor_alerts(feed.shared_vendor_days(current)),
}


#: Outputs with alerts about single invoices. The feed keeps these apart from those about vendors.
INVOICE_OUTPUTS = {"accrual_alerts": "accrual_alerts", "alert_feed": "alert_feed_accruals"}


def _accruals(name: str, kept: DataFrame) -> DataFrame:
    alerts = rules.accrual_alerts(kept, None)
    return feed.as_feed_rows(alerts) if name == "alert_feed" else alerts


def output_schema(spark: SparkSession, name: str) -> StructType:
    """Schema of an output table, taken from its batch definition."""
    none = spark.createDataFrame([], KEPT_INVOICE_SCHEMA)
    if name == "current_invoices":
        return INVOICE_FEED_SCHEMA
    return VENDOR_OUTPUTS[name](none).schema if name in VENDOR_OUTPUTS else _accruals(name, none).schema


def merge_invoices(tables: TableSet, touched: list[int], arrived: DataFrame) -> None:
    """Merge new invoice versions and line ends into the kept invoices, in the ``touched`` buckets, marking those that they change."""
    now = F.lit(tables.version + 1)
    stored = F.col("changed_in").isNotNull()
    values = [c for c in INVOICE_FEED_SCHEMA.fieldNames() if c != "invoice_id"]
    latest = F.max_by(F.struct(*values), F.when(F.col("has_header"), F.struct("received_at")))
    vendor_before = F.max(F.when(stored, F.col(VENDOR)))
    moved = F.max((~stored).cast("int")).eqNullSafe(1) & ~vendor_before.eqNullSafe(latest[VENDOR])
    columns = {c: latest[c] for c in values} | {
        "max_line_end_date": F.max("max_line_end_date"),
        "has_header": F.max("has_header"),
        "changed_in": F.when(F.max((~stored).cast("int")) == 1, now).otherwise(F.max("changed_in")),
        "left_vendor": F.when(moved, vendor_before),
    }
    tables.merge("invoices", KEPT_INVOICE_SCHEMA, "invoice_id", touched, arrived, columns)


def start_alert_upkeep(
    spark: SparkSession,
    invoices: DataFrame,
    line_items: DataFrame | None,
    folder: str,
    outputs: tuple,
    checkpoint: str,
    buckets: int = 16,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep ``outputs`` (names from ``OUTPUTS``) current under ``folder`` as rows stream in.

    Invoices are kept once, by id. A micro-batch rewrites the buckets that its own invoices and lines
    fall in. To judge vendors it reads through the few columns that the rules need of all invoices, but
    shuffles only those of vendors in the buckets it touches, summed up to one row per
    vendor and day first. ``buckets`` counts for a new folder only.
    """
    stream = invoices.select(F.lit(True).alias("has_header"), *INVOICE_FEED_SCHEMA.fieldNames())
    if line_items is not None:
        lines = line_items.select(F.lit(False).alias("has_header"), "invoice_id", "period_end_date")
        stream = stream.unionByName(lines, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, folder, buckets)
        if tables.holds(checkpoint, batch_id):
            return
        arrived = batch.where("has_header")
        if line_items is not None:
            ends = latest_line_end(batch.where("not has_header")).withColumn("has_header", F.lit(False))
            arrived = arrived.unionByName(ends, allowMissingColumns=True)
        reached = tables.buckets_of(batch.select(F.col("invoice_id").alias(SCOPE)))
        merge_invoices(tables, reached, arrived)
        kept = tables.read("invoices", KEPT_INVOICE_SCHEMA).where("has_header")
        changed = kept.where(F.col("changed_in") == tables.version + 1)

        judged = [name for name in outputs if name in VENDOR_OUTPUTS]
        if judged:
            vendors = changed.select(F.explode(F.array(VENDOR, "left_vendor")).alias(SCOPE))
            touched = tables.buckets_of(vendors)
            theirs = kept.where(tables.bucket_of(F.col(VENDOR)).isin(touched))
            if len(judged) > 1 or "alert_feed" in judged:  # several rules
                theirs = tables.hold("days", cadence.vendor_day_totals(theirs))
            for name in judged:
                tables.overwrite(name, touched, VENDOR_OUTPUTS[name](theirs).withColumn(SCOPE, F.col(VENDOR)))

        concerned = [name for name in outputs if name in INVOICE_OUTPUTS]
        if concerned:
            there = tables.read_buckets("invoices", KEPT_INVOICE_SCHEMA, reached).where("has_header")
            for name in concerned:
                tables.overwrite(INVOICE_OUTPUTS[name], reached, _accruals(name, there).withColumn(SCOPE, F.col("invoice_id")))
        tables.publish(checkpoint, batch_id)

    return start_stream(stream, handle, checkpoint, available_now, interval)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table kept by ``start_alert_upkeep``, as last published."""
    tables, schema = TableSet(spark, folder), output_schema(spark, name)
    if name == "current_invoices":
        return tables.read("invoices", KEPT_INVOICE_SCHEMA).where("has_header").select(*schema.fieldNames())
    rows = tables.read(name, schema)
    return rows.unionByName(tables.read(INVOICE_OUTPUTS[name], schema)) if name == "alert_feed" else rows
