"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    This cuts the lineage, so nothing upstream runs twice, and the files survive
    the loss of any executor. The folder stays, as the result may be read later, but
    the shuffle files behind it go at once.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)


def labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` labels whose doc_id has the smallest hashes: few enough to broadcast."""
    return labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
