"""Line deduplication against levelled, sorted runs of line hashes.

The hashes of all lines seen so far lie in a few runs: tables bucketed and sorted by
hash, so a new batch is merge-joined with them without shuffling them again.
Each batch keeps the lines that no run holds, then becomes a run of its own; when a
level has ``fanout`` runs they are merged into one run of the next level, so the number
of runs a batch must look into grows only with the logarithm of the number of batches.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stage

SPACES = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 10
#: Stands for a null doc_id: such rows count as one document after all others.
NO_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


class LineRuns:
    """Runs of line hashes per level, kept as bucketed tables in the warehouse."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 3):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        placed = hashes.select("key", "check").repartition(self.buckets, "key", "check")
        placed.write.bucketBy(self.buckets, "key", "check").sortBy("key", "check").saveAsTable(name)
        return name

    def seen(self) -> DataFrame | None:
        """All hashes in the runs, or None before the first batch."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def new_keys(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hash is in no run: one merge-anti-join per run."""
        for level in self.levels:
            for name in level:
                run = self.spark.table(name).hint("merge")
                keys = keys.join(run, ["key", "check"], "left_anti")
        return keys

    def add(self, keys: DataFrame) -> None:
        """Store the hashes of ``keys``, none of which any run holds, and compact full levels."""
        self.levels[0].append(self._write(keys))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            merged = self._write(reduce(DataFrame.unionByName, map(self.spark.table, level)))
            for name in level:
                self.spark.sql(f"drop table {name}")
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)

    def drop(self) -> None:
        """Remove the tables of all runs."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"drop table {name}")
        self.levels = [[]]


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """The rows of one batch of ``lines`` that go, after which the batch is part of ``runs``.

    A line goes if a run holds its hash, or if a smaller doc_id of the batch has it too.
    """
    keys = lines.groupBy("key", "check").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
    new = stage(runs.new_keys(keys), "line_dedup")
    shared = new.where("owner < last").select("key", "check", "owner")
    within = lines.join(shared, ["key", "check"]).where("doc > owner").drop("owner")
    found = within
    if runs.seen() is not None:
        old = keys.join(new, ["key", "check"], "left_anti").select("key", "check")
        found = within.unionByName(lines.join(old, ["key", "check"], "left_semi"))
    gone = stage(found.select("doc", "body", "at"), "line_dedup")
    runs.add(new)
    return gone


def dedup_lines(documents: DataFrame, batches: int = 4, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without lines that a document with a smaller doc_id already has.

    Lines are compared by :func:`line_key`; keys under ``min_chars`` characters always stay,
    and so do repeats within the document that keeps the line. ``text`` holds the lines left,
    ``n_lines`` and ``n_dropped`` (struct ``lines``) count them before and what went. A null
    text counts as one empty line and stays null if nothing goes. Rows of one doc_id count as
    one document; rows without doc_id count as one that comes last. The documents are taken in
    ``batches`` ranges of doc_id, smallest first.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    body = F.xxhash64("text")
    at_line = documents.select(doc.alias("doc"), body.alias("body"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    key = at_line.select("doc", "body", "at", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    hashed = stage(key.select("doc", "body", "at", F.xxhash64("line").alias("key"), F.hash("line").alias("check")), "line_dedup")

    cuts = [i / batches for i in range(1, batches)]
    ends = documents.select(F.percentile_approx(doc, cuts).alias("ends")).first().ends if cuts else []
    ends = sorted(set(ends or []))
    runs = LineRuns(documents.sparkSession)
    gone = []
    try:
        for low, high in zip([None, *ends], [*ends, None], strict=True):
            batch = hashed
            if low is not None:
                batch = batch.where(F.col("doc") > low)
            if high is not None:
                batch = batch.where(F.col("doc") <= high)
            gone.append(repeated_lines(batch, runs))
    finally:
        runs.drop()

    dropped = reduce(DataFrame.unionByName, gone).groupBy("doc", "body").agg(F.collect_set("at").alias("gone"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), doc.alias("doc"), body.alias("body"))
    joined = rows.join(dropped, ["doc", "body"], "left")
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    parts = joined.select("row", "gone", lines.alias("parts"))
    left = F.expr("array_join(transform(array_except(sequence(0, size(parts) - 1), gone), i -> parts[i]), '\n')")
    counts = F.struct(
        F.size("parts").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    return parts.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns], counts.alias("lines"))


def without_repeated_lines(documents: DataFrame, batches: int = 4, min_chars: int = MIN_CHARS) -> DataFrame:
    """:func:`dedup_lines` with the columns of ``documents`` only; ``n_chars``, if there, is counted anew.

    Documents that lose all their lines go.
    """
    left = dedup_lines(documents.withColumnRenamed("lines", "own lines"), batches, min_chars)
    left = left.where("lines.n_dropped = 0 or lines.n_dropped < lines.n_lines").drop("lines")
    left = left.withColumnRenamed("own lines", "lines")
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.char_length("text").cast(kind))
    return left.select(documents.columns)
