"""Passages that several documents share, found with a sparse suffix array.

Only suffixes that start at a minimiser are kept: of every ``STEP`` consecutive word positions,
the one whose next few words have the smallest hash. The choice depends on the words alone, so a
passage of ``MIN_WORDS`` words has the same chosen positions wherever it stands, the first of
them early enough that ``COMMON`` words of the passage follow. The suffixes are ordered by the hash
of these words; neighbours with equal hashes are the start of a match, which is then extended
to the left and to the right as far as any other document with these words goes on alike.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stage
from ledgerlens.llm.wordhash import LOWER, mix, run_hashes, word_hashes, word_spans

#: Shared passages of at least so many words are always found.
MIN_WORDS = 50
STEP = 10
COMMON = MIN_WORDS - STEP + 1
#: Words that decide which position of a step is chosen.
DECIDING = 5

TEXT = ["doc", "body"]


def chosen_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes of one text, and the hash of the words that each starts with."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64), words[:0]
    steps = np.lib.stride_tricks.sliding_window_view(run_hashes(words, DECIDING), STEP)
    at = np.unique(steps.argmin(axis=1) + np.arange(len(steps)))
    starts = run_hashes(words, COMMON)
    at = at[at < len(starts)]
    return at, starts[at]


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, body, text) to one row per kept suffix."""
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            found = [chosen_suffixes(word_hashes(t or b"")) for t in part.column(2).cast(pa.binary()).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found]))
            at = np.concatenate([at for at, _ in found]).astype(np.int32)
            key = np.concatenate([key for _, key in found]).view(np.int64)
            columns = [part.column(0).take(row), part.column(1).take(row), pa.array(at), pa.array(key)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "body", "at", "key"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, body, text, places) to hashes of each place's suffix with 1 to ``STEP`` more words before or after it."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc, body, text, places = (batch.column(c)[row].as_py() for c in range(4))
            words, at = word_hashes(text.encode()), np.array(places, np.int64)
            starts, sides = run_hashes(words, COMMON)[at], []
            for side, (near, way, room) in enumerate(((at - 1, -1, at), (at + COMMON, 1, len(words) - COMMON - at))):
                total, grown, room = starts + np.uint64(side), [], np.minimum(room, STEP)
                for k in range(STEP):
                    total = mix(total + words[np.clip(near + way * k, 0, len(words) - 1)])
                    grown.append(total)
                there = np.stack(grown, axis=1)[np.arange(STEP) < room[:, None]]
                cuts = pa.array(np.concatenate(([0], np.cumsum(room))), pa.int32())
                sides.append(pa.ListArray.from_arrays(cuts, pa.array(there.view(np.int64))))
            columns = [pa.array([doc] * len(places)), pa.array([body] * len(places)), pa.array(places, pa.int32()), *sides]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "body", "at", "before", "after"])


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with ``run``, a number that spans of a text share if they overlap or touch."""
    ordered = Window.partitionBy(*TEXT).orderBy("low", "high")
    reach = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce((F.col("low") > reach).cast("int"), F.lit(1)))
    return opened.withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def _texts(documents: DataFrame) -> DataFrame:
    rows = documents.where("doc_id is not null and text is not null")
    return rows.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("body"), "text")


def _matches(texts: DataFrame) -> DataFrame:
    """Kept suffixes that start like one of another document, with the ``first`` and ``last`` document that has those words.

    Most suffixes have no match, so they are taken from the texts once to count them and once to pick those that do,
    and only the latter are stored.
    """
    suffixes = texts.mapInArrow(_suffix_rows, "doc long, body long, at int, key long")
    shared = suffixes.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return stage(suffixes.join(stage(shared, "repeated_passages"), "key"), "repeated_passages")


def repeated_passages(documents: DataFrame, later_only: bool = False) -> DataFrame:
    """``doc_id``, ``first_word``, ``n_words`` and ``other_id`` for each passage that another document has too.

    Words are separated by white space and compared with A-Z in lower case; ``first_word`` counts
    from 0. All passages of ``MIN_WORDS`` words or more are found, and some that are up to
    ``STEP`` - 1 words shorter; none is made of words that only one document has. Overlapping
    passages are one. ``other_id`` is one of the documents that share text with the passage.
    With ``later_only``, a passage counts only in documents after the first that has it.
    ``body`` is a hash of the text, which tells rows that repeat a doc_id with another text apart;
    equal rows count once. Rows without doc_id or text have no passages.
    """
    return _passages(documents, later_only).select(
        F.col("doc").alias("doc_id"),
        F.col("low").alias("first_word"),
        (F.col("high") - F.col("low")).alias("n_words"),
        F.col("other").alias("other_id"),
        "body",
    )


def _passages(documents: DataFrame, later_only: bool) -> DataFrame:
    texts = _texts(documents)
    alike = _matches(texts)
    other = F.when(F.col("doc") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    matches = alike.where("doc > first") if later_only else alike
    matches = matches.select(*TEXT, "at", "key", other.alias("other"))
    spans = _joined(matches.withColumn("low", F.col("at")).withColumn("high", F.col("at") + COMMON))
    end = F.struct("at", "key", "other")
    runs = stage(spans.groupBy(*TEXT, "run").agg(F.min(end).alias("left"), F.max(end).alias("right")), "repeated_passages")

    sides = [F.struct(F.lit(side).alias("side"), f"{side}.at", f"{side}.key", f"{side}.other") for side in ("left", "right")]
    ends = stage(runs.select(*TEXT, F.explode(F.array(*sides)).alias("end")).select(*TEXT, "end.*"), "repeated_passages")
    places = alike.join(ends.select("key").distinct(), "key").groupBy(*TEXT).agg(F.collect_set("at").alias("places"))
    around = texts.join(places, TEXT).select(*TEXT, "text", "places")
    schema = "doc long, body long, at int, before array<long>, after array<long>"
    around = stage(around.mapInArrow(_context_rows, schema), "repeated_passages")

    longer = around.select("doc", F.explode(F.concat("before", "after")).alias("grown"))
    longer = longer.groupBy("grown").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    is_left = F.col("side") == "left"
    mine = ends.join(around, [*TEXT, "at"])
    mine = mine.select(*TEXT, "side", "at", "other", F.posexplode(F.when(is_left, F.col("before")).otherwise(F.col("after"))).alias("k", "grown"))
    mine = mine.join(stage(longer, "repeated_passages"), "grown")
    if later_only:
        mine = mine.where("doc > first")
    grown = mine.groupBy(*TEXT, "side", "at", "other").agg((F.max("k") + 1).alias("more")).select(
        *TEXT,
        (F.col("at") - F.when(is_left, F.col("more")).otherwise(0)).alias("low"),
        (F.col("at") + COMMON + F.when(is_left, 0).otherwise(F.col("more"))).alias("high"),
        "other",
    )
    inner = runs.select(*TEXT, F.col("left.at").alias("low"), (F.col("right.at") + COMMON).alias("high"), F.col("left.other").alias("other"))
    whole = _joined(grown.unionByName(inner)).groupBy(*TEXT, "run")
    return whole.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("other").alias("other"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, body, text, spans) to the text without the words of its spans."""
    for batch in batches:
        left = []
        for text, spans in zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist(), strict=True):
            _, starts, ends = word_spans(text.translate(LOWER))
            parts, at = [], 0
            for span in sorted(spans, key=lambda s: s["low"]):
                parts.append(text[at : starts[span["low"]]])
                at = int(ends[span["high"] - 1])
            left.append(b"".join([*parts, text[at:]]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(left, pa.string())], names=["doc", "body", "left"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with each shared passage left only in the smallest doc_id that has it.

    White space around a passage stays. Rows without doc_id or text stay as they are.
    """
    spans = _passages(documents, later_only=True).groupBy(*TEXT).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    cut = _texts(documents).join(spans, TEXT).select(*TEXT, "text", "spans").mapInArrow(_cut, "doc long, body long, left string")
    cut = cut.dropDuplicates(TEXT)
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    rows = rows.withColumn("doc", F.col("row.doc_id").cast("long")).withColumn("body", F.xxhash64("row.text"))
    text = F.coalesce("left", "row.text")
    return rows.join(cut, TEXT, "left").select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
