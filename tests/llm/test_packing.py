"""Packing of tables that bring the tokenizer nothing new, and the words it remembers; texts are made up."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import packing
from ledgerlens.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string"


def packed(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1)
    return packing.pack_best_fit(packing.token_pieces(documents, tokenizer_file())).collect()


@pytest.mark.parametrize(
    "texts", [[""], [None], ["12 345 6.7", "-8"], ["One short text."] * 10_500, ["", "", None]], ids=["empty", "null", "numbers", "copies", "repeated"]
)
def test_texts_without_new_words(spark, texts):
    for _ in range(2):
        rows = packed(spark, texts)
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        total = sum(r.length for r in rows)
        tasks = spark.sparkContext.defaultParallelism + int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert len({r.sequence_id for r in rows}) <= total // packing.CAPACITY + tasks


def test_workers_remember_words(spark):
    """A later task in the same worker finds the words that an earlier one learned."""
    path = tokenizer_file()

    def known(batches):
        import os

        import pyarrow as pa

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"pid": [os.getpid()], "n": [len(packing.word_ids(path).known)]})

    packed(spark, ["Remember these few words, worker."])
    found = spark.range(0, 64, 1, 64).mapInArrow(known, "pid long, n long").agg(F.max("n").alias("n")).first()
    assert found.n >= 5
