"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns a table of the same
columns; the last returns the pieces of documents with their places in the sequences.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import line_dedup, mixing, near_duplicates, packing, quality
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id has."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first_of_groups(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All clean documents, and fewer of the other kinds where they have more than their target share; none is repeated."""
    labels = mixing.domain_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.mix(docs, labels, mixing.TARGETS, keep="clean")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack_best_fit(packing.token_pieces(docs, tokenizer_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
