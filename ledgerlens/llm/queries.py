"""Each operator applied to the tables of one folder, with its result as digest columns."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import conversations, lexical_search, licenses, line_dedup, mixing, near_duplicates, nearest, packing, quality, vector_groups
from ledgerlens.llm import repeated_passages as passages
from ledgerlens.llm import toxicity as toxicity_model


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_file())
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    report = quality.quality_report(_documents(spark, folder).select("doc_id", "text", "lang"))
    base_failed = F.size("failed_base") > 0
    return report.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        F.concat("failed_base", "failed_rules").alias("failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many went as repeats of other documents, and a digest of the rest."""
    left = line_dedup.dedup_lines(_documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", digest.alias("kept_sha256"))


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, folder))
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    report = licenses.license_report(_documents(spark, folder))
    base = F.expr("transform(places, p -> p.label)")
    line = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return report.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.expr("transform(places, p -> p.at)")).alias("first_word"),
        F.array_max(F.expr("transform(places, p -> p.at)")).alias("last_word"),
        line(base).alias("base_labels"),
        line(F.concat(base, "labels")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("share")).alias("score"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the documents had no part in."""
    documents = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity_model.fit(documents, labels.where(~held_out))
    scores = toxicity_model.toxicity_scores(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the kinds of text meet their target shares."""
    labels = mixing.domain_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.mixing_rates(_documents(spark, folder), labels, mixing.TARGETS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every long passage of a document that another document has too."""
    return passages.repeated_passages(_documents(spark, folder))


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conv_ids``, with a digest of the repaired turns.

    A conversation without turns has no faults and needs no repair. The digest takes a whole conversation
    in one row, as a hash over its text has to.
    """
    report, repaired = conversations.repair_conversations(turns)
    line = F.struct("position", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("text"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return conv_ids.where("conv_id is not null").distinct().join(report, "conv_id", "left").join(texts, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("repaired_sha256"),
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score best for each benchmark item."""
    return lexical_search.ranked_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal vectors that each vector belongs to; the first of each is kept."""
    groups = vector_groups.near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
