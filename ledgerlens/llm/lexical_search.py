"""Ranked search: the documents that answer each query best, by weighted terms.

A document is a vector of term impacts, a query a vector of term weights, and the score their inner
product, in whole numbers. Each task goes through its documents in the order of their vectors' length,
in buckets. The best scores found so far rule out most of them: a bucket, when even its longest vector
could not reach them (Cauchy-Schwarz); a document, when its impacts on the query's heaviest terms leave
too little for the rest. What remains is scored exactly.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stage

#: Results per query.
RESULTS = 20
#: Queries answered in one go over the documents, and their characters.
QUERY_BLOCK, QUERY_CHARACTERS = 1_000, 1 << 20
#: About so many documents with the longest vectors give the first scores to beat.
FIRST_BUCKET = 2_048
#: The heaviest terms of a query, whose impacts are looked at first.
LEADING_TERMS = 8
#: Numbers in the largest table of impacts that a task holds.
TABLE_CELLS = 1 << 22
SEGMENT = 1 << 20

#: Letters, digits and all characters beyond ASCII make terms; A-Z are lower-cased.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Query(NamedTuple):
    """A query's terms (columns of the impact table), their weights and the least score that counts."""

    terms: np.ndarray
    weights: np.ndarray
    beat: int


def count_terms(text: bytes, vocabulary: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """How many terms ``text`` has, and how often each of ``vocabulary`` (by number) or of all (by name) occurs."""
    plain, total, counts, at = text.translate(_TERMS), 0, Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + SEGMENT)
        end = len(plain) if end < 0 else end
        found = plain[at:end].split()
        total += len(found)
        counts.update(found if vocabulary is None else filter(None, map(vocabulary.get, found)))
        at = end
    return total, counts


def _count_batches(vocabulary: dict[bytes, int]):
    """The function that turns texts into counts of the vocabulary's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [count_terms(t or b"", vocabulary) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n": pa.array([n for n, _ in counted], pa.int64()),
                "terms": pa.array([list(c) for _, c in counted], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for _, c in counted], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return count


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Impacts of a document's terms and the length of that vector; long documents have smaller impacts."""
    for batch in batches:
        counts = batch.column("counts")
        sizes = counts.value_lengths().to_numpy()
        tf = counts.flatten().to_numpy()
        impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(batch.column("m").to_numpy(), sizes))
        ends = np.concatenate(([0], np.cumsum(sizes)))
        squares = np.concatenate(([0.0], np.cumsum(impacts.astype(np.float64) ** 2)))
        length = np.sqrt(squares[ends[1:]] - squares[ends[:-1]])
        columns = {
            "doc_id": batch.column("doc_id"),
            "length": pa.array(length),
            "terms": batch.column("terms"),
            "impacts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts)),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _candidates(query: Query, table: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rows of ``table`` (longest first) whose score may reach the one to beat."""
    weights, beat = query.weights.astype(np.float64), query.beat * (1 - 1e-9)
    whole = math.sqrt(weights @ weights)
    near = np.searchsorted(-length, -beat / whole, side="right")
    lead = np.argsort(-weights, kind="stable")[:LEADING_TERMS]
    known = table[:near, query.terms[lead]]
    left = np.sqrt(np.maximum(length[:near] ** 2 * (1 + 1e-9) - (known**2).sum(axis=1), 0))
    rest = math.sqrt(max(whole**2 * (1 + 1e-9) - weights[lead] @ weights[lead], 0))
    return np.flatnonzero(known @ weights[lead] + left * rest >= beat)


def _search(queries: list[Query], width: int, results: int):
    """The function that finds the best documents of one task for all queries."""
    rows = max(1, TABLE_CELLS // width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = list(queries)
        scores, ids = [[np.empty(0, np.int64)] * len(asked) for _ in range(2)]
        for whole in batches:
            for low in range(0, whole.num_rows, rows):
                bucket = whole.slice(low, rows)
                terms, doc_ids = bucket.column("terms"), bucket.column("doc_id").to_numpy()
                table = np.zeros((bucket.num_rows, width))
                at = np.repeat(np.arange(bucket.num_rows), terms.value_lengths().to_numpy())
                table[at, terms.flatten().to_numpy()] = bucket.column("impacts").flatten().to_numpy()
                length = bucket.column("length").to_numpy()
                for k, query in enumerate(asked):
                    if not len(query.terms):
                        continue
                    near = _candidates(query, table, length)
                    score = table[np.ix_(near, query.terms)].astype(np.int64) @ query.weights
                    good = score >= query.beat
                    if good.any():
                        score = np.concatenate((scores[k], score[good]))
                        found = np.concatenate((ids[k], doc_ids[near[good]]))
                        best = np.lexsort((found, -score))[:results]
                        scores[k], ids[k] = score[best], found[best]
                        if len(best) == results:
                            asked[k] = query._replace(beat=int(score[best[-1]]))
        columns = {
            "query": pa.array(np.repeat(np.arange(len(asked)), [len(s) for s in scores]), pa.int32()),
            "doc_id": pa.array(np.concatenate([np.empty(0, np.int64), *ids])),
            "score": pa.array(np.concatenate([np.empty(0, np.int64), *scores])),
        }
        yield pa.RecordBatch.from_pydict(columns)

    return search


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Term counts of the queries, in blocks of bounded size."""
    block, characters = [], 0
    for row in items.toLocalIterator():
        counts = count_terms((row.text or "").encode())[1]
        if counts:
            block.append((row.item_id, counts))
            characters += len(row.text)
        if len(block) == QUERY_BLOCK or characters > QUERY_CHARACTERS:
            yield block
            block, characters = [], 0
    if block:
        yield block


def _answer(documents: DataFrame, block: list[tuple[int, Counter]], results: int) -> DataFrame:
    """The best documents for one block of queries."""
    spark = documents.sparkSession
    names = sorted(set().union(*(counts for _, counts in block)))
    vocabulary = {name: k for k, name in enumerate(names, 1)}
    schema = "doc_id long, n long, terms array<int>, counts array<long>"
    counted = stage(documents.mapInArrow(_count_batches(vocabulary), schema).where("n > 0"), "term_counts")

    total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = []
    for _, counts in block:
        terms = np.array([vocabulary[name] for name in counts])
        rarity = [math.log((2 * total.documents + 2) / (2 * holders.get(t, 0) + 1)) for t in terms.tolist()]
        weights = np.array([n * math.floor(1000 * r) for n, r in zip(counts.values(), rarity, strict=True)])
        queries.append(Query(terms[weights > 0], weights[weights > 0], 1))

    share = F.expr(f"cast(n as decimal(20, 0)) * {25 * total.documents} div {total.terms or 1}")
    vectors = counted.where(F.size("terms") > 0).withColumn("m", 75 + share)
    vectors = vectors.mapInArrow(_weigh, "doc_id long, length double, terms array<int>, impacts array<long>")
    found = "query int, doc_id long, score long"
    search = lambda rows: rows.sortWithinPartitions(F.desc("length")).mapInArrow(_search(queries, len(names) + 1, results), found)
    share = max(0.0, 1 - FIRST_BUCKET / max(total.documents, 1))
    longest = vectors.where(F.col("length") >= vectors.agg(F.percentile_approx("length", share)).first()[0])
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    for row in search(longest).withColumn("place", place).where(F.col("place") == results).collect():
        queries[row.query] = queries[row.query]._replace(beat=row.score)
    best = search(vectors)
    items = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], "query int, item_id long")
    return best.join(F.broadcast(items), "query").select("item_id", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the best documents for the text of each item.

    ``documents`` has doc_id and text, ``items`` item_id and text; all ids are whole numbers. Terms are runs of
    letters, digits and characters beyond ASCII. A term weighs the more the fewer documents have it, and
    counts the more the more often it occurs in a document, the less so the longer that is. Only scores above 0
    count; of equal ones the smaller doc_id comes first. Documents without an id take no part; repeated
    rows are documents of their own. An item_id with several texts is answered for the least of them.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(items):
        found = found.unionByName(_answer(documents, block, results))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(best).alias("rank"), "doc_id", "score").where(F.col("rank") <= results)
