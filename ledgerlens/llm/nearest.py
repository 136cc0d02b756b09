"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become bits by rotations learned to keep them near the corners of a cube. Codes are
split into bytes, each with its own index: two codes within a Hamming radius agree, up to a
few bits, in at least one byte, so looking up the near values of every byte finds all codes
within the radius. These are ranked by their inner products.

Queries and rows meet in blocks of bounded size, each with an index of its own.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stage

NEIGHBOURS = 20
#: Vectors the rotations and the radius are fitted on, at most.
FIT_ROWS = 8_000
#: Learned rotations, each giving a bit per dimension.
ROTATIONS = 2
#: Share of true neighbours in the fitted sample that must lie within the radius.
WITHIN = 0.97
INDEX_BLOCK = 8_192
QUERY_BLOCK = 1_024

_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


class Codes(NamedTuple):
    """Rotations from vectors to bits, the longest vector's length and the search radius."""

    rotations: np.ndarray
    longest: float
    radius: int

    def of(self, vectors: np.ndarray, extended: bool = True) -> np.ndarray:
        """Codes as rows of bytes. Rows to be found get one more dimension that makes all equally long,
        so that the nearest by angle have the largest inner products; queries have 0 there."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)) if extended else np.zeros(len(vectors))
        return np.packbits(np.column_stack((vectors, rest)) @ self.rotations > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, neighbours: int = NEIGHBOURS, seed: int = 1) -> Codes:
    """Fit rotations by alternating between signs and the best rotation onto them, then the radius."""
    rest = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    extended, random = np.column_stack((sample, rest)), np.random.default_rng(seed)
    found = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.normal(size=(extended.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(extended.T @ np.sign(extended @ rotation))
            rotation = left @ right
        found.append(rotation)
    codes = Codes(np.concatenate(found, axis=1), longest, 0)
    queries = sample[:: max(1, len(sample) // 300)]
    rows, asked = codes.of(sample), codes.of(queries, extended=False)
    apart = np.bitwise_count(rows[None] ^ asked[:, None]).sum(axis=2, dtype=np.int64)
    near = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, : neighbours + 1]
    return codes._replace(radius=int(np.ceil(np.quantile(np.take_along_axis(apart, near, axis=1), WITHIN))))


class ByteIndexes:
    """One inverted index per byte of the codes of a block."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        ends = [np.searchsorted(codes[self.order[:, k], k], np.arange(257)) for k in range(codes.shape[1])]
        self.ends = np.array(ends)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in ``radius`` bits at most."""
        seen = np.zeros(len(self.codes), dtype=bool)
        for k, value in enumerate(code):
            near = np.flatnonzero(_NEAR[value] <= radius // len(code))
            low, high = self.ends[k][near], self.ends[k][near + 1]
            sizes = high - low
            at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            seen[self.order[at, k]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64)


def _search(codes: Codes, neighbours: int):
    """The function that finds the nearest rows of one block for one block of queries."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            (asked, q), (ids, x) = _matrix(queries), _matrix(rows)
            index, query_codes = ByteIndexes(codes.of(x)), codes.of(q, extended=False)
            for query, vector, code in zip(asked.tolist(), q, query_codes, strict=True):
                near = index.within(code, codes.radius)
                if len(near) <= neighbours:
                    near = np.arange(len(ids))
                near = near[ids[near] != query]
                score = x[near] @ vector
                best = np.lexsort((ids[near], -score))[:neighbours]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        parts = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    return search


def nearest_neighbours(embeddings: DataFrame, query_ids: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the rows with the largest inner products.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``query_ids`` is a condition on
    ``F.col("vec_id")`` that picks the queries. A query is not its own neighbour, and ties go to the smaller id.
    Vectors that are null, all zero or hold a null or non-finite number take no part, nor do rows without id.
    A vector shorter than the longest is read as if zeros followed.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    valid = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    valid = valid.where(F.col("vec_id").isNotNull() & fine).withColumn("square", square).where("square > 0")
    valid = stage(valid, "nearest")
    facts = valid.agg(F.count("*").alias("n"), F.max("square").alias("square"), F.max(F.size("vector")).alias("size")).first()
    schema = "query_id long, vec_id long, score double"
    if not facts.n:
        return embeddings.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    zeros = F.array_repeat(F.lit(0.0), F.lit(facts.size) - F.size("vector"))
    valid = valid.select("vec_id", F.concat("vector", zeros).alias("vector"))
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toPandas()
    codes = learn_codes(np.stack(sample["vector"].to_numpy()), float(facts.square) ** 0.5, neighbours)

    queries = valid.where(query_ids)
    n_index, n_query = -(-facts.n // INDEX_BLOCK), -(-queries.count() // QUERY_BLOCK) or 1
    place = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = queries.select("vec_id", "vector", place(n_query).alias("q"), every(n_index).alias("r"))
    rows = valid.select("vec_id", "vector", every(n_query).alias("q"), place(n_index).alias("r"))
    found = asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInArrow(_search(codes, neighbours), schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)
