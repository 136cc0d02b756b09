"""Nearest vectors in several blocks, with ties, repeated rows and another length; all vectors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import nearest


def test_blocks_ties_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "INDEX_BLOCK", 128)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 8)
    vectors = np.random.default_rng(6).normal(size=(420, 16))
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, [*(2 * vectors[20]).tolist(), 9.0]), (501, vectors[40].tolist())]
    table = spark.createDataFrame([*rows, rows[-1]], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found[0] == list(range(100, 120))  # equal scores: the smaller ids
    assert found[20][0] == 500 and found[500][0] == 20
    assert found[40][:2] == [501, 501] or found[40].count(501) == 2
    hits = 0
    for query in range(140, 420, 20):
        best = np.argsort(-(vectors @ vectors[query]), kind="stable")
        hits += len(set(best[best != query][:20].tolist()) & set(found[query]))
    assert hits >= 0.9 * 20 * len(range(140, 420, 20))
