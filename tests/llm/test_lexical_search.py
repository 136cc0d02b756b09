"""Ranked search against scoring every document for every query; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score string, length long"


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_ranking(documents, items, results):
    """All scores of all documents, best first."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_all, long = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m, score = 75 + 25 * c.total() * n_all // long, 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[t] + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:results]]
    return found


@pytest.fixture(scope="module")
def documents():
    """Random texts with copies, ties, very long, empty and missing ones."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3_000)] + ["É", "ß", "New", "x_y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) + "." for _ in range(400)]
    texts += texts[:30] * 3 + [None, "", "-- !", " w1", " ".join(rng.choices(words, k=30_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [(1_000, 2_048), (7, 5)])
def test_ranking_equals_scoring_everything(spark, documents, monkeypatch, limits):
    """Small blocks and buckets must not change the result."""
    monkeypatch.setattr(search, "QUERY_BLOCK", limits[0])
    monkeypatch.setattr(search, "FIRST_BUCKET", limits[1])
    items = [(k, text) for k, (_, text) in enumerate(documents[390:410])] + [(90, "w1 w1 W1 new"), (91, None), (92, "nowhere"), (93, "")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in documents] + [(None, "w1", "x", 1)], DOCUMENTS).repartition(4)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = {item_id: [] for item_id, _ in items}
    for row in sorted(search.ranked_documents(frame, asked).collect()):
        found[row.item_id].append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    assert found == plain_ranking(documents, items, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search.ranked_documents(none, items).count() == 0
    assert search.ranked_documents(none, items.limit(0)).count() == 0
