"""Groups of near vectors against comparing all pairs; all vectors are made up for the test."""

import math

import numpy as np
import pytest

from ledgerlens.llm import vector_groups as groups

SCHEMA = "vec_id long, embedding array<float>, label int, copies string, size long"


def plain_groups(rows, threshold):
    """Links and components of (vec_id, vector, label), pair by pair."""
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    usable = [(i, np.array(v, np.float64), label) for i, v, label in rows if label is not None and fine(v)]
    for k, (i, u, label) in enumerate(usable):
        for j, v, other in usable[:k]:
            if label == other and len(u) == len(v) and (u @ v) / (np.sqrt(u @ u) * np.sqrt(v @ v)) >= threshold:
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (n, find(i)) for i, n in links.items()}


@pytest.fixture(scope="module")
def vectors():
    """Clusters, chains, copies, scaled copies, a tie at the threshold, odd vectors and two lengths."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(25, 12))
    found = [(c + rng.normal(scale=s, size=12), k % 3) for k, c in enumerate(centres) for s in (0.05, 0.1, 0.15, 0.2, 0.2)]
    angles = np.arange(30) * 0.19
    found += [(np.append([math.cos(a), math.sin(a)], np.zeros(10)), 0) for a in angles]
    found += [(found[0][0], 0)] * 40 + [(found[0][0] * 3, 0), (found[0][0], 1), (found[0][0], None)]
    found += [([6, 3, 2, 1], 5), ([6, 3, 1, 2], 5), ([0.0, 1.0], 5), ([-0.0, 1.0], 5), ([0.0, 0.0], 5), ([0.0, 0.0], 5)]
    found += [(None, 5), ([1.0, None], 5), ([math.nan, 1.0], 5), ([math.inf, 1.0], 5), ([], 5), ([1e-30, 1e-30], 5), ([1e30, 1e30], 5)]
    as_floats = lambda v: None if v is None else [None if x is None else float(np.float32(x)) for x in v]
    order = rng.permutation(len(found)).tolist()
    return [(i, as_floats(v), label) for i, (v, label) in zip(order, found, strict=True)]


@pytest.mark.parametrize("tile, strip", [(4_096, 512), (16, 5)])
def test_groups_equal_all_pairs(spark, vectors, monkeypatch, tile, strip):
    monkeypatch.setattr(groups, "TILE", tile)
    monkeypatch.setattr(groups, "STRIP", strip)
    monkeypatch.setattr(groups, "FIT_ROWS", 100)
    frame = spark.createDataFrame([(*row, "x", 1) for row in vectors] + [(None, [1.0], 5, "x", 1)], SCHEMA).repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in groups.near_vector_groups(frame).collect()}
    assert found == plain_groups(vectors, 0.98)


def test_empty_table(spark):
    assert groups.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
