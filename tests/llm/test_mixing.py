"""Rates that have not settled when the steps run out; the texts are made up."""

import pytest

from ledgerlens.llm import mixing


def test_unsettled_rates_give_a_warning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STEPS", 1)
    table = spark.createDataFrame([(i, ("bad awful " if i % 4 else "good fine ") * 10 + str(i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "b" if i % 4 else "a") for i in range(200)], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="after 1 steps"):
        mixing.mixing_rates(table, labels, {"a": 0.8, "b": 0.2})
