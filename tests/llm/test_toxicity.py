"""Folding of disguised words, and labels that mean nothing; words and labels are made up for the test."""

import pytest

from ledgerlens.llm import toxicity


@pytest.mark.parametrize("text", ["vileword", "“Vileword”", "—vileword…", "v.i.l.e.w.o.r.d", "ｖｉｌｅｗｏｒｄ", "VÏLÉWORD", "v1l3w0rd", "vile​word"])
def test_disguises_fold_to_the_word(text):
    assert toxicity.fold(text).split() == ["vileword"]


def test_other_text_keeps_its_words():
    assert toxicity.fold("Well-known: a-b, c_d. 日本 дом").split() == ["well", "known", "a", "b", "c", "d", "日本", "дom"]


def test_labels_other_than_0_and_1_are_left_out(spark):
    rows = [(i, "plain words here" + (" vileword" if i % 2 else ""), (0, 1)[i % 2]) for i in range(40)]
    table = spark.createDataFrame([*rows, (90, "plain", 7), (91, "plain", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    assert scores[1] > 0.5 > scores[0]
    assert toxicity.toxicity_scores(table.limit(0), model).count() == 0
