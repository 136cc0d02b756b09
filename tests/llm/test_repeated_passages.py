"""What the search for shared passages stores on its way; the texts are made up."""

from ledgerlens.llm import repeated_passages


def test_only_suffixes_with_a_match_are_stored(spark, monkeypatch):
    shared = [f"s{k}" for k in range(60)]
    texts = [[f"w{i}x{k}" for k in range(300)] for i in range(6)]
    texts[4][100:160] = texts[5][200:260] = shared
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    stored, stage = [], repeated_passages.stage

    def counted(frame, job):
        stored.append(stage(frame, job))
        return stored[-1]

    monkeypatch.setattr(repeated_passages, "stage", counted)
    found = {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in repeated_passages.repeated_passages(table).collect()}
    assert found == {(4, 100, 60, 5), (5, 200, 60, 4)}
    suffixes = [t for t in stored if {"doc", "at", "key"} <= set(t.columns)]
    assert suffixes and all({r.doc for r in t.select("doc").distinct().collect()} == {4, 5} for t in suffixes)
