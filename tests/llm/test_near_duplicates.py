"""How the near-duplicate join moves its data."""

from ledgerlens.llm import near_duplicates


def test_texts_are_sent_only_to_compare_whole_sets(spark, monkeypatch):
    words = [f"word{n}" for n in range(200)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").localCheckpoint()
    plans = []

    def recorded(frame, job):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return frame.localCheckpoint()

    monkeypatch.setattr(near_duplicates, "stage", recorded)
    groups = {r.doc: r.component for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert groups == {0: 0, 1: 0, 2: 2}
    joined = [plan for plan in plans if "Join LeftSemi" in plan and "text#" in plan]
    assert joined and all("shingles#" in plan for plan in joined)
