"""Each operator against a plain version on small tables made up for the test, odd rows included."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import licenses, line_dedup, mixing, near_duplicates, nearest, packing, quality, repeated_passages, toxicity
from ledgerlens.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, label string, words long"


@pytest.fixture(scope="module")
def texts():
    """Random sentences with copies, near copies, repeated lines, a licence, and odd texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["an", "to", "Er", "li", "mo", "é", "sta"]) for _ in range(rng.randint(1, 3)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    found = ["\n".join(line(rng.randint(3, 14)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    found += [found[0], found[0] + " one more", found[3].replace("an", "AN"), found[5] + "\n" + found[6]]
    found += [" ".join(w if k % 40 else "changed" for k, w in enumerate(found[7].split(" ")))]
    found += ["Released under the MIT License.\n" + found[8], "a b a b a b a b a b a b a b a b", line(9_000)]
    return [*found, None, "", " \n\t\n", "ſpecial space <|endoftext|> İ ΑΣ", "\x0b\x1c#$"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def low(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_quality_counts(documents, texts, empty):
    for row in quality.quality_report(documents).collect():
        words, q = words_of(texts[row.doc_id]), row.quality
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < len(texts)
    assert quality.keep_good_documents(empty).count() == 0


def test_repeated_lines_stay_in_the_first_document_only(documents, texts, empty):
    key = lambda line: low(line.strip(" \t\n\v\f\r"))
    first = {}
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    for row in line_dedup.dedup_lines(documents).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or first[key(x)] == row.doc_id]
        assert (row.text or "", row.lines.n_lines, row.lines.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_near_duplicate_groups_equal_all_pairs(documents, texts, empty):
    sets = []
    for text in texts:
        words = words_of(low(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {(r.doc, r.n_shingles, r.component) for r in found} == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group)
    assert near_duplicates.keep_first_of_groups(empty).count() == 0


def test_shared_passages_are_found_and_left_once(spark, documents, texts, empty):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    exact, long, short = fresh(50), fresh(300), fresh(40)
    rows = [fresh(30) + exact + fresh(9), exact + fresh(70), fresh(5) + long, long[:120] + fresh(1) + long[121:] + fresh(3)]
    rows += [short + fresh(60), fresh(60) + short, fresh(200), fresh(20) * 9]
    table = [(i, " ".join(r), "x", 0) for i, r in enumerate(rows)]
    table += [table[0], (None, table[0][1], "x", 0), (50, None, "x", 0), (51, "", "x", 0)]
    made = spark.createDataFrame(table, SCHEMA).repartition(3)
    found = {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in repeated_passages.repeated_passages(made).collect()}
    assert found == {(0, 30, 50, 1), (1, 0, 50, 0), (2, 5, 120, 3), (2, 126, 179, 3), (3, 0, 120, 2), (3, 121, 179, 2)}
    left = repeated_passages.without_repeated_passages(made)
    assert left.columns == made.columns and left.count() == len(table)
    left = {r.doc_id: (r.text or "").split() for r in left.where("doc_id is not null").collect()}
    assert left[0] == rows[0] and left[1] == rows[1][50:] and left[3] == [rows[3][120], *rows[3][-3:]]
    assert repeated_passages.repeated_passages(empty).count() == 0

    words = [low_words(t) for t in texts]
    holders = defaultdict(set)
    for doc, w in enumerate(words):
        for i in range(len(w) - 49):
            holders[tuple(w[i : i + 50])].add(doc)
    spans = defaultdict(set)
    for r in repeated_passages.repeated_passages(documents).collect():
        spans[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
    for doc, w in enumerate(words):
        for i in range(len(w) - 49):
            if len(holders[tuple(w[i : i + 50])]) > 1:
                assert set(range(i + 9, i + 41)) <= spans[doc]


def test_shared_passages_reach_as_far_as_any_document_does(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for _ in range(8):
        shared = fresh(60)
        longer = fresh(2) + shared + fresh(2)
        rows += [fresh(9) + shared + fresh(9), *[fresh(3) + longer + fresh(3) for _ in range(3)], fresh(9) + shared + fresh(9)]
    made = spark.createDataFrame([(i, " ".join(r), "x", 0) for i, r in enumerate(rows)], SCHEMA)
    found = {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages.repeated_passages(made).collect()}
    assert found == {(i, 3, 64) if i % 5 in (1, 2, 3) else (i, 9, 60) for i in range(40)}
    left = {r.doc_id: len(r.text.split()) for r in repeated_passages.without_repeated_passages(made).collect()}
    assert left == {i: (78, 10, 6, 6, 18)[i % 5] for i in range(40)}


def test_packed_pieces_hold_the_tokenizers_ids(documents, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids, bins = defaultdict(list), defaultdict(list)
    for r in sorted(packing.pack_best_fit(packing.token_pieces(documents, tokenizer_file())).collect(), key=lambda r: r.piece):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        bins[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for parts in bins.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_best_fit(packing.token_pieces(empty, tokenizer_file())).count() == 0


def test_licence_phrases_and_notices(documents, texts, empty):
    for row in licenses.license_report(documents).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(texts[row.doc_id]))
        places = [i for i in range(len(words)) if words[i : i + 2] == ["mit", "license"]]
        assert (row.n_words, [p.at for p in row.places]) == (len(words), places)
        assert row.labels == (["mit"] if places else [])
    assert licenses.license_report(empty).count() == 0


def test_licence_notices_wrapped_over_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    narrow = "before\n# Permission is hereby granted,\n# free of charge, to any\n#\n# person obtaining a copy\n# of this software"
    apart = "Redistribution and use in source\n" + "other words stand here\n" * 9 + "binary forms with or without modification are permitted"
    table = spark.createDataFrame([(1, bsd), (2, narrow), (3, apart), (4, "use\n\nbinary"), (5, None)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.share) for r in licenses.license_report(table).collect()}
    assert found == {1: (["bsd"], 1.0), 2: (["mit"], 1.0), 3: ([], 0.0), 4: ([], 0.0), 5: ([], 0.0)}
    assert {(r.doc_id, r.block) for r in licenses.template_matches(table).collect()} >= {(1, 0), (2, 1)}


def low_words(text):
    return words_of(low(text))


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 400, 20):
        best = np.argsort(-(vectors @ vectors[query]), kind="stable")
        hits += len(set(best[best != query][:20].tolist()) & set(found[query]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 400
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_toxic_words_are_learned_and_seen_through_disguise(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["river", "stone", "light", "paper", "green", "walk"]) for _ in range(30))
    rows = [(i, plain() + (" vileword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    asked = [(1, plain()), (2, plain() + " V1l3word"), (3, None), (None, "")]
    scores = toxicity.toxicity_scores(spark.createDataFrame(asked, "doc_id long, text string"), model)
    assert {r.doc_id: r.score >= 0.5 for r in scores.collect()} == {1: False, 2: True, 3: False, None: False}


def test_rates_bring_the_domains_to_their_targets(spark, documents, empty):
    rows = [(i, ("bad awful " if i % 4 else "good fine ") * 10 + str(i)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "b" if i % 4 else "a") for i in range(0, 200, 3)], "doc_id long, domain string")
    rates = mixing.mixing_rates(table, labels, {"a": 0.8, "b": 0.2}).collect()
    in_a = sum(r.n_words * r.rate * r.in_a for r in rates)
    assert in_a / sum(r.n_words * r.rate for r in rates) == pytest.approx(0.8, abs=0.02)
    assert mixing.mix(documents, labels, {"a": 1.0, "b": 1.0}, 1.0).columns == documents.columns
    assert mixing.mix(empty, labels, {"a": 1.0, "b": 1.0}).count() == 0


@pytest.mark.parametrize("toxic", [2, 100])
def test_mixing_stage_keeps_all_clean_documents(spark, tmp_path, toxic):
    rows = [(i, ("bad awful " if i < toxic else "good fine ") * 10 + str(i)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < toxic), 1) for i in range(400)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = {r.doc_id for r in corpus_pipeline.mix_to_targets(spark, table, str(tmp_path)).collect()}
    assert left >= set(range(toxic, 400))
    assert len(left) == 400 if toxic == 2 else len(left) < 320


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file())


def test_near_duplicates_among_long_texts_around_a_power_of_two(spark):
    words = [f"w{n}" for n in range(6000)]
    alike = [" ".join(words[:2052]), " ".join(words[:2700]), " ".join(words[:2760])]
    sharing = [" ".join(words[:60] + [f"{own}{n}" for n in range(2400)]) for own in "xyz"]
    rows = list(enumerate([*alike, *sharing]))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc"]: r["component"] for r in found} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5}
