"""Licence notices that differ from others in a single word, and the join against a plain version; texts are made up."""

import math
import random

from ledgerlens.llm import licenses

NOTICES = {
    "Released under the BSD License.": "bsd",
    "Released under the MIT License.": "mit",
    "Licensed under the Mozilla Public License, Version 2.0.": "mpl",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Released under the terms of a license.": None,
    "Licensed under the Example License, Version 2.0.": None,
}


def test_a_notice_gives_its_own_licence_or_none(spark):
    documents = spark.createDataFrame([(k, f"some words\n{text}\nmore") for k, text in enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_report(documents).collect()}
    assert found == {k: [label] if label else [] for k, label in enumerate(NOTICES.values())}


def test_line_matches_equal_comparing_every_template(spark):
    rng = random.Random(9)
    split = licenses._split
    vocabulary = sorted({w for _, text, _ in licenses.TEMPLATES for w in split(text)})
    lines = []
    for _ in range(300):
        words = split(rng.choice(licenses.TEMPLATES)[1])
        lines.append(" ".join(w if rng.random() > 0.12 else rng.choice(vocabulary) for w in words))
    expected = set()
    for k, line in enumerate(lines):
        have, fits = set(split(line)), []
        for label, text, needed in licenses.TEMPLATES:
            tokens = set(split(text))
            if len(tokens & have) >= math.ceil(0.8 * len(tokens) - 1e-9) and set(split(needed)) <= have:
                fits.append((len(tokens & have) / len(tokens), len(tokens), label))
        expected |= {(k, label) for share, size, label in fits if (share, size) == max(fits)[:2]}
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {(r.doc_id, r.label) for r in licenses.template_matches(documents).collect()} == expected
