"""Find licence notices in documents by an exact set-similarity join with templates.

A text block matches a template if it has at least a given share of the template's distinct
words, and all of those that name the licence. Blocks are the lines, and, for notices wrapped over lines, every run of as many words as
the template has that goes past the end of a line. All words of the templates get one global order, rarest in the corpus first.
A block and a template that match must then share a word among the first few of the template,
so only those few are looked up; lengths and positions rule out most of what they find.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8

#: Licence labels with the notices that stand for them, and the words that a match can't lack: they tell the licence
#: from others with the same wording.
TEMPLATES = (
    ("mit", "Released under the MIT License.", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", ""),
    ("apache", "Licensed under the Apache License, Version 2.0.", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", "gnu general"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general"),
    ("lgpl", "Licensed under the GNU Lesser General Public License.", "lesser"),
    ("bsd", "Released under the BSD License.", "bsd"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0.", "mozilla"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", "cc by sa"),
    ("cc-by", "Licensed under CC BY 4.0.", "cc by"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
)

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(plain, " "), "")


def _split(text: str) -> list[str]:
    return text.translate(str.maketrans(_UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))).split()


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def phrase_places(documents: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """``documents`` with n_words, and ``places``: word position and label of every phrase."""
    found = []
    for phrase, label in phrases:
        parts = _split(phrase)
        here = " and ".join(f"words[i + {k}] = '{w}'" for k, w in enumerate(parts))
        at = f"filter(sequence(0, size(words) - {len(parts)}), i -> {here})"
        places = f"transform({at}, i -> struct(bigint(i) as at, '{label}' as label))"
        known = f"size(words) >= {len(parts)} and array_contains(words, '{parts[-1]}')"
        found.append(f"case when {known} then {places} else array() end")
    split = documents.withColumn("words", words(F.col("text")))
    return split.select(
        *documents.columns, F.size("words").cast("long").alias("n_words"), F.expr(f"concat({', '.join(found)})").alias("places")
    )


def _wrapped_matches(documents: DataFrame, templates_by_word: DataFrame, prefixes: list[str], longest: int) -> DataFrame:
    """Runs of words over the end of a line that match a template, each as long as the template.

    Only the surroundings of a word that a match must have are looked at: the ``longest`` - 1 words
    before it and after it.
    """
    lines = F.transform(F.split("text", "\n"), words)
    numbers = F.transform(lines, lambda line, k: F.array_repeat(k, F.size(line)))
    sought = ", ".join(f"'{w}'" for w in prefixes)
    places = F.expr(f"filter(transform(words, (w, i) -> if(w in ({sought}), i, -1)), i -> i >= 0)")
    split = documents.select("doc_id", F.flatten(lines).alias("words"), F.flatten(numbers).alias("lines")).withColumn("places", places)
    first = f"greatest(i - {longest - 1}, 0)"
    part = lambda name: f"slice({name}, {first} + 1, i - {first} + {longest})"
    around = f"transform(places, i -> struct(words[i] as word, i - {first} as at, {part('words')} as near, {part('lines')} as lines))"
    found = split.select("doc_id", F.expr(f"inline({around})")).where("lines[0] < element_at(lines, -1)")
    pairs = found.join(templates_by_word, "word").where(
        "size(near) >= length and size(array_intersect(near, tokens)) >= least and size(array_except(needed, near)) = 0"
    )
    starts = "sequence(greatest(at - length + 1, 0), least(at, size(near) - length))"
    shared = "size(array_intersect(slice(near, s + 1, length), tokens))"
    named = "size(array_except(needed, slice(near, s + 1, length))) = 0"
    runs = f"transform({starts}, s -> struct(lines[s] as block, lines[s + length - 1] as last, if({named}, {shared}, 0) as n))"
    runs = pairs.select("doc_id", "label", "least", F.size("tokens").alias("size"), F.expr(f"inline({runs})"))
    share = (F.col("n") / F.col("size")).alias("share")
    return runs.where("block < last and n >= least").select("doc_id", "block", F.lit(True).alias("wrapped"), "label", "size", share)


def template_matches(
    documents: DataFrame, templates: tuple[tuple[str, str, str], ...] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """``doc_id``, ``block`` (number of its first line, from 0), ``share`` and ``label`` of every matching block.

    ``share`` is the part of the template's distinct words that the block has. Of the templates
    that a line matches, the label of the best counts, the longest of equally good ones; so too for
    the runs of words that start in a line and end in a later one. Rows of one doc_id (null
    included) count together.
    """
    spark = documents.sparkSession
    sets = [(label, len(_split(text)), sorted(set(_split(text))), _split(needed)) for label, text, needed in templates]
    vocabulary = sorted({w for _, _, s, _ in sets for w in s})
    present = documents.select(F.explode(F.array_intersect(words(F.col("text")), _strings(vocabulary))).alias("word"))
    counts = {r.word: r["count"] for r in present.groupBy("word").count().collect()}  # a row per template word
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}
    index = []
    for number, (label, length, tokens, needed) in enumerate(sets):
        tokens = sorted(tokens, key=rank.__getitem__)
        least = math.ceil(containment * len(tokens) - 1e-9)
        for at, word in enumerate(tokens[: len(tokens) - least + 1]):
            index.append((number, label, length, tokens, needed, least, at, word))
    prefixes = sorted({row[-1] for row in index})
    schema = "template int, label string, length int, tokens array<string>, needed array<string>, least int, t_at int, word string"
    templates_by_word = F.broadcast(spark.createDataFrame(index, schema))

    likely = documents.where(F.arrays_overlap(words(F.col("text")), _strings(prefixes)))
    blocks = likely.select("doc_id", F.posexplode(F.split("text", "\n")).alias("block", "line"))
    blocks = blocks.select("doc_id", "block", F.array_intersect(_strings(order), words(F.col("line"))).alias("found"))
    pairs = blocks.select("*", F.posexplode("found").alias("at", "word")).join(templates_by_word, "word")
    pairs = pairs.where("size(array_except(needed, found)) = 0")
    pairs = pairs.where("size(found) >= least and least(size(found) - at, size(tokens) - t_at) + least(at, t_at) >= least")
    share = F.size(F.array_intersect("found", "tokens")) / F.size("tokens")
    pairs = pairs.select("doc_id", "block", "template", "label", share.alias("share"), "least", F.size("tokens").alias("size"))
    matches = pairs.where("round(share * size) >= least").select("doc_id", "block", F.lit(False).alias("wrapped"), "label", "size", "share")
    matches = matches.unionByName(_wrapped_matches(likely, templates_by_word, prefixes, max(length for _, length, _, _ in sets)))
    fit = F.struct("share", "size").alias("fit")
    found = matches.select("doc_id", "block", "wrapped", "label", fit).groupBy("doc_id", "block", "wrapped")
    found = found.agg(F.max("fit").alias("best"), F.collect_set(F.struct("fit", "label")).alias("all"))
    best = F.filter("all", lambda m: m.fit == F.col("best"))
    return found.select("doc_id", "block", "best.share", F.explode(F.transform(best, lambda m: m.label)).alias("label")).distinct()


def license_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, phrase places, and the labels and best share of its matches."""
    places = phrase_places(documents.select("doc_id", "text")).drop("text")
    matches = template_matches(documents.select("doc_id", "text"))
    found = matches.groupBy("doc_id").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share"))
    found = found.withColumnRenamed("doc_id", "found_id")
    joined = places.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return joined.withColumns({
        "labels": F.coalesce("labels", F.array().cast("array<string>")),
        "share": F.coalesce("share", F.lit(0.0)),
    })
