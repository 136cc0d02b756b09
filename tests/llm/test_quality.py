"""Quality rules on documents of several languages and with symbols and repeated lines; the texts are made up."""

from ledgerlens.llm import quality

RUSSIAN = "Утром рыбаки вышли в море и до вечера ловили треску возле старого маяка на северном берегу острова "
NOISE = "korvat plimset dranok vuslim tarped gomlik senvor haltuk brimsan wofter zeldan pirkom "


def varied(text: str) -> str:
    """``text`` three times with other numbers after each word, so that no wording repeats."""
    return " ".join(f"{word}{k}" if k % 3 == 0 else word + "x" * (k % 7) for k, word in enumerate((text * 3).split()))


def test_stop_words_are_asked_of_known_languages_only(spark):
    rows = [(1, varied(RUSSIAN), "ru"), (2, varied(NOISE), "en"), (3, varied(NOISE), "de-AT"), (4, varied(NOISE), None), (5, varied(NOISE), "fi")]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string")
    broken = {r.doc_id: r.failed_rules for r in quality.quality_report(table).collect()}
    assert broken == {1: [], 2: ["stop_words"], 3: ["stop_words"], 4: [], 5: []}
    assert sorted(r.doc_id for r in quality.keep_good_documents(table).collect()) == [1, 1, 4, 5]
    assert quality.keep_good_documents(table.drop("lang")).count() == 6


def test_symbols_and_repeated_lines(spark):
    rows = [(1, "a # b $\na # b $\n \na # b $"), (2, "one line\nanother line"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.quality.n_symbols, r.quality.n_dup_lines) for r in quality.quality_report(table).collect()}
    assert found == {1: (6, 2), 2: (0, 0), 3: (0, 0)}
