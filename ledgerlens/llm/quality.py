"""Quality rules: a threshold table compiled into one projection over whole texts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5

#: Languages (of the column ``lang``) whose frequent function words are listed below.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the be to of and that have with in is it for on was as at a "
    "der die das und in zu den ist von mit für auf ein eine "
    "le la les de des et un une est que en du pour dans "
    "el los las y un una es por con del se no"
).split()


class Rule(NamedTuple):
    """Keep a document only if ``low <= metric <= high``; an open end is None.

    Texts of fewer than ``from_words`` words are exempt, as ratios say little about them. With
    ``languages``, so are documents in other languages and those whose language is not known.
    """

    name: str
    metric: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    languages: tuple[str, ...] = ()


#: Documents that have too few words or too much repeated wording, whatever else they are.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=10),
    Rule("repeated_windows", "repeat_percent", high=20),
)

#: Further bounds on length, symbols, stop words and lines.
RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.25),
    Rule("stop_words", "stop_word_share", low=0.02, from_words=30, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def _repeated_words(windows: str, width: int) -> str:
    """SQL for the number of words covered by windows whose hash occurs more than once.

    Sorting (hash, position) pairs puts equal windows side by side; the covered words
    are then counted in one pass over the positions, overlaps counted once.
    """
    ordered = f"array_sort(transform({windows}, (h, i) -> struct(h, i)))"
    repeated = (
        f"transform(array({ordered}), s -> array_sort(transform(filter(s, (x, j) -> "
        "(j > 0 and s[j - 1].h = x.h) or (j < size(s) - 1 and s[j + 1].h = x.h)), x -> x.i)))[0]"
    )
    return (
        f"case when size(array_distinct({windows})) = size({windows}) then 0L else "
        f"aggregate({repeated}, struct(0L as n, -{width} as last), "
        f"(a, i) -> struct(a.n + least({width}, i - a.last) as n, i as last), a -> a.n) end"
    )


def quality_metrics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add one column per metric to ``documents``; a null text counts as an empty one.

    The columns are collected in the struct ``quality``, which replaces a column of that name:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the ratios that the rules
    bound (0 where their denominator is 0), and ``language``, the first part of the column
    ``lang`` in lower case (``en`` for ``en-GB``), null if there is no such column.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stop = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    parts = documents.withColumn(
        "quality",
        F.struct(
            F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        ),
    )
    hashed = ", ".join(f"quality.words[i + {k}]" for k in range(WINDOW))
    counted = parts.withColumn(
        "quality",
        F.struct(
            F.expr("size(quality.words)").cast("long").alias("n_words"),
            F.expr("length(array_join(quality.words, ''))").cast("long").alias("word_chars"),
            F.col("quality.n_symbols").alias("n_symbols"),
            F.expr("size(quality.lines)").cast("long").alias("n_lines"),
            F.expr("size(quality.lines) - size(array_distinct(quality.lines))").cast("long").alias("n_dup_lines"),
            F.expr(f"size(filter(quality.words, w -> lower(w) in ({stop})))").cast("long").alias("n_stop_words"),
            F.expr(
                f"case when size(quality.words) < {WINDOW} then array() else transform("
                f"sequence(0, size(quality.words) - {WINDOW}), i -> xxhash64({hashed})) end"
            ).alias("windows"),
        ),
    )
    q = lambda name: F.col(f"quality.{name}")
    ratio = lambda a, b: F.when(q(b) > 0, q(a) / q(b)).otherwise(F.lit(0.0))
    repeats = counted.withColumn(
        "quality",
        F.struct(
            *[q(n).alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
            F.expr(_repeated_words("quality.windows", WINDOW)).cast("long").alias("n_repeat_words"),
            ratio("word_chars", "n_words").alias("mean_word_chars"),
            ratio("n_symbols", "n_words").alias("symbols_per_word"),
            ratio("n_stop_words", "n_words").alias("stop_word_share"),
            ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        ),
    )
    percent = F.when(q("n_words") > 0, q("n_repeat_words") * 100 / q("n_words")).otherwise(F.lit(0.0))
    language = F.lower(F.split("lang", "[-_]")[0]) if "lang" in documents.columns else F.lit(None).cast("string")
    return repeats.withColumn("quality", F.col("quality").withField("repeat_percent", percent).withField("language", language))


def failed(rules: tuple[Rule, ...]) -> Column:
    """The names of the ``rules`` that a row with ``quality`` metrics breaks, as an array."""
    broken = []
    for rule in rules:
        value = F.col(f"quality.{rule.metric}")
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        applies = F.col("quality.n_words") >= rule.from_words
        if rule.languages:
            applies &= F.col("quality.language").isin(*rule.languages)
        broken.append(F.when((low | high) & applies, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``documents`` with ``quality`` metrics, ``failed_base`` and ``failed_rules`` (names of broken rules).

    Every input row gives one output row, repeated rows and null ids included. An empty
    or null text breaks the length rule.
    """
    return quality_metrics(documents, text_col).withColumns(
        {"failed_base": failed(BASE_RULES), "failed_rules": failed(rules)}
    )


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that break no rule, with their own columns only."""
    judged = [c for c in ("text", "lang") if c in documents.columns]
    scored = quality_report(documents.select(F.struct(*documents.columns).alias("row"), *judged), rules)
    good = (F.size("failed_base") == 0) & (F.size("failed_rules") == 0)
    # The id is never negative. As it is not deterministic, the optimizer leaves the filter above the
    # metrics instead of copying their whole computation into it at every mention.
    kept = scored.select("row", (good & (F.monotonically_increasing_id() >= 0)).alias("good"))
    return kept.where("good").select("row.*")
