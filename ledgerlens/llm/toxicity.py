"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick over folded text.

Folding undoes the usual disguises: look-alike letters of other scripts, accents, digits
and signs that stand for letters. The lexicon holds words and word beginnings that labelled
toxic documents use far more often than the others, so it also covers inflected forms.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import labelled_sample

#: Labelled documents the lexicon and its calibration are fitted on, at most.
FIT_ROWS = 20_000
#: Lexicon entries kept, at most, and the toxic documents that must have each.
ENTRIES = 2_000
SUPPORT = 5
#: An entry is this many times as frequent in toxic documents as in others, at least.
LIFT = 8.0
#: Word beginnings of these lengths are entries; shorter words are entries as a whole.
STEMS = (4, 6)

#: Innocent phrases: the lexicon words inside them do not count.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "worthless check", "stupid simple")

#: Letters of other scripts, and digits and signs, that stand for Latin letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "к": "k", "м": "m",
    "т": "t", "н": "h", "в": "b", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


class _Folds(dict):
    """What each character folds to: itself without accent or width, its look-alike, or a blank."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char)[0].lower()[0]
        if unicodedata.combining(char) or unicodedata.category(char) == "Cf":
            plain = ""
        elif plain in LOOK_ALIKES:
            plain = LOOK_ALIKES[plain]
        elif not plain.isalpha():
            plain = " "
        self[code] = plain
        return plain


_FOLDS = _Folds()
#: Single letters with one sign between each two of them, as in ``w.o.r.d``.
_SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[.*_-][^\W_]){2,}(?![^\W_])")
_SIGNS = str.maketrans("", "", ".*_-")


def fold(text: str) -> str:
    """Lower-case letters with single disguises undone; signs and digits that stand for no letter become blanks."""
    joined = _SPELLED.sub(lambda found: found[0].translate(_SIGNS), text)
    return f" {joined.translate(_FOLDS)} "


def entries_of(folded: str) -> set[str]:
    """The lexicon entries a folded text could match; each starts with a blank."""
    found = set()
    for word in set(folded.split()):
        found.update(f" {word[:n]}" if len(word) >= n else f" {word} " for n in STEMS)
    return found


class ToxicityModel(NamedTuple):
    """Weights of the lexicon entries and the logistic curve from density to score."""

    weights: dict[str, float]
    slope: float
    offset: float


def _density_rows(weights: dict[str, float], exceptions: tuple[str, ...]):
    """A mapInArrow function from (key columns..., text) to the keys and the text's density."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in weights.items():
            found.add_word(entry, weight)
        if weights:
            found.make_automaton()
            inside = {f: -sum(w for _, w in found.iter(f)) for f in map(fold, exceptions)}
            for phrase, weight in inside.items():
                found.add_word(phrase, weight + weights.get(phrase, 0.0))
            found.make_automaton()
        for batch in batches:
            density = np.zeros(batch.num_rows)
            for row, text in enumerate(batch.column(batch.num_columns - 1)):
                folded = fold(text.as_py() or "")
                total = sum(w for _, w in found.iter(folded)) if weights else 0.0
                density[row] = total / (folded.count(" ") + 10)
            names = [*batch.schema.names[:-1], "density"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(density)], names=names)

    return rows


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[toxic].update(entries_of(fold(text or "")))
        names = list(counts[0] | counts[1])
        both = [pa.array([counts[k][n] for n in names], pa.int64()) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *both], names=["entry", "toxic", "clean"])


def fit(
    documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS
) -> ToxicityModel:
    """Learn a model from ``documents`` and ``labels`` (doc_id, toxic 0 or 1), on ``rows`` labels at most.

    The labels taken are those whose doc_id has the smallest hashes. Labels other than 0 and 1 are left out;
    without any toxic document every score is 0.
    """
    taken = labelled_sample(labels.where("toxic in (0, 1)"), rows)
    known = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
    known = known.select(F.col("toxic").cast("int").alias("toxic"), "text").repartition(F.xxhash64("text")).persist()
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        known.unpersist()
        return ToxicityModel({}, 0.0, -math.inf)
    n_toxic, n_clean = sizes[1], sizes.get(0, 0)
    counts = known.mapInArrow(_entry_counts, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    best = counts.withColumn("lift", lift).where((F.col("toxic") >= SUPPORT) & (F.col("lift") >= LIFT))
    best = best.orderBy(F.desc(F.col("toxic") * F.log("lift")), "entry").limit(ENTRIES).collect()
    weights = {r.entry: math.log(r.lift) for r in best}
    seen = known.mapInArrow(_density_rows(weights, exceptions), "toxic int, density double").collect()
    known.unpersist()
    slope, offset = _logistic(np.array([r.density for r in seen]), np.array([r.toxic for r in seen]))
    return ToxicityModel(weights, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression of y on x, by Newton's method."""
    scale = max(float(x.std()), 1e-9)
    features = np.stack((x / scale, np.ones_like(x)), axis=1)
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (y - p) - 0.01 * beta
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def toxicity_scores(documents: DataFrame, model: ToxicityModel, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``documents``; a null text scores as an empty one."""
    keyed = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    density = keyed.mapInArrow(_density_rows(model.weights, exceptions), f"doc_id {kind}, density double")
    if math.isinf(model.offset):
        return density.select("doc_id", F.lit(0.0).alias("score"))
    return density.select("doc_id", (1 / (1 + F.exp(-(F.col("density") * model.slope + model.offset)))).alias("score"))
