"""Mix a corpus to target shares of its kinds of text, by document rates.

A naive Bayes classifier fitted on labelled documents gives each document its degree of
membership in every domain. Projected gradient descent then finds nonnegative rates (how often
to use each document) whose expected word totals per domain come as near as possible to the
targets. Documents keep their rates as a function of the few residuals found so far, so each
step is one small aggregation and nothing per document travels.
"""

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import labelled_sample, stage

#: Share of all words that each domain should have.
TARGETS = {"clean": 0.98, "low_quality": 0.01, "toxic": 0.01}
#: Labelled documents the classifier is fitted on, and features it keeps, at most.
FIT_ROWS = 20_000
FEATURES = 20_000
PRIOR_COUNT = 1.0
#: Least chi-square statistic of a word's frequencies over the domains.
TELLING = 25.0
#: A word counts only if some domain has it twice as often as the whole corpus.
LEAST_WEIGHT = math.log(2)
#: Largest relative residual at which the rates are good, and steps until then, at most.
TOLERANCE = 1e-3
STEPS = 40
SPACE = r"[\x20\x09-\x0D]+"


def domain_labels(labels: DataFrame) -> DataFrame:
    """doc_id and domain from quality and toxicity labels; toxic goes before low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
    known = labels.where("toxic is not null and quality is not null")
    return known.select("doc_id", domain.otherwise("clean").alias("domain"))


def _document_features(documents: DataFrame, *keys) -> DataFrame:
    """A row per distinct word of each text: in lower case, or its last two characters if it ends with a sign."""
    words = F.array_distinct(F.split(F.coalesce(F.col("text"), F.lit("")), SPACE))
    found = documents.select("doc_id", *keys, F.explode(words).alias("word"))
    sign = F.ascii(F.right("word", F.lit(1))) < 46
    return found.withColumn("feature", F.when(sign, F.right("word", F.lit(2))).otherwise(F.lower("word"))).drop("word")


def domain_memberships(documents: DataFrame, labels: DataFrame, domains: list[str], rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``body`` (hash of the text), ``n_words`` and ``member``, an array of probabilities in the order of ``domains``.

    The classifier is fitted on ``rows`` of the ``labels`` (doc_id, domain) at most. It weighs
    words whose frequency differs clearly between the domains; their evidence is damped by the
    root of their number, as words of a text depend on each other. A text without such words
    gets the shares of the domains among labelled texts without them.
    Equal rows count once, with their number in ``copies``.
    """
    taken = labelled_sample(labels.where(F.col("domain").isin(domains)), rows)
    known = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
    features = stage(_document_features(known, "domain"), "mixing")
    sizes = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    shares = [(sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(domains)) for d in domains]
    seen = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    counts = features.groupBy("feature").agg(F.count("*").alias("n"), *seen)
    surprise = sum(((F.col(f"n{k}") - F.col("n") * p) ** 2 / (F.col("n") * p) for k, p in enumerate(shares)), F.lit(0.0))
    telling = counts.withColumn("surprise", surprise).where(F.col("surprise") >= TELLING)
    telling = telling.orderBy(F.desc("surprise"), "feature").limit(FEATURES)
    # As if each feature had been seen a few times more, spread over the domains like the labels.
    weight = [F.log((F.col(f"n{k}") / p + PRIOR_COUNT) / (F.col("n") + PRIOR_COUNT)) for k, p in enumerate(shares)]
    weights = telling.select("feature", *[w.alias(f"w{k}") for k, w in enumerate(weight)])
    weights = stage(weights.where(F.array_max(F.array(*[f"w{k}" for k in range(len(domains))])) >= LEAST_WEIGHT), "mixing")

    def evidence(found: DataFrame, *keys: str) -> DataFrame:
        sums = [F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains))]
        return found.join(F.broadcast(weights), "feature", "left").groupBy("doc_id", *keys).agg(F.count("w0").alias("n_known"), *sums)

    plain = evidence(features, "domain").where("n_known = 0").groupBy("domain").count()
    plain_sizes = {r.domain: r["count"] for r in plain.collect()}
    prior = [(plain_sizes.get(d, 0) + 1) / (sum(plain_sizes.values()) + len(domains)) for d in domains]
    scored = evidence(_document_features(documents, F.xxhash64("text").alias("body")), "body")
    damping = F.sqrt(F.greatest(F.col("n_known"), F.lit(1)))
    logits = [F.col(f"s{k}") / damping + F.log(F.lit(p)) for k, p in enumerate(prior)]
    top_logit = F.greatest(*logits) if len(logits) > 1 else logits[0]
    parts = scored.withColumn("part", F.array(*[F.exp(x - top_logit) for x in logits]))
    member = F.expr("transform(part, x -> x / aggregate(part, 0d, (a, y) -> a + y))")

    text = F.coalesce(F.col("text"), F.lit(""))
    spaces = F.regexp_count(F.btrim(text, F.lit(" \t\n\v\f\r")), F.lit(SPACE))
    n_words = F.when(F.length(F.btrim(text, F.lit(" \t\n\v\f\r"))) > 0, spaces + 1).otherwise(0).cast("long")
    lengths = documents.select("doc_id", F.xxhash64("text").alias("body"), n_words.alias("n_words"))
    lengths = lengths.groupBy("doc_id", "body").agg(F.first("n_words").alias("n_words"), F.count("*").alias("copies"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body") == F.col("text_hash"))
    keyed = parts.select(F.col("doc_id").alias("id"), F.col("body").alias("text_hash"), member.alias("member"))
    return lengths.join(keyed, same).select("doc_id", "body", "n_words", "copies", "member")


def _rate(residuals: list[list[float]], max_rate: float | None) -> Column:
    """The rate after one projected step from 1 per residual."""
    if not residuals:
        return F.lit(1.0)
    steps = F.array(*[F.array(*map(F.lit, r)) for r in residuals])
    size = len(residuals[0])

    def step(rate: Column, residual: Column) -> Column:
        slope = sum((F.col("member")[k] * residual[k] for k in range(1, size)), F.col("member")[0] * residual[0])
        moved = F.greatest(F.lit(0.0), rate - slope)
        return moved if max_rate is None else F.least(moved, F.lit(float(max_rate)))

    return F.aggregate(steps, F.lit(1.0), step)


def mixing_rates(
    documents: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    max_rate: float | None = None,
    total_words: float | None = None,
    keep: str | None = None,
) -> DataFrame:
    """``doc_id``, ``body``, ``n_words``, a membership per domain (``in_<domain>``) and ``rate``.

    ``targets`` gives each domain's share of ``total_words`` (all words of the documents by
    default). No rate is over ``max_rate``. Where the targets can't all be met, the rates come as
    near as such rates can; a warning says if they had not settled when the steps ran out. Equal rows
    of ``documents`` give one row.

    With ``keep``, every document that is in that domain at least as likely as in any other has
    rate 1. The total then follows from the words of that domain in these documents, and the other
    targets are upper bounds: no rate is over 1, and a domain below its target stays whole.
    """
    domains = list(targets)
    members = stage(domain_memberships(documents, labels, domains), "mixing")
    weight = F.col("n_words") * F.col("copies")
    kept = F.lit(False) if keep is None else F.col("member")[domains.index(keep)] >= F.array_max("member")
    sums = [F.sum(weight * F.col("member")[k]) for k in range(len(domains))]
    mass = members.agg(F.sum(weight), *sums).first()
    words = total_words or float(mass[0] or 0)
    if keep is not None and not total_words:
        main = members.where(kept).agg(sums[domains.index(keep)]).first()[0]
        words = float(main or 0) * sum(targets.values()) / targets[keep] or words
    aims = [targets[d] / sum(targets.values()) * words for d in domains]
    residuals: list[list[float]] = []
    last = None
    for _ in range(STEPS if mass[0] else 0):
        rate = F.when(kept, 1.0).otherwise(_rate(residuals, max_rate))
        now = members.select(weight.alias("w"), "member", rate.alias("rate"))
        got = now.agg(*[F.sum(F.col("w") * F.col("rate") * F.col("member")[k]) for k in range(len(domains))]).first()
        if keep is not None:
            got = [a if d == keep else max(g, a) for d, g, a in zip(domains, got, aims, strict=True)]
        off = [(g - a) / max(m, 1e-9) for g, a, m in zip(got, aims, mass[1:], strict=True)]
        error = max(abs(g - a) for g, a in zip(got, aims, strict=True)) / words
        if error < TOLERANCE or (last is not None and max(abs(g - b) for g, b in zip(got, last, strict=True)) < TOLERANCE / 10 * words):
            break
        residuals.append(off)
        last = got
    else:
        if mass[0]:
            warnings.warn(f"rates still move after {STEPS} steps; largest miss of a target: {error:.2%} of all words", stacklevel=2)
    columns = [F.col("member")[k].alias(f"in_{d}") for k, d in enumerate(domains)]
    return members.select("doc_id", "body", "n_words", *columns, F.when(kept, 1.0).otherwise(_rate(residuals, max_rate)).alias("rate"))


def mix(
    documents: DataFrame, labels: DataFrame, targets: dict[str, float], max_rate: float | None = None, keep: str | None = None
) -> DataFrame:
    """``documents`` with each row as often as its rate says, fractions decided by a hash of its id and text."""
    rates = mixing_rates(documents, labels, targets, max_rate, keep=keep)
    chance = (F.xxhash64("doc_id", "body", F.lit("mix")) % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    copies = rates.select(F.col("doc_id").alias("id"), F.col("body").alias("text_hash"), F.floor(F.col("rate") + chance).cast("int").alias("times"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.xxhash64("text").alias("body"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body") == F.col("text_hash"))
    used = rows.join(copies.where("times > 0"), same)
    return used.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select("row.*")
