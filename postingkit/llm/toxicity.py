"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic and hardly any as clean, so the classifier never
sees clean examples.  Its risk is estimated from toxic (positive) and unlabelled
texts instead: the unlabelled texts' loss as clean, less the share of that loss
that toxic texts among them account for.  That share follows from the class prior.
Where the difference would fall below zero, which only over-fitting can cause,
the step goes the other way (the non-negative estimator).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import map_texts, quoted
from postingkit.sources.tables import read_table

#: About so many toxic and unlabelled texts are used for fitting, at most; a linear model needs no more.
FIT_TOXIC, FIT_UNLABELLED = 3000, 9000

#: A feature must occur in so many toxic texts, and so many standard deviations more often than in unlabelled ones.
LEAST_TEXTS, LEAST_DEVIATIONS = 3, 4.0

_LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """The distinct words of a text in lower case, and their first four and five letters for inflected forms."""
    words = set(_LETTERS.findall(text.lower()))
    return words | {w[:4] + "-" for w in words} | {w[:5] + "-" for w in words if len(w) > 4}


@dataclass(frozen=True)
class Model:
    """A weight for each feature that tells toxic texts from others, and the log-odds of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is toxic; an empty text gets that of the bias."""
        known = self.weights.keys()
        sums = [sum(map(self.weights.__getitem__, known & features(x))) for x in texts]
        return 1 / (1 + np.exp(-(np.array(sums, np.float64) + self.bias)))


def fit(
    toxic: Sequence[set[str]], unlabelled: Sequence[set[str]], prior: float, steps: int = 400, rate: float = 0.05,
    penalty: float = 2e-3,
) -> Model:
    """Minimise the non-negative positive-unlabelled risk of a linear model over the presence of features.

    ``prior`` is the share of toxic texts among the unlabelled.  Weights shrink by
    ``penalty`` in every step (an L1 penalty), which leaves zero for features that don't
    tell toxic texts apart.  Without any toxic text, all texts get the prior.
    """
    prior = min(max(prior, 1e-4), 0.9)
    counts, others = Counter(w for x in toxic for w in x), Counter(w for x in unlabelled for w in x)
    expected = len(toxic) / (len(unlabelled) + 1)
    telling = [
        w for w, n in counts.items()
        if n >= LEAST_TEXTS and n - (e := (others[w] + 1) * expected) > LEAST_DEVIATIONS * e**0.5
    ]
    vocabulary = {w: i for i, w in enumerate(sorted(telling))}
    start = float(np.log(prior / (1 - prior)))
    if not vocabulary or not unlabelled:
        return Model({}, start)
    rows, columns = [], []
    for i, text in enumerate([*toxic, *unlabelled]):
        found = [vocabulary[w] for w in text if w in vocabulary]
        columns += found
        rows += [i] * len(found)
    row, column = np.array(rows, np.int64), np.array(columns, np.int64)
    n, n_toxic = len(toxic) + len(unlabelled), len(toxic)
    is_toxic = np.arange(n) < n_toxic
    weights, bias = np.zeros(len(vocabulary)), start
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], n) + bias, -30, 30)))
        as_clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        slope = np.where(is_toxic, -prior * p / n_toxic, p / len(unlabelled))
        if clean_risk < 0:
            slope = -slope
        else:
            slope += np.where(is_toxic, prior * (p - 1) / n_toxic, 0)
        gradient = np.append(np.bincount(column, slope[row], len(vocabulary)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-4)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0)
    return Model({w: float(weights[i]) for w, i in vocabulary.items() if weights[i]}, float(bias))


def _share(key: str, share: float) -> Column:
    """True for about ``share`` of the keys, always the same ones, however small the share is."""
    number = F.xxhash64(F.lit("fit"), F.col(quoted(key))).bitwiseAND(F.lit(2**63 - 1))
    return number < F.lit(min(int(share * 2**63), 2**63 - 1))


def _feature_counts(texts: DataFrame) -> DataFrame:
    """``feature`` and ``n``, the number of texts ``t`` that have it."""

    def run(values: list[str]) -> list:
        counts = Counter(w for x in values for w in features(x))
        return [[[{"feature": w, "n": n} for w, n in counts.items()]] + [[]] * (len(values) - 1)]

    found = map_texts(texts, "t", run, "found array<struct<feature: string, n: long>>", keep=[])
    return found.select(F.inline("found")).groupBy("feature").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
    fit_toxic: int = FIT_TOXIC, fit_unlabelled: int = FIT_UNLABELLED,
) -> Model:
    """Fit a model on ``docs``, some of which ``labels`` confirms as toxic (1).

    The class prior is the toxic share of all labels with a value.  The texts to fit
    on are a random sample bounded by ``fit_toxic`` and ``fit_unlabelled``; of these, only
    the features that tell toxic texts apart reach the driver.  Keys labelled both ways count as toxic.
    """
    marks = labels.where(F.col(quoted(toxic)).isNotNull() & F.col(quoted(key)).isNotNull())
    marks = marks.groupBy(F.col(quoted(key)).alias("k")).agg(F.max(F.col(quoted(toxic)).cast("int")).alias("y"))
    total, positive = marks.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    rows = docs.count()
    if not total or not rows:
        return Model({}, float(np.log(0.05 / 0.95)))
    some = marks.where((F.col("y") == 1) & _share("k", min(1, fit_toxic / max(1, positive)))).select("k")
    plain = docs.select(F.col(quoted(key)).alias("k"), F.col(quoted(text)).alias("t"))
    confirmed = plain.join(F.broadcast(some), "k", "left_semi")  # at most about fit_toxic keys
    unlabelled = plain.where(_share("k", min(1, fit_unlabelled / rows)))

    expected = F.coalesce("others", F.lit(0)) + 1
    expected = expected * (confirmed.count() / (unlabelled.count() + 1))
    others = _feature_counts(unlabelled).withColumnRenamed("n", "others")
    counts = _feature_counts(confirmed).where(F.col("n") >= LEAST_TEXTS).join(others, "feature", "left")
    counts = counts.where(F.col("n") - expected > LEAST_DEVIATIONS * F.sqrt(expected))
    telling = frozenset(r["feature"] for r in counts.collect())
    found = lambda texts: [[list(telling & features(x)) for x in texts]]
    gather = lambda df: [set(r[0]) for r in map_texts(df, "t", found, "found array<string>", keep=[]).collect()]
    return fit(gather(confirmed), gather(unlabelled), positive / total)


def score(docs: DataFrame, model: Model, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; NULL counts as an empty text."""
    return map_texts(docs, text, lambda texts: [model.score(texts)], "score double", keep)


def without_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; NULL counts as an empty text."""
    row = F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row")
    scored = score(docs.select(row, F.col(quoted(text)).alias("t")), model, "t", keep=["row"])
    return scored.where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, from labels outside a held-out fifth."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = train(docs.where(fold != 0), labels.where(fold != 0))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
