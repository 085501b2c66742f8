"""Mixing a corpus to target weights with soft domain membership.

A classifier learnt from the labelled table gives each document a probability
for every domain. Each document then gets a rate (how often to take it) such
that the expected words per domain meet the targets. The rates solve a least
squares problem under non-negativity by projected gradient: they start at one
and move against the domains' excess, so they stay near one where they can.
All gradients so far add up to one direction, and a document's rate is one less
its probabilities times that direction, projected to zero or more. So no rate is
stored between steps, and a step needs only small sums over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.text import STRUCTURE, WORD, labelled_sample, structure
from cutwise.session import checkpoint_dir

DOMAINS = ("clean", "toxic", "poor")


def domain_of(toxic: str = "toxic", quality: str = "quality") -> Column:
    """Domain number of a labelled row; null without a quality label."""
    return F.when(F.col(quality) == 0, 2).when(F.col(quality).isNotNull(), F.when(F.col(toxic) == 1, 1).otherwise(0))


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on structure statistics and the presence of telling words."""

    words: dict[str, int]
    weights: np.ndarray

    def posteriors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word counts, and the domains' probabilities per text."""
        x, sizes = np.zeros((len(texts), len(self.weights))), np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            found = WORD.findall((text or "").lower())
            words = Counter(found)
            sizes[row] = len(found)
            x[row, :len(STRUCTURE)] = structure(text or "", words, len(found))
            x[row, len(STRUCTURE)] = 1
            x[row, [self.words[w] for w in words.keys() & self.words.keys()]] = 1
        return sizes, softmax(x @ self.weights)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_domains(rows: list[tuple[str, int]], steps: int = 300, rate: float = 0.3) -> DomainModel:
    """Choose words much commoner in one domain than elsewhere, then fit by gradient descent."""
    first = len(STRUCTURE) + 1
    totals, used = Counter(y for _, y in rows), [Counter() for _ in DOMAINS]
    for text, y in rows:
        used[y].update(set(WORD.findall(text.lower())))
    telling = sorted({
        w for d, counts in enumerate(used) for w, k in counts.items()
        if k >= max(3, 0.02 * totals[d])
        and k / totals[d] > 8 * (sum(c[w] for c in used) - k) / max(1, len(rows) - totals[d])})
    model = DomainModel({w: first + i for i, w in enumerate(telling)}, np.zeros((first + len(telling), len(DOMAINS))))
    if not rows:
        return model
    x = np.zeros((len(rows), len(model.weights)))
    for row, (text, _) in enumerate(rows):
        words = Counter(found := WORD.findall(text.lower()))
        x[row, :first] = [*structure(text, words, len(found)), 1]
        x[row, [model.words[w] for w in words.keys() & model.words.keys()]] = 1
    y = np.eye(len(DOMAINS))[[d for _, d in rows]]
    weights, seen = model.weights, np.full(model.weights.shape, 1e-6)
    for _ in range(steps):
        step = x.T @ (softmax(x @ weights) - y) / len(rows) + 1e-5 * weights
        seen += step ** 2
        weights = weights - rate * step / np.sqrt(seen)
    return DomainModel(model.words, weights)


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1_500) -> DomainModel:
    """Learn the domains from at most ``per_class`` labelled documents of each."""
    sample = labelled_sample(documents, labels, domain_of(), per_class, tuple(range(len(DOMAINS)))).toPandas()
    sample = sample.sort_values("doc_id")
    return fit_domains(list(zip(sample["text"], sample["y"].astype(int))))


@dataclass(frozen=True)
class Rates:
    """The sum of all gradient steps; applying it to a document gives its rate."""

    model: DomainModel
    direction: tuple[float, ...]

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - posteriors @ np.array(self.direction))


def fit_rates(documents: DataFrame, model: DomainModel, weights: dict[str, float],
              headroom: float = 1.05, pull: float = 1e-3) -> Rates:
    """Fit the documents' rates to the target ``weights`` of the domains.

    The mixture's size is set so that the largest domain is taken ``headroom`` times.
    A domain without documents is left out. If no rates reach the targets, the result is
    the closest mixture that does not need extreme rates; a larger ``pull`` keeps them nearer
    to one, so that a domain with hardly any documents does not push out those of others.
    """
    checkpoint_dir(documents.sparkSession)

    @F.pandas_udf("struct<n: long, p: array<double>>")
    def member(text: pd.Series) -> pd.DataFrame:
        sizes, found = model.posteriors(list(text))
        return pd.DataFrame({"n": sizes, "p": list(found)})

    known = documents.select(member("text").alias("m")).select("m.n", "m.p").where("n > 0").checkpoint()
    domains = range(len(DOMAINS))

    def measure(direction: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = [F.col("p")[d] for d in domains]
        rate = F.greatest(F.lit(0.0), 1 - sum(x * F.lit(float(v)) for x, v in zip(p, direction)))
        taken, free = F.col("n") * rate, F.when(rate > 0, F.col("n")).otherwise(0)
        row = known.agg(F.sum(taken * rate), *(F.sum(taken * x) for x in p), *(F.sum(free * x * y) for x in p for y in p)).first()
        sums = np.array([x or 0.0 for x in row])
        return sums[0], sums[1:len(DOMAINS) + 1], sums[len(DOMAINS) + 1:].reshape(len(DOMAINS), -1)

    return Rates(model, descend(measure, np.array([weights[d] for d in DOMAINS], float), headroom, pull=pull))


def descend(measure: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], weights: np.ndarray,
            headroom: float = 1.05, tolerance: float = 1e-4, pull: float = 1e-5) -> tuple[float, ...]:
    """The direction whose rates bring the words per domain closest to the target weights.

    ``measure`` gives, for a direction, the sum of words times squared rates, the words per
    domain, and the domains' overlap in documents with a rate above zero. Steps are scaled by
    that overlap and shortened until they gain, so they always end at the least squares solution.
    ``pull`` weighs the rates' distance from one against the distance from the targets, which
    keeps rates finite where no mixture of the documents meets the targets.
    """
    direction = np.zeros(len(weights))
    squares, now, overlap = measure(direction)
    total, main, share = now.sum(), int(now.argmax()), weights / weights.sum()
    if not total:
        return tuple(direction.tolist())
    target = share * headroom * now[main] / max(share[main], 1e-9)
    target = np.where(now < 1e-6 * total, now, target)
    ridge = pull * target.sum()

    def cost(squares: float, at: np.ndarray) -> float:
        return squares / 2 + target @ at + ridge * (at @ at) / 2

    while np.abs(slope := now - target - ridge * direction).max() > tolerance * target.sum():
        step = np.linalg.solve(overlap + ridge * np.eye(len(weights)), slope)
        length, before = 1.0, cost(squares, direction)
        while True:
            squares, now, overlap = measure(direction + length * step)
            if cost(squares, direction + length * step) <= before - 1e-4 * length * (slope @ step):
                break
            length /= 2
            if length < 1e-9:  # rounding errors are all that is left
                return tuple(direction.tolist())
        direction = direction + length * step
    return tuple(direction.tolist())


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole copies to take: the rate rounded up or down at random, fixed by the document's id."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), doc_id), F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + draw).cast("int")


def mix(documents: DataFrame, rates: Rates) -> DataFrame:
    """One row per document: doc_id, n_words, one probability per domain, rate, copies.

    Null and empty texts weigh nothing and keep the rate that their structure gives.
    Repeated rows give repeated results; other columns of ``documents`` are ignored.
    """
    model = rates.model

    @F.pandas_udf("struct<n: long, p: array<double>, rate: double>")
    def member(text: pd.Series) -> pd.DataFrame:
        sizes, found = model.posteriors(list(text))
        return pd.DataFrame({"n": sizes, "p": list(found), "rate": rates.of(found)})

    found = documents.select("doc_id", member("text").alias("m"))
    return found.select(
        "doc_id", F.col("m.n").alias("n_words"), *(F.col("m.p")[d].alias(f"p_{name}") for d, name in enumerate(DOMAINS)),
        F.col("m.rate").alias("rate"), copies(F.col("m.rate"), F.col("doc_id")).alias("copies"))


def take_mixture(documents: DataFrame, rates: Rates) -> DataFrame:
    """The mixture itself: every document as often as its ``copies`` say, with all its columns.

    Null and empty texts are taken by the rate that their structure gives. Rows that repeat
    a doc_id with equal text are taken equally often. Texts of any length are read whole.
    """
    @F.pandas_udf("double")
    def rate(text: pd.Series) -> pd.Series:
        return pd.Series(rates.of(rates.model.posteriors(list(text))[1]))

    times = copies(rate(documents["text"]), documents["doc_id"])
    # Packed into one column, the documents' own names cannot clash with the copy's number.
    packed = documents.select(F.struct(*documents.columns).alias("document"), times.alias("times")).where("times >= 1")
    taken = packed.select("document", F.explode(F.sequence(F.lit(1), "times")))
    return taken.select(*(F.col("document")[c].alias(c) for c in documents.columns))
