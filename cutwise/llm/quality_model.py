"""Quality scores from a factorisation machine.

A document is a sparse vector of hashed words, structure statistics and its
recorded length. The model gives every feature a weight and a short factor;
the factors' products weigh every pair of features. All pairs together cost
linear time, since the sum over pairs of <v_i, v_j> x_i x_j equals half of
|sum v_i x_i|^2 - sum |v_i x_i|^2.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.llm.text import STRUCTURE, WORD, hashed, held_out, labelled_sample, structure

WIDTH = 1 << 16


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        """Log odds of a good document, in time linear in its features."""
        spread = self.factors[slots] * values[:, None]
        pairs = 0.5 * (np.square(spread.sum(0)) - np.square(spread).sum(0)).sum()
        return float(self.bias + self.weights[slots] @ values + pairs)


def features(text: str | None, recorded_length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values: word counts scaled to length one, then structure and metadata."""
    text = text or ""
    found = WORD.findall(text.lower())
    words = Counter(found)
    counts = 1 + np.log(np.fromiter(words.values(), float, len(words)))
    known = recorded_length is not None and recorded_length >= 0
    metadata = [min(1.0, np.log1p(recorded_length) / 15) if known else 0.0, 0.0 if known else 1.0]
    extra = WIDTH + np.arange(len(STRUCTURE) + len(metadata))
    return (
        np.concatenate([hashed(words, WIDTH), extra]),
        np.concatenate([counts / max(1.0, np.sqrt(np.square(counts).sum())), structure(text, words, len(found)), metadata]),
    )


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Mini-batch gradient descent with a step size per feature; both classes weigh the same."""
    size = WIDTH + len(STRUCTURE) + 2
    rng = np.random.default_rng(seed)
    table = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.01, (size, rank))])
    seen, bias, bias_seen = np.full(table.shape, 1e-6), 0.0, 1e-6
    share = np.mean([r[2] for r in rows]) if rows else 0.5
    weight = 0.5 / np.clip([1 - share, share], 0.02, 1)
    for _ in range(epochs if rows else 0):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), 64):
            batch = [rows[i] for i in order[start:start + 64]]
            slots = np.concatenate([r[0] for r in batch])
            x = np.concatenate([r[1] for r in batch])[:, None]
            begins = np.cumsum([0] + [len(r[0]) for r in batch[:-1]])
            row = np.repeat(np.arange(len(batch)), [len(r[0]) for r in batch])
            spread = table[slots] * x
            total = np.add.reduceat(spread, begins, axis=0)
            squares = np.add.reduceat(np.square(spread[:, 1:]), begins, axis=0)
            margin = bias + total[:, 0] + 0.5 * (np.square(total[:, 1:]) - squares).sum(1)
            y = np.array([r[2] for r in batch])
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * weight[y]
            push = np.hstack([x, x * (total[row, 1:] - spread[:, 1:])]) * error[row, None]
            used, where = np.unique(slots, return_inverse=True)
            step = np.stack([np.bincount(where, push[:, k], len(used)) for k in range(rank + 1)], axis=1)
            step = step / len(batch) + decay * table[used]
            seen[used] += np.square(step)
            table[used] -= rate * step / np.sqrt(seen[used])
            bias_seen += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(bias_seen)
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def train(documents: DataFrame, labels: DataFrame, per_class: int = 3_000) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most ``per_class`` documents of each class.

    Features are made on the executors; the driver fits on that bounded sample.
    Without labelled documents every score is one half.
    """
    sample = labelled_sample(
        with_recorded_length(documents), labels, F.col("quality").cast("int"), per_class, (0, 1), ("text", "recorded"))

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [features(*row) for row in zip(batch["text"], batch["recorded"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "slots": [m[0] for m in made], "x": [m[1] for m in made], "y": batch["y"]})

    made = sample.mapInPandas(make, "doc_id long, slots array<long>, x array<double>, y int").toPandas()
    made = made.sort_values("doc_id")
    return fit([(np.asarray(s), np.asarray(x), y) for s, x, y in zip(made["slots"], made["x"], made["y"])])


def with_recorded_length(documents: DataFrame) -> DataFrame:
    """(doc_id, text, recorded): the metadata column n_chars, -1 where it is missing."""
    recorded = F.col("n_chars").cast("double") if "n_chars" in documents.columns else F.lit(None)
    return documents.select("doc_id", "text", F.coalesce(recorded, F.lit(-1.0)).alias("recorded"))


def score_quality(documents: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted.

    Null and empty texts are scored like any other, as texts without words.
    Repeated rows give repeated results; other columns of ``documents`` are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            margins = np.array([model.margin(*features(*row)) for row in zip(batch["text"], batch["recorded"])])
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "score": scores,
                "predicted": (scores >= threshold).astype("int32")})

    return (
        with_recorded_length(documents).withColumn("held_out", held_out("doc_id"))
        .mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")
    )
