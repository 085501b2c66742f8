"""Toxicity from compression lengths under two zstandard dictionaries.

One dictionary holds the words that only toxic documents say, one is trained on
ordinary text. A window (one word with its surrounding blanks) that compresses much
better with the first was seen in toxic documents before. Before compression
each byte is written as a fixed code of four bytes: lengths come in whole
bytes, and this makes each character's share of them large enough to compare.

How telling a pair of lengths is gets calibrated on labelled documents that the
dictionaries have not seen. A document's score rests on its most telling windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.llm.text import WORD, held_out, labelled_sample

CODES = np.random.RandomState(7).randint(0, 256, (256, 4)).astype(np.uint8)
#: Lengths known per worker before its memory of them starts anew.
MEMORY = 500_000
LONGEST = 40


def widened(text: bytes) -> bytes:
    return CODES[np.frombuffer(text, np.uint8)].tobytes()


@dataclass
class CompressionModel:
    """Two dictionaries and the calibration of the lengths they give."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int, int], float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def lengths(self, word: str) -> tuple[int, int, int]:
        """Size of the window and its compressed lengths (toxic, ordinary), the same for equal words."""
        if not hasattr(self, "_known"):
            settings = zstandard.ZstdCompressionParameters.from_level(
                12, window_log=18, min_match=4, write_content_size=0, write_dict_id=0,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            self._known, self._pair = {}, []
            for content in (self.toxic, self.ordinary):
                trained = zstandard.ZstdCompressionDict(content)
                trained.precompute_compress(compression_params=settings)
                self._pair.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
        if (found := self._known.get(word)) is None:
            if len(self._known) >= MEMORY:
                self._known.clear()
            text = word.encode("utf-8", "replace")
            window = widened(b" " + text + b" ")
            found = (min(len(text), LONGEST), *(min(len(c.compress(window)), 4 * LONGEST) for c in self._pair))
            if len(text) <= LONGEST:
                self._known[word] = found
        return found

    def telling(self, words: Iterable[str]) -> float:
        """Sum of the three strongest kinds of evidence among a document's different words."""
        found = {k for w in words if (k := self.lengths(w)) in self.evidence}
        return sum(sorted((self.evidence[k] for k in found), reverse=True)[:3])

    def score(self, words: Iterable[str]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.telling(words) + self.offset, -30, 30))))


def different_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def fit(rows: list[tuple[set[str], int]], toxic_size: int = 262_144, ordinary_size: int = 65_536,
        least_documents: int = 3, telling_odds: float = 20.0) -> CompressionModel | None:
    """Train on two thirds of the rows, calibrate on the rest; None if there is too little text.

    The toxic dictionary holds the words that ``least_documents`` toxic documents use and
    ordinary ones hardly do. This is a count and not a share, so that the toxic language of
    a small group gets in too; the commonest words stay if they exceed ``toxic_size`` bytes. A pair of lengths counts as evidence if it is
    ``telling_odds`` times as common in toxic documents.
    """
    train, rest = [r for i, r in enumerate(rows) if i % 3], [r for i, r in enumerate(rows) if not i % 3]
    n = Counter(y for _, y in train)
    used = [Counter(w for words, y in train if y == label for w in words) for label in (0, 1)]
    typical = {
        w for w, k in used[1].items()
        if k >= least_documents and k * n[0] > telling_odds * used[0][w] * n[1]}
    if not typical:
        return None
    said = " ".join(sorted(typical, key=lambda w: (used[1][w], w)))
    toxic = widened(f" {said} ".encode("utf-8", "replace"))[-toxic_size:]
    samples = [widened((" " + " ".join(sorted(words)) + " ").encode("utf-8", "replace")) for words, y in train if y == 0 and words]
    try:
        ordinary = zstandard.train_dictionary(ordinary_size, samples, k=64, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on
        return None
    model = CompressionModel(toxic, ordinary)
    kinds = [({model.lengths(w) for w in words}, y) for words, y in rest]
    totals = Counter(y for _, y in kinds)
    seen = [Counter(k for found, y in kinds if y == label for k in found) for label in (0, 1)]
    for kind, n in seen[1].items():
        odds = np.log((n + 0.1) / (totals[1] + 1)) - np.log((seen[0][kind] + 0.1) / (totals[0] + 1))
        if odds > np.log(telling_odds) and n >= 2:
            model.evidence[kind] = float(odds)
    told = np.array([sum(sorted((model.evidence[k] for k in found if k in model.evidence), reverse=True)[:3]) for found, _ in kinds])
    model.slope, model.offset = logistic(told, np.array([y for _, y in kinds], float))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled values, by Newton's method."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w = w - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), design.T @ (p - y) + ridge * w)
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, per_class: int = 3_000) -> CompressionModel | None:
    """Learn ``labels.toxic`` from at most ``per_class`` documents of each class."""
    sample = labelled_sample(documents, labels, F.col("toxic").cast("int"), per_class, (0, 1)).toPandas()
    sample = sample.sort_values("doc_id")
    model = fit([(different_words(t), int(y)) for t, y in zip(sample["text"], sample["y"])])
    if model:  # the sample holds more toxic documents than the corpus does
        toxic = F.sum(F.col("toxic").cast("int"))
        row = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).agg(toxic, F.count("toxic") - toxic).first()
        ratio = (sample["y"] == 1).sum() / (sample["y"] == 0).sum()
        model.offset += float(np.log(row[0] / row[1] / ratio))
    return model


def score_toxicity(documents: DataFrame, model: CompressionModel | None, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted.

    Null and empty texts have no window and get the score of a text without evidence.
    Without a model (too few labelled documents) nothing is toxic. Repeated rows give
    repeated results; other columns of ``documents`` are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.score(different_words(t)) if model else 0.0 for t in batch["text"]], float)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "score": scores,
                "predicted": (scores >= threshold).astype("int32")})

    return (
        documents.select("doc_id", "text", held_out("doc_id").alias("held_out"))
        .mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")
    )
