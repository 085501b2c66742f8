"""Document quality rules with line labels from a conditional random field.

Fixed rules reject very short and very repetitive texts. For the others, a
linear-chain conditional random field marks every line as content or
boilerplate (Viterbi decoding of line statistics and label changes), and a
document stays if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.llm.text import STRUCTURE, SYMBOLS, WORD, labelled_sample, structure

N_FEATURES = len(STRUCTURE) + 1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineModel:
    """Two states, 0 boilerplate and 1 content: weights per line statistic, and per change of state."""

    emit: np.ndarray  # (2, N_FEATURES)
    change: np.ndarray  # (2, 2), from row to column

    def content_lines(self, lines: np.ndarray) -> np.ndarray:
        """The most probable labelling of a document's lines (Viterbi); ties count as content."""
        scores = (lines @ self.emit.T).tolist()
        (bb, bc), (cb, cc) = self.change.tolist()
        best_b, best_c = scores[0]
        back = []
        for b, c in scores[1:]:
            from_b, from_c = best_b + bb > best_c + cb, best_b + bc > best_c + cc
            back.append((0 if from_b else 1, 0 if from_c else 1))
            best_b, best_c = b + max(best_b + bb, best_c + cb), c + max(best_b + bc, best_c + cc)
        state = 0 if best_b > best_c else 1
        path = [state]
        for step in reversed(back):
            path.append(state := step[state])
        return np.array(path[::-1], bool)


def line_statistics(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and word counts of the lines that have a word."""
    rows, sizes, earlier = [], [], set()
    for line in text.split("\n"):
        if found := WORD.findall(line):
            row = structure(line, Counter(found), len(found))
            row[STRUCTURE.index("repeated lines")] = line in earlier
            earlier.add(line)
            rows.append(row)
            sizes.append(len(found))
    lines = np.array(rows).reshape(-1, len(STRUCTURE))
    return np.hstack([lines, np.ones((len(lines), 1))]), np.array(sizes, np.int64)


def fit(documents: list[tuple[np.ndarray, int]], n_sequences: int = 3_000, length: int = 12,
        steps: int = 150, rate: float = 0.3, seed: int = 1) -> LineModel:
    """Fit by gradient ascent on the conditional likelihood of labelled line sequences.

    Labels are known for documents, not lines. Training sequences are therefore spliced
    from runs of lines of good and bad documents, so that both states and the changes
    between them occur.
    """
    emit, change = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
    pools = [[x for x, y in documents if y == label and len(x)] for label in (0, 1)]
    if not all(pools):
        return LineModel(emit, change)
    rng = np.random.default_rng(seed)
    x, y = np.zeros((n_sequences, length, N_FEATURES)), np.zeros((n_sequences, length), np.int64)
    for i in range(n_sequences):
        at, label = 0, int(rng.integers(2))
        while at < length:
            lines = pools[label][rng.integers(len(pools[label]))]
            start = rng.integers(len(lines))
            run = lines[start:start + min(length - at, rng.integers(1, 9))]
            x[i, at:at + len(run)], y[i, at:at + len(run)] = run, label
            at, label = at + len(run), 1 - label if rng.random() < 0.5 else label
    marks = np.eye(2)[y]
    seen_emit, seen_change = np.full_like(emit, 1e-6), np.full_like(change, 1e-6)
    for _ in range(steps):
        scores = x @ emit.T
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = np.logaddexp.reduce(change + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        single = np.exp(forward + backward - total)
        pair = np.exp(
            forward[:, :-1, :, None] + change + (scores + backward)[:, 1:, None, :] - total[..., None]).sum((0, 1))
        up_emit = np.einsum("nts,ntf->sf", marks - single, x) / x.shape[0] - 1e-3 * emit
        up_change = (np.einsum("nts,ntr->sr", marks[:, :-1], marks[:, 1:]) - pair) / x.shape[0] - 1e-3 * change
        seen_emit += up_emit ** 2
        seen_change += up_change ** 2
        emit = emit + rate * up_emit / np.sqrt(seen_emit)
        change = change + rate * up_change / np.sqrt(seen_change)
    return LineModel(emit, change)


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1_500) -> LineModel:
    """Learn from at most ``per_class`` documents of each value of ``labels.quality``.

    Without labelled documents of both kinds every line counts as content.
    """
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "y": batch["y"],
                "lines": [line_statistics(t)[0].ravel() for t in batch["text"]]})

    sample = labelled_sample(documents, labels, F.col("quality").cast("int"), per_class, (0, 1))
    made = sample.mapInPandas(lines, "doc_id long, y int, lines array<double>").toPandas().sort_values("doc_id")
    return fit([(np.asarray(x).reshape(-1, N_FEATURES), y) for x, y in zip(made["lines"], made["y"])])


def repeated_window_words(words: list[str], width: int = 5) -> int:
    """Words that stand in a window of ``width`` words found more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, upto)
            upto = i + width
    return covered


def judge(text: str | None, model: LineModel, least_content: float) -> tuple:
    """The COUNTS, base_failed, the share of words in content lines, and kept."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = repeated_window_words(words)
    failed = n < 10 or 100 * repeated > 20 * n
    share = 0.0
    if n:
        statistics, sizes = line_statistics(text)
        share = float(sizes[model.content_lines(statistics)].sum() / n)
    return (
        n, sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
        failed, share, not failed and share >= least_content)


def apply_rules(documents: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the five COUNTS, base_failed, content_share, kept.

    Null and empty texts have no words and fail. Repeated rows give repeated
    results; other columns of ``documents`` are ignored.
    """
    names = (*COUNTS, "base_failed", "content_share", "kept")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([judge(t, model, least_content) for t in batch["text"]], columns=names)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    return documents.select("doc_id", "text").mapInPandas(
        apply, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, content_share double, kept boolean")


def keep_good(documents: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""
    @F.pandas_udf("boolean")
    def passes(text: pd.Series) -> pd.Series:
        return pd.Series([judge(t, model, least_content)[-1] for t in text], dtype=bool)

    return documents.where(passes(documents["text"]))
