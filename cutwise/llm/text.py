"""Words, structure statistics and labelled samples shared by the text operators."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-Z]")
DIGITS = re.compile(r"[0-9]")

#: Learning never sees the documents of one of these folds, so they can test what was learnt.
FOLDS = 5

STRUCTURE = (
    "length", "symbols", "capitals", "digits", "exclamations", "punctuated words",
    "different words", "commonest word", "word length", "repeated lines", "empty",
)


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents kept apart from learning (false for a null id)."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def structure(text: str, words: Counter, n_words: int) -> np.ndarray:
    """The STRUCTURE statistics of a text, each between 0 and about 1."""
    if not n_words:
        return np.array([0.0] * (len(STRUCTURE) - 1) + [1.0])
    n_chars = len(text)
    lines = [x for x in text.split("\n") if x.strip()]
    return np.array([
        min(1.0, np.log1p(n_words) / 12),
        len(SYMBOLS.findall(text)) / n_chars * 5,
        len(CAPITALS.findall(text)) / n_chars,
        len(DIGITS.findall(text)) / n_chars * 5,
        min(1.0, text.count("!") / n_words),
        (text.count(".") + text.count(",")) / n_words,
        len(words) / n_words,
        max(words.values()) / n_words,
        min(1.0, n_chars / n_words / 20),
        1 - len(set(lines)) / len(lines),
        0.0,
    ])


def hashed(words: Counter, width: int) -> np.ndarray:
    """The slot of each different word in a table of ``width`` (a power of two) slots."""
    mask = width - 1
    return np.fromiter((crc32(w.encode("utf-8", "replace")) & mask for w in words), np.int64, len(words))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column, per_class: int,
                    classes: tuple, columns: tuple[str, ...] = ("text",), max_chars: int = 20_000) -> DataFrame:
    """Rows (doc_id, *columns, y) to learn from: at most ``per_class`` documents of each class.

    Held-out documents and rows without a label are left out. Documents over
    ``max_chars`` are never sampled, which bounds the sample's size; this affects
    learning only. The choice depends on the ids alone, so reruns learn the same.
    """
    known = (
        labels.select("doc_id", label.alias("y"))
        .where(F.col("doc_id").isNotNull() & F.col("y").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id").agg(F.min("y").alias("y"))
    )
    picked = None
    for value in classes:
        some = known.where(F.col("y") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    return (
        documents.select("doc_id", *columns)
        .where(F.length("text").between(1, max_chars))
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", *columns, "y")
    )
