"""Exact duplicates by polynomial fingerprints that are put together from pieces.

A text's normalised bytes are read as one number in base 256, modulo a prime. The
fingerprint of two joined pieces follows from theirs: shift the first by the length of
the second and add. So the pieces of a huge document are hashed by several tasks, and
a text has one fingerprint however it is cut. Texts with equal fingerprints are then
compared piece by piece; should different ones share a fingerprint, their digests
part them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.links import stored

#: 2**63 - 4569. Half of it, rounded down, is prime too, so powers of 256 repeat only after as many bytes.
MODULUS = 9223372036854771239
#: Documents with more characters are hashed and compared in pieces of this size.
PIECE = 1 << 20
#: ASCII white space; a run of it counts as one space.
SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Print:
    """The fingerprint of a piece: its value and number of bytes, and whether it begins or ends with a space."""

    value: int
    size: int
    opens: bool = False
    ends: bool = False


def normalised(text: str) -> bytes:
    """UTF-8 bytes with every run of white space as one space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


def piece_print(data: bytes, modulus: int = MODULUS) -> Print:
    """The fingerprint of normalised bytes."""
    return Print(int.from_bytes(data, "big") % modulus, len(data), data[:1] == b" ", data[-1:] == b" ")


def join_prints(left: Print, right: Print, modulus: int = MODULUS) -> Print:
    """The fingerprint of two pieces in a row; a run of spaces that was cut counts as one."""
    value, size = right.value, right.size
    if left.ends and right.opens:
        size -= 1
        value = (value - 32 * pow(256, size, modulus)) % modulus
    return Print(
        (left.value * pow(256, size, modulus) + value) % modulus, left.size + size,
        left.opens if left.size else right.opens, right.ends if right.size else left.ends)


def _columns(prints: list[Print]) -> dict[str, list]:
    return {name: [getattr(p, name) for p in prints] for name in ("value", "size", "opens", "ends")}


def fingerprints(documents: DataFrame, piece: int = PIECE, modulus: int = MODULUS) -> DataFrame:
    """(doc_id, value, size, text_sha256) for every row; ``size`` counts the normalised text's bytes."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, value long, size long, text_sha256 string"

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [normalised(t) for t in batch["text"]]
            made = _columns([piece_print(d, modulus) for d in data])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "value": made["value"], "size": made["size"],
                "text_sha256": [hashlib.sha256(d).hexdigest() for d in data]})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(**_columns([piece_print(normalised(t), modulus) for t in batch["text"]]))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        total = Print(0, 0)
        for r in rows.sort_values("place").itertuples():
            total = join_prints(total, Print(r.value, r.size, r.opens, r.ends), modulus)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64")[:1], "value": [total.value], "size": [total.size], "text_sha256": rows["text_sha256"][:1]})

    huge = F.length("text") > piece
    digest = F.sha2(F.regexp_replace("text", SPACES, " "), 256)
    pieces = (
        texts.where(huge).select("doc_id", digest.alias("text_sha256"), F.monotonically_increasing_id().alias("row"), "text")
        .select("doc_id", "text_sha256", "row", F.posexplode(cut("text", piece)).alias("place", "text"))
        .repartition("row", "place")
        .mapInPandas(parts, "doc_id long, text_sha256 string, row long, place int, value long, size long, opens boolean, ends boolean")
    )
    return texts.where(~huge).mapInPandas(whole, schema).unionByName(pieces.groupBy("row").applyInPandas(joined, schema))


def cut(text: str, piece: int) -> Column:
    """The pieces of a text column, in order; one empty piece for an empty text."""
    last = F.greatest(F.lit(0), F.floor((F.length(text) - 1) / piece)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col(text), i * piece + 1, F.lit(piece)))


def shared_by_different(documents: DataFrame, repeated: DataFrame, piece: int = PIECE, modulus: int = MODULUS) -> DataFrame:
    """The fingerprints (value, size) in ``repeated`` that texts with different bytes have.

    Texts meet piece by piece: the smallest and the largest piece at a place are equal only
    if all are. Each task compares its own first, so copies are not gathered.
    """
    @F.pandas_udf("value long, size long")
    def mark(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            total = Print(0, 0)
            for start in range(0, len(text), piece):
                total = join_prints(total, piece_print(normalised(text[start:start + piece]), modulus), modulus)
            found.append((total.value, total.size))
        return pd.DataFrame(found, columns=["value", "size"])

    text = F.coalesce("text", F.lit(""))
    marked = documents.select(text.alias("text"), mark(text).alias("mark")).select("text", "mark.value", "mark.size")
    pieces = (
        marked.join(repeated, ["value", "size"], "left_semi")
        .withColumn("text", F.regexp_replace("text", SPACES, " "))
        .select("value", "size", F.posexplode(cut("text", piece)).alias("place", "piece"))
    )
    compared = pieces.groupBy("value", "size", "place").agg(F.min("piece").alias("least"), F.max("piece").alias("most"))
    return compared.where("least <> most").select("value", "size").distinct()


def exact_duplicates(documents: DataFrame, piece: int = PIECE, modulus: int = MODULUS) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are after each run of ASCII white space became one space; a
    null text counts as empty. Of equal texts the smallest doc_id is kept. Rows that
    repeat both doc_id and text share its fate. A null doc_id is kept only
    if its group has no other id. Other columns are ignored.
    """
    marks = stored(fingerprints(documents, piece, modulus))
    repeated = stored(marks.groupBy("value", "size").count().where("count > 1").select("value", "size"))
    mixed = stored(shared_by_different(documents, repeated, piece, modulus).withColumn("mixed", F.lit(True)))
    classed = marks.join(mixed, ["value", "size"], "left").withColumn("apart", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(""))
    key = ["value", "size", "apart"]
    groups = classed.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return classed.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
