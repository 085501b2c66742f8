"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line's MinHash signature is the few smallest hashes of its character shingles.
Lines that share a run of consecutive values (a band) become candidates; a run
moves along when a value is inserted before it, so similar lines share one with
high probability. Candidates are confirmed by the exact Jaccard similarity of
their shingle sets and joined into components, of which the first line stays.
Everything is DataFrame operations: no Python runs on the executors.

Lines are identified by a 64-bit hash of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.links import link_buckets, stored
from cutwise.session import checkpoint_dir


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def line_key(line: Column) -> Column:
    """Identity of a line; null for lines of white space, which are never repeats."""
    return F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line))


def shingle_hashes(line: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` characters of the lower-cased line; one hash if it is shorter.

    In UTF-16 every character takes two bytes, so a run is cut out in constant time. The
    encoded line is a lambda's argument, as otherwise it would be encoded for every run.
    """
    def cut(coded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(coded) - (2 * size - 1)), F.lit(2))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(coded, i, F.lit(2 * size))))

    return F.transform(F.array(F.encode(F.lower(line), "UTF-16BE")), cut)[0]


def bands(smallest: Column, run: int) -> Column:
    """Keys of the runs of ``run`` neighbours among the smallest hashes of a set."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(smallest) - (run - 1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(smallest, i, F.lit(run)))))


def similar_lines(documents: DataFrame, similarity: float, shingle: int, run: int, n_bands: int) -> DataFrame:
    """(id, component) of the line keys that have a similar line of other text."""
    lines = documents.select(F.explode(lines_of(F.col("text"))).alias("line"))
    keyed = lines.select(line_key(F.col("line")).alias("id"), "line").where("id is not null")
    signed = (
        documents.select(F.explode(F.transform(
            lines_of(F.col("text")),
            lambda x: F.struct(line_key(x).alias("id"), shingle_hashes(x, shingle).alias("hashes")))).alias("l"))
        .where("l.id is not null")
        .select("l.id", F.slice(F.sort_array(F.array_distinct("l.hashes")), 1, n_bands + run - 1).alias("smallest"))
        .dropDuplicates(["id"])
    )
    members = stored(signed.select(F.explode(bands(F.col("smallest"), run)).alias("key"), "id"))
    texts = None

    def verify(pairs: DataFrame) -> DataFrame:
        nonlocal texts
        pairs = stored(pairs)
        if texts is None:  # the first pairs name every line of a shared bucket, so later ones find theirs too
            needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            texts = stored(keyed.join(needed.hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"]))
        both = (
            pairs.join(texts.withColumnsRenamed({"id": "a", "line": "line_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "line": "line_b"}), "b")
        )
        # Generated columns are computed once; a plain column would be again for each use in the filter.
        sets = both.select("a", "b", F.explode(F.array(F.struct(*(
            F.array_distinct(shingle_hashes(F.col(f"line_{x}"), shingle)).alias(x) for x in "ab")))).alias("set"))
        shared, total = F.size(F.array_intersect("set.a", "set.b")), F.size("set.a") + F.size("set.b")
        return sets.where(shared * (1 + similarity) >= similarity * total - 1e-9).select("a", "b")

    def finer(rows: DataFrame) -> DataFrame:
        """Bands of the largest hashes, which say nothing of the smallest ones that made the bucket."""
        lines = texts.join(rows.select("id").distinct(), "id", "left_semi")
        largest = F.slice(F.sort_array(F.array_distinct(shingle_hashes(F.col("line"), shingle)), asc=False), 1, n_bands + run - 1)
        return rows.join(lines.select("id", F.explode(bands(largest, max(1, run - 1))).alias("finer")), "id")

    return link_buckets(members, verify=verify, finer=finer)


def repeated_lines(documents: DataFrame, similarity: float = 0.8, shingle: int = 8,
                   run: int = 3, n_bands: int = 8) -> DataFrame:
    """One row for every line to remove: doc_id, line_no (from 0), kept_doc_id, kept_line_no.

    The kept line is the first (by doc_id, then position) of the lines that are equal or
    linked by similarity. Null and empty texts and blank lines have no repeats. Null ids
    come first. If a doc_id repeats, its rows are taken for one document with equal lines
    at equal places. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    places = (
        documents.select("doc_id", F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("line_no", "id"))
        .where("id is not null")
    )
    firsts = places.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).checkpoint()
    alike = firsts.join(similar_lines(documents, similarity, shingle, run, n_bands), "id")
    merged = alike.join(alike.groupBy("component").agg(F.min("first").alias("kept")), "component").select("id", "kept")
    kept = (
        firsts.join(merged, "id", "left")
        .select("id", F.coalesce("kept", "first").alias("kept"), "n", (F.col("kept") != F.col("first")).alias("moved"))
        .where("n > 1 or moved").select("id", "kept")
    )
    return (
        places.join(kept, "id")
        .where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("kept")))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def drop_repeated_lines(documents: DataFrame, **parameters: float) -> DataFrame:
    """The documents without their repeated lines, with all their columns.

    A document may end up empty. ``n_chars``, where present, is brought up to date.
    Null and empty texts stay as they are, and so do rows with a null doc_id. Rows that
    repeat a doc_id lose the same lines. Documents of any length are treated alike.
    """
    removed = repeated_lines(documents, **parameters).where("doc_id is not null")
    removed = removed.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos"))
    # Packed into one column, the documents' own names cannot clash with those of the lines.
    packed = documents.select(F.struct(*documents.columns).alias("document"))
    texts = packed.join(removed, F.col("document")["doc_id"] == F.col("doc_id"), "left")
    own = {c: F.col("document")[c] for c in documents.columns}
    text, gone = own["text"], F.col("line_nos")
    # The places that stay are found by hashing, so a long document costs no more than its length.
    rest = F.transform(
        F.array(F.struct(lines_of(text).alias("lines"), F.array_sort(F.array_except(
            F.sequence(F.lit(0), F.size(lines_of(text)) - 1), gone)).alias("places"))),
        lambda x: F.array_join(F.transform(x["places"], lambda i: F.get(x["lines"], i)), "\n"))[0]
    new = F.when(gone.isNull() | text.isNull(), text).otherwise(rest)
    out = texts.select(*((new if c == "text" else value).alias(c) for c, value in own.items()))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out
