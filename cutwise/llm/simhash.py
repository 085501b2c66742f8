"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most ``max_bits`` bits are linked. The
bits are cut into three blocks more than bits may differ, so linked fingerprints
agree in some three blocks. Each is indexed once for every choice of three; an
equality join finds every link, and the full distance is then tested.

For distances with more choices than bits, the bits are cut into so few segments that
two linked fingerprints differ by at most one bit in some segment. A segment is indexed
once for every bit left out, as two that differ by at most one bit share such a variant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.links import link_buckets
from cutwise.session import checkpoint_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in over half of the shingles' hashes, as a signed 64-bit number."""
    words = WORD.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(begins[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(n, 8)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 65_536):  # bounds the memory of very long texts
        counts += np.unpackbits(hashes[start:start + 65_536], axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a long."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "fingerprint": np.array([fingerprint(t, shingle) for t in batch["text"]], np.int64)})

    return documents.select("doc_id", "text").mapInPandas(make, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and end of the fewest segments of which one differs by at most one bit."""
    n = max_bits // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return list(zip(edges, edges[1:]))


def bit_mask(bits: int) -> Column:
    """The unsigned number as a long with the same bits."""
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def block_choices(max_bits: int) -> list[list[int]]:
    """The bits of every choice of three blocks; none where segments serve better.

    A single segment, for less than two bits, tells fingerprints apart well enough.
    """
    n = max_bits + 3
    if max_bits < 2 or comb(n, 3) > BITS:
        return []
    blocks = [list(range(BITS * i // n, BITS * (i + 1) // n)) for i in range(n)]
    return [sum(chosen, []) for chosen in combinations(blocks, 3)]


def mask_of(places: list[int]) -> Column:
    return bit_mask(sum(1 << place for place in places))


def segment_variants(fingerprint: Column, max_bits: int) -> Column:
    """One key for each choice of three blocks, or for each bit left out of its segment.

    The lowest six bits are the number of the choice, or the place of the bit.
    """
    keys = [F.shiftleft(F.xxhash64(fingerprint.bitwiseAND(mask_of(chosen))), 6) + F.lit(i)
            for i, chosen in enumerate(block_choices(max_bits))]
    if keys:
        return F.array(*keys)
    for low, high in segments(max_bits):
        mask = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(bit_mask(mask))
        for bit in range(high - low):
            rest = segment.bitwiseAND(bit_mask(mask & ~(1 << bit)))
            keys.append(F.xxhash64(F.lit(low + bit), rest) if high - low > 56 else F.shiftleft(rest, 6) + F.lit(low + bit))
    return F.array(*keys)


def variant_side(key: Column, fingerprint: Column, max_bits: int) -> Column:
    """The value of the bit that the key leaves out, or 2 for the first bit of a segment and for blocks.

    Equal segments share the variants of all their bits, but need to meet in one only, the
    first. In any other, only fingerprints that differ in the bit left out have to meet.
    """
    if max_bits < 2 or block_choices(max_bits):
        return F.lit(2)
    place = key.bitwiseAND(bit_mask(BITS - 1)).cast("int")
    value = F.when(fingerprint.bitwiseAND(F.call_function("shiftleft", bit_mask(1), place)) == 0, 0).otherwise(1)
    return F.when(place.isin([low for low, _ in segments(max_bits)]), 2).otherwise(value)


def outer_parts(key: Column, fingerprint: Column, max_bits: int) -> Column:
    """Keys of the parts into which the bits outside the key's blocks or segment are cut.

    There is one part more than bits that may differ, so linked fingerprints agree in one.
    """
    if max_bits < 2:  # a single segment leaves no bits outside
        return F.array(bit_mask(0))
    place, found = key.bitwiseAND(bit_mask(BITS - 1)), None
    if choices := block_choices(max_bits):
        outside = [[bit for bit in range(BITS) if bit not in chosen] for chosen in choices]
        masks = F.array(*(F.array(*(mask_of(bits[i::max_bits + 1]) for i in range(max_bits + 1))) for bits in outside))
        return F.transform(F.get(masks, place.cast("int")), lambda mask, i: F.xxhash64(i, fingerprint.bitwiseAND(mask)))
    for low, high in segments(max_bits):
        width = BITS - (high - low)
        above = F.shiftleft(F.shiftrightunsigned(fingerprint, high), low) if high < BITS else bit_mask(0)
        outside = above.bitwiseOR(fingerprint.bitwiseAND(bit_mask((1 << low) - 1)))
        edges = [width * i // (max_bits + 1) for i in range(max_bits + 2)]
        parts = F.array(*(
            F.shiftleft(F.shiftrightunsigned(outside, a).bitwiseAND(bit_mask((1 << (b - a)) - 1)), 6) + F.lit(i)
            for i, (a, b) in enumerate(zip(edges, edges[1:]))))
        found = F.when(place < high, parts) if found is None else found.when(place < high, parts)
    return found


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document itself
    included. Texts without words have fingerprint zero and are linked like any other.
    Rows with a null doc_id get the smallest other id of their group, if there is one.
    Repeated rows give repeated results; other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    texts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    # Each row becomes very many; spread them before, as they are too small to be dealt to many tasks by their size.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = texts.repartition(tasks, "fingerprint").select(F.explode(segment_variants(F.col("fingerprint"), max_bits)).alias("key"), F.col("fingerprint").alias("id"))
    parts = link_buckets(
        members, near=lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits,
        finer=lambda rows: rows.withColumn("finer", F.explode(outer_parts(F.col("key"), F.col("id"), max_bits))),
        side=lambda key, fingerprint: variant_side(key, fingerprint, max_bits))
    named = texts.join(parts, texts["fingerprint"] == parts["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one of each group of near-duplicates, with all their columns.

    The smallest doc_id of a group stays; rows with a null doc_id stay.
    """
    groups = near_duplicates(documents, shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
