"""Exact duplicates, the manifest and whitening against plain computations on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutwise.llm import exact_dedup, manifest, whitening

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, value long, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies with other white space, nulls, repeats, a long text, columns with clashing names."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Ña", "lo", "mi"]) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [texts[3].replace(" ", "\n\t "), texts[3], None, "", " ", "\n \n", " a", "a", "a ", "word  \n" * 3000, "word " * 3000, texts[7] + "!"]
    made = [(n, t, [None, "web", "Web", "wéb"][min(3, n % 7)], "en" if n % 2 else None, n, 1, "x") for n, t in enumerate(texts)]
    return made + [(None, texts[0], "web", "en", 1, 1, "x"), (None, "alone", None, None, None, None, None), made[5], made[5]]


@pytest.mark.parametrize("piece, modulus", [(1 << 20, exact_dedup.MODULUS), (7, exact_dedup.MODULUS), (11, 13)])
def test_exact_duplicates(spark, rows, piece, modulus):
    """However the texts are cut, and even if most fingerprints collide."""
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r[0])
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, sha(text)) for i in ids]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), piece, modulus).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_joined_fingerprints_are_those_of_the_whole():
    text = "a  b \n c\t\td  " * 5
    whole = exact_dedup.piece_print(exact_dedup.normalised(text))
    for cut in range(len(text) + 1):
        left, right = (exact_dedup.piece_print(exact_dedup.normalised(t)) for t in (text[:cut], text[cut:]))
        assert exact_dedup.join_prints(left, right) == whole


def one_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and every node's siblings, computed on whole levels."""
    ways, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, p in enumerate(place):
            start = p - p % 16
            ways[i].append(("".join(level[start:p]), "".join(level[p + 1:start + 16])))
            place[i] = p // 16
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], ways


@pytest.mark.parametrize("copies", [1, 40])
def test_manifest(spark, rows, copies):
    """One source has a single row, others several subtrees; a third of the rows are shown with another text."""
    table = [(r[0] if r[0] is None else r[0] + 1000 * c, *r[1:]) for c in range(copies) for r in rows] + [(1, "t", "one", None, 1, 1, "x")]

    def leaf(r: tuple, text: str | None) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[3], r[4], text)))

    trees = {}
    for r in table:
        shown = leaf(r, "other" if (1 if r[0] is None else r[0]) % 3 == 0 else r[1])
        trees.setdefault((r[2] is not None, (r[2] or "").encode()), []).append((r[0] is not None, r[0] or 0, leaf(r, r[1]), shown))
    ordered = [sorted(trees[k]) for k in sorted(trees)]
    tops = [one_tree([x[2] for x in t]) for t in ordered]
    root, above = one_tree([top for top, _ in tops])
    expected = []
    for leaves, (top, ways), up in zip(ordered, tops, above):
        for (known, doc_id, own, shown), way in zip(leaves, ways):
            folded = shown
            for left, right in way + up:
                folded = sha(left + folded + right)
            expected.append((doc_id if known else None, own, top, root, sha("".join(a + b for a, b in way + up)), folded, folded == root))
    documents = spark.createDataFrame(table, SCHEMA)
    shown = F.when(F.coalesce("doc_id", F.lit(1)) % 3 == 0, F.lit("other")).otherwise(F.col("text"))
    found = manifest.manifest(documents, manifest.leaf(text=shown)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert any(r["verified"] for r in found) and not all(r["verified"] for r in found)


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((300, 24)) * np.linspace(3, 0.5, 24)).astype("float32")
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(300 + i, data[0].tolist(), 1) for i in range(50)]
    odd = [(400, None, 0), (401, [None] * 24, 0), (402, [float("nan")] * 24, 0), (403, [float("-inf")] * 24, 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, x int")
    found = {}
    for r in whitening.whiten(table, k=5).collect():
        found.setdefault(r["component"], {})[r["vec_id"]] = r
    x = np.floor(64 * np.array([v for _, v, _ in vectors], dtype="float32").astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    away = len(fit) * fit - fit.sum(0)
    values, components = np.linalg.eigh((away / len(fit)).T @ (away / len(fit)) / len(fit))
    assert sorted(found) == [1, 2, 3, 4, 5]
    for number, by_id in found.items():
        assert sorted(by_id) == [i for i, *_ in vectors]
        got = np.array([by_id[i]["whitened"] for i, *_ in vectors])
        expected = (len(fit) * x - fit.sum(0)) / len(fit) @ components[:, -number] / np.sqrt(values[-number])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
        assert abs(by_id[0]["explained"] - values[-number] / values.sum()) < 1e-12
        assert by_id[3]["deviation"] == int(((len(fit) * x[3] - fit.sum(0)) ** 2).sum()) and by_id[3]["n"] == len(fit)
        assert by_id[3]["identity_error"] < 1e-9


def test_eigenvectors_with_restarts_and_equal_eigenvalues():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    spectrum = np.concatenate([[5, 5, 4], np.linspace(3, 0.1, 147)])
    matrix = (turn * spectrum) @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 150, 6)
    assert np.allclose(values, np.sort(spectrum)[::-1][:6])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11


def test_empty_and_equal_rows(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == manifest.manifest(none).count() == 0
    schema = "vec_id long, embedding array<float>"
    for vectors in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(vectors, schema)).count() == 0
