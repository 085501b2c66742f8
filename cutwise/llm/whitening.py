"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance, found by a block Jacobi-Davidson
iteration. It never forms the covariance: all it asks of the data is the product of the
covariance with a few vectors at once, a sum over the rows, which are centred before
they are multiplied. Each step improves the wanted vectors by corrections, solved for
roughly by MINRES, and picks the best vectors in the space found so far
(Rayleigh-Ritz). Vectors whose residual has come down to rounding are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.links import stored

Product = Callable[[np.ndarray], np.ndarray]

#: Embeddings are rounded down to this part of one, and moved to positive whole numbers.
STEPS = 64
SHIFT = 1_000_000
#: A residual of this part of the largest eigenvalue is down to rounding.
PRECISION = 1e-13
#: Components whose eigenvalue is a smaller part of the largest are rounding errors, not directions of the data.
LEAST_PART = 1e-12


def usable(vector: Column) -> Column:
    """False for null vectors and those that hold null or non-finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows' vectors of ``part``, which maps a block of them to an array of fixed size.

    Every task adds up its own blocks; Spark adds the tasks' arrays, entry by entry.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(np.stack(batch["x"].to_numpy())).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"slot": np.arange(len(total)), "value": total})

    entries = rows.select("x").mapInPandas(add, f"slot int, value {kind}").groupBy("slot").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(entries.collect(), key=lambda r: r["slot"])])


def against(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The block without its parts along the orthonormal basis; twice, to leave only rounding."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def corrections(product: Product, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray,
                steps: int) -> np.ndarray:
    """Rough solutions t of (I - uu')(V - value I)(I - uu') t = -residual, one for each vector u.

    All equations go through MINRES side by side, so that one pass over the data serves them all.
    """
    def project(block: np.ndarray) -> np.ndarray:
        return against(locked, block - vectors * (vectors * block).sum(0))

    def apply(block: np.ndarray) -> np.ndarray:
        return project(product(block) - values * block)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    left = project(-residuals)
    found = np.zeros_like(left)
    directions = [(left, apply(left))]  # the last three, newest first, with their products
    for step in range(steps):
        p, ap = directions[0]
        size = (ap * ap).sum(0)
        part = ratio((left * ap).sum(0), size)
        found, left = found + part * p, left - part * ap
        if step + 1 == steps:
            break
        new, a_new = ap, apply(ap)
        for q, aq in directions[:2]:
            overlap = ratio((a_new * aq).sum(0), (aq * aq).sum(0))
            new, a_new = new - overlap * q, a_new - overlap * aq
        directions = [(new, a_new), *directions[:1]]
    return found


def leading_eigenvectors(product: Product, width: int, k: int, steps: int = 4, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors, of a symmetric operator given by its products."""
    k = min(k, width)
    most = max(6 * k, 48)
    start = np.random.default_rng(seed).standard_normal((width, min(2 * k, width)))
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    best, waited = np.inf, 0
    while True:
        small, turn = np.linalg.eigh(basis.T @ images / 2 + images.T @ basis / 2)
        order = np.argsort(-small)
        basis, images, small = basis @ turn[:, order], images @ turn[:, order], small[order]
        wanted = k - len(values)
        residuals = images[:, :wanted] - basis[:, :wanted] * small[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        limit = PRECISION * max([*values, *np.abs(small), np.finfo(float).tiny])
        done = len(sizes) if (sizes <= limit).all() else int(np.argmax(sizes > limit))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, small[:done])
        if len(values) == k:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        keep = slice(done, done + (most if basis.shape[1] - done <= most else 2 * k))
        open_vectors, open_values, open_residuals = basis[:, done:wanted], small[done:wanted], residuals[:, done:]
        basis, images = basis[:, keep], images[:, keep]
        best, waited = (sizes[done], 0) if done or sizes[done] < best / 2 else (best, waited + 1)
        if waited > 20:
            raise ArithmeticError(f"component {len(values) + 1} stays at a residual of {sizes[done]:.1e}")
        known = np.hstack([locked, basis])
        more = corrections(product, open_vectors, open_values, open_residuals, locked, steps)
        more = against(known, more / np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny))
        left, size, _ = np.linalg.svd(more, full_matrices=False)
        more = against(known, left[:, size > 1e-10][:, :width - known.shape[1]])
        if more.shape[1]:
            more = np.linalg.qr(more)[0]
            basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the number and sums of the fit list's vectors, and the components, one a column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number vectors less their mean; the difference is exact before it is divided."""
    return (n * x - sums) / n


def fit(vectors: DataFrame, k: int = 16) -> Whitening | None:
    """Learn from the column ``x`` of whole-number vectors, each distinct one once; None without any.

    All vectors must have the same length.
    """
    listed = stored(vectors.select("x").distinct())
    n = listed.count()
    if not n:
        return None
    sums = summed(listed, lambda x: x.sum(0), "long")
    width = len(sums)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, n, sums)
            return c.T @ (c @ block)

        return summed(listed, part, "double").reshape(width, block.shape[1]) / n

    trace = summed(listed, lambda x: np.array([(centred(x, n, sums) ** 2).sum()]), "double")[0] / n
    if trace == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, components = leading_eigenvectors(product, width, k)
    real = values > LEAST_PART * values[0]
    values, components = values[real], components[:, real]
    scaled = components / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, components, values, values / trace, float(error))


def whiten(embeddings: DataFrame, k: int = 16) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Components are numbered from 1 by falling share of the variance (``explained``);
    there are fewer than k if the vectors span fewer directions, and none if all are
    equal. ``deviation`` is the exact squared distance from the mean, times n
    squared; it raises ``OverflowError`` beyond 64 bits. Vectors that are null or hold null or non-finite
    entries are left out. Repeated rows give repeated results; other columns are ignored.
    """
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    model = fit(rows, k)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    scaled = model.components / np.sqrt(model.eigenvalues)
    count = len(model.eigenvalues)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = np.stack(batch["x"].to_numpy())
            away = model.n * x - model.sums
            if (away.astype(float) ** 2).sum(1).max() >= 2**63:
                raise OverflowError("a deviation does not fit into 64 bits")
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(count),
                "component": np.tile(np.arange(1, count + 1), len(x)),
                "n": model.n,
                "deviation": (away * away).sum(1).repeat(count),
                "whitened": (away / model.n @ scaled).ravel(),
                "explained": np.tile(model.explained, len(x)),
                "identity_error": model.identity_error,
            })

    return rows.mapInPandas(apply, schema)
