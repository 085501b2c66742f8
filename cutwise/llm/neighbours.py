"""Nearest neighbours by inner product through a tree of k-means clusters.

The tree is built on a bounded sample; every vector is then filed in a leaf. A
query visits leaves best bin first: a priority queue always opens the node whose
centre is nearest. How many leaves to visit is calibrated on a few queries whose
true neighbours are known from a full search. An extra coordinate makes all
vectors equally long, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.session import checkpoint_dir

ROWS_PER_PIECE = 4_096
QUERIES_PER_PIECE = 8_192


@dataclass(frozen=True)
class ClusterTree:
    """Centres by node; a node has children, or is a leaf with a number."""

    centres: np.ndarray
    children: tuple[tuple[int, ...], ...]
    leaf: tuple[int, ...]
    longest: float

    @property
    def n_leaves(self) -> int:
        return max(self.leaf) + 1

    def distances(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Squared distances to all centres, up to a constant per vector."""
        extra = np.sqrt(np.maximum(0, self.longest ** 2 - np.square(vectors).sum(1))) if stored else np.zeros(len(vectors))
        return np.square(self.centres).sum(1) - 2 * np.column_stack([vectors, extra]) @ self.centres.T

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each stored vector: always on to the nearest child."""
        far, out = self.distances(vectors, True), np.zeros(len(vectors), np.int64)
        groups = [(0, np.arange(len(vectors)))]
        while groups:
            node, rows = groups.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                kids = np.array(self.children[node])
                nearest = far[np.ix_(rows, kids)].argmin(1)
                groups += [(int(kid), rows[nearest == i]) for i, kid in enumerate(kids)]
        return out

    def visits(self, far: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, given a query's distances."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for kid in self.children[node]:
                    heapq.heappush(queue, (far[kid], kid))
            else:
                yield self.leaf[node]


def build_tree(sample: np.ndarray, longest: float, branches: int = 8, leaf_size: int = 128, seed: int = 1) -> ClusterTree:
    """Split clusters by k-means until they are small or all alike."""
    rng = np.random.default_rng(seed)
    points = np.column_stack([sample, np.sqrt(np.maximum(0, longest ** 2 - np.square(sample).sum(1)))])
    centres, children, leaf, queue = [points.mean(0)], [()], [-1], [(0, points)]
    while queue:
        node, own = queue.pop()
        different = np.unique(own, axis=0) if len(own) > leaf_size else own[:1]
        if len(different) < 2:
            leaf[node] = max(leaf) + 1
            continue
        middle = different[rng.choice(len(different), min(branches, len(different)), replace=False)]
        for _ in range(10):
            nearest = (np.square(middle).sum(1) - 2 * own @ middle.T).argmin(1)
            used = np.unique(nearest)
            middle = np.stack([own[nearest == i].mean(0) for i in used])
        nearest = (np.square(middle).sum(1) - 2 * own @ middle.T).argmin(1)
        if len(np.unique(nearest)) < 2:
            leaf[node] = max(leaf) + 1
            continue
        kids = []
        for i in np.unique(nearest):
            kids.append(len(centres))
            centres.append(middle[i])
            children.append(())
            leaf.append(-1)
            queue.append((kids[-1], own[nearest == i]))
        children[node] = tuple(kids)
    return ClusterTree(np.stack(centres), tuple(children), tuple(leaf), longest)


def best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k nearest others; equal scores go by the smaller id.

    ``scores`` come from a matrix product, whose last bits depend on a vector's place, so
    those near the limit are computed again one by one.
    """
    others = np.flatnonzero(ids != query_id)
    if len(others) > k:
        limit = np.partition(scores[others], -k)[-k]
        others = others[scores[others] >= limit - 1e-9 * max(1.0, abs(limit))]
    exact = (vectors[others] * query).sum(1)
    order = np.lexsort((ids[others], -exact))[:k]
    return ids[others][order], exact[order]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that take part: finite, not zero, of the commonest length."""
    finite = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    lengths = finite.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    finite = finite.where(F.size("v") == (lengths["n"] if lengths else 0))
    return finite.groupBy("vec_id").agg(F.max("v").alias("v"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.zeros((0, 1))


def full_search(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k nearest of a few queries among all rows, with their vectors."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, ids = matrix(batch["v"]), batch["vec_id"].to_numpy()
                scores = queries @ x.T
                for q, one in enumerate(query_ids):
                    found, exact = best(x, ids, queries[q], one, scores[q], k)
                    yield pd.DataFrame({"q": q, "vec_id": found, "score": exact})

    order = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInPandas(search, "q int, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = 0.97,
            sample_size: int = 20_000, n_trials: int = 100) -> DataFrame:
    """The k nearest vectors of every query: query_id, rank (from 1), vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``; all other rows are
    candidates. The score is the inner product in double precision; ties go to the smaller
    vec_id. The tree is fitted on about ``sample_size`` vectors and the number of leaves to
    visit on ``n_trials`` queries, so that ``recall`` is reached; every vector is indexed.
    Vectors that are null, zero, of an unusual length, or hold a null or non-finite
    component take no part. Of rows with equal vec_id the largest vector counts. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable(vectors).checkpoint()
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = rows.agg(F.count("*"), F.max(size)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample_size / n)
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    tree = build_tree(matrix(rows.where(picked).orderBy("vec_id").limit(2 * sample_size).toPandas()["v"]), longest)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.file(matrix(batch["v"])) if len(batch) else [])

    filed = rows.mapInPandas(file, "vec_id long, v array<double>, leaf int").checkpoint()
    queries = rows.where(F.col("vec_id") % every == 0)
    sizes = np.zeros(tree.n_leaves, np.int64)
    for row in filed.groupBy("leaf").count().collect():  # as many as the tree has leaves
        sizes[row["leaf"]] = row["count"]

    trials = queries.orderBy(F.xxhash64("vec_id", F.lit("trial"))).limit(n_trials).toPandas()
    n_visits = 1
    if len(trials):
        x = matrix(trials["v"])
        true = full_search(rows, trials["vec_id"].to_numpy(), x, k).join(filed, "vec_id").select("q", "leaf").toPandas()
        places = [{leaf: i for i, leaf in enumerate(tree.visits(far))} for far in tree.distances(x, False)]
        needed = np.sort([places[q][leaf] + 1 for q, leaf in zip(true["q"], true["leaf"])])
        if len(needed):
            n_visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])

    def traverse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = []
            for far in tree.distances(matrix(batch["v"]), False) if len(batch) else ():
                own, seen = [], 0
                for leaf in tree.visits(far):
                    if len(own) >= n_visits and seen > k:
                        break
                    own.append(leaf)
                    seen += sizes[leaf]
                leaves.append(own)
            yield batch.assign(leaves=leaves)

    asked = queries.mapInPandas(traverse, "vec_id long, v array<double>, leaves array<int>").select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.explode("leaves").alias("leaf")).checkpoint()
    # Large leaves are searched in pieces: blocks of rows against blocks of queries.
    grid = asked.groupBy("leaf").count().select(F.col("leaf").alias("l"), F.ceil(F.col("count") / QUERIES_PER_PIECE).cast("int").alias("q_pieces"))
    grid = F.broadcast(grid.join(
        F.broadcast(filed.groupBy(F.col("leaf").alias("l")).agg(F.ceil(F.count("*") / ROWS_PER_PIECE).cast("int").alias("r_pieces"))), "l"))

    def spread(side: DataFrame, id_column: str, own: str, other: str) -> DataFrame:
        return side.join(grid, side["leaf"] == grid["l"]).drop("l").withColumn(
            own, F.pmod(F.xxhash64(id_column), F.col(f"{own}_pieces")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1))).drop("q_pieces", "r_pieces")

    block_rows = spread(filed, "vec_id", "r", "q").withColumnRenamed("q", "qp")
    block_queries = spread(asked.withColumnRenamed("q", "v"), "query_id", "q", "r").withColumnRenamed("q", "qp")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            x, ids, q = matrix(left["v"]), left["vec_id"].to_numpy(), matrix(right["v"])
            for start in range(0, len(q), 512):
                scores = q[start:start + 512] @ x.T
                for i, one in enumerate(right["query_id"].to_numpy()[start:start + 512]):
                    found, exact = best(x, ids, q[start + i], one, scores[i], k)
                    out.append(pd.DataFrame({"query_id": one, "vec_id": found, "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64"})

    keys = ("leaf", "r", "qp")
    found = block_rows.groupBy(*keys).cogroup(block_queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
