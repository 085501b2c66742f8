"""A Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf. The leaves of a source, in the order of their ids, form a tree in
which up to FAN nodes have one parent; the trees' tops, in the order of the sources,
form one more tree, whose top stands for the dataset. Only every BAND-th level is
stored. A proof needs the levels between too: for each subtree between two stored levels
they are computed again from its stored lowest nodes, used and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.llm.links import stored
from cutwise.operators.ranking import positions

#: Nodes with a common parent.
FAN = 16
#: Levels from one stored level to the next.
BAND = 2
#: Stored nodes below one node of the next stored level.
SPAN = FAN**BAND

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(**changed: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes, or ``-`` for null."""
    written = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def climb(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a subtree from its stored lowest nodes upwards; a whole tree ends at its top."""
    levels = [list(nodes)]
    while len(levels) <= BAND and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest(*below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """What stands left and right of a node's ancestors in their runs, level by level: [left, right, left, ...]."""
    path = []
    for level in levels[:-1]:
        start = place - place % FAN
        path += ["".join(level[start:place]), "".join(level[place + 1:start + FAN])]
        place //= FAN
    return path


def fold(node: str, path: list[str]) -> str:
    """The top that a node and the siblings on its way lead to."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left, node, right)
    return node


def subtrees(nodes: DataFrame, *carried: str) -> DataFrame:
    """The stored nodes (tree, place, node) gathered below their next stored ancestor, at most SPAN each.

    ``whole`` marks a subtree that is all of its tree.
    """
    sizes = nodes.groupBy("tree").agg(F.max("place").alias("last"))
    gathered = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("above")).agg(
        F.sort_array(F.collect_list(F.struct("place", "node", *carried))).alias("nodes"))
    return gathered.join(sizes, "tree").select("tree", "above", "nodes", (F.col("last") < SPAN).alias("whole"))


def build(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, lowest first; the last has the top of every tree."""
    def lift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tops = [climb([n["node"] for n in nodes], whole)[-1][0] for nodes, whole in zip(batch["nodes"], batch["whole"])]
            yield pd.DataFrame({"tree": batch["tree"], "place": batch["above"], "node": tops})

    levels = [leaves]
    while len(levels) == 1 or levels[-1].where("place > 0").take(1):
        levels.append(stored(subtrees(levels[-1]).mapInPandas(lift, "tree string, place long, node string")))
    return levels


def paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, path) for every node of the second stored level; ``tops`` has the paths of the trees' tops."""
    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, nodes, whole, path in zip(batch["tree"], batch["nodes"], batch["whole"], batch["path"]):
                inner = climb([n["node"] for n in nodes], whole)
                yield pd.DataFrame({
                    "tree": tree, "place": [n["place"] for n in nodes],
                    "path": [siblings(inner, i) + list(path) for i in range(len(nodes))]})

    known = tops
    for level in reversed(levels[1:-1]):
        above = known.withColumnRenamed("place", "above")
        known = stored(subtrees(level).join(above, ["tree", "above"]).mapInPandas(extend, "tree string, place long, path array<string>"))
    return known


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    return stored(positions(rows, group, order).withColumn("place", F.col("position") - 1).drop("position"))


def manifest(documents: DataFrame, shown: Column | None = None) -> DataFrame:
    """One row per row of ``documents``: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``shown`` is the leaf that a reader computes from the rows at hand, by default the
    row's own. It is verified if it leads to the root over the stored siblings.
    ``proof_sha256`` is the digest of these siblings. Rows with a null doc_id come first
    in their source, and the null source comes first. Repeated rows are leaves of their
    own. Other columns are ignored. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))  # the null source sorts first
    own = leaf()
    rows = documents.select("doc_id", tree.alias("tree"), own.alias("node"), (own if shown is None else shown).alias("shown"))
    leaves = _placed(rows, ["tree"], ["doc_id", "node", "shown"])
    levels = build(leaves)
    subroots = levels[-1].select("tree", F.col("node").alias("subroot"))

    # The trees' tops are the leaves of the last tree.
    tops = _placed(subroots.select(F.col("tree").alias("source_tree"), F.lit("").alias("tree"), F.col("subroot").alias("node")), [], ["source_tree"])
    upper = build(tops)
    root = upper[-1].first()  # the only row, if there is any
    start = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))

    def to_tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for nodes, whole, path in zip(batch["nodes"], batch["whole"], batch["path"]):
                inner = climb([n["node"] for n in nodes], whole)
                yield pd.DataFrame({
                    "tree": [n["source_tree"] for n in nodes], "place": 0, "path": [siblings(inner, i) + list(path) for i in range(len(nodes))]})

    above = paths(upper, start).withColumnRenamed("place", "above")
    known = stored(subtrees(tops, "source_tree").join(above, ["tree", "above"]).mapInPandas(to_tops, "tree string, place long, path array<string>"))

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, nodes, whole, path in zip(batch["tree"], batch["nodes"], batch["whole"], batch["path"]):
                inner = climb([n["node"] for n in nodes], whole)
                proofs = [siblings(inner, i) + list(path) for i in range(len(nodes))]
                yield pd.DataFrame({
                    "tree": tree, "doc_id": pd.array([n["doc_id"] for n in nodes], "Int64"), "leaf": [n["node"] for n in nodes],
                    "proof_sha256": [digest(*p) for p in proofs],
                    "folded_root": [fold(n["shown"], p) for n, p in zip(nodes, proofs)]})

    above = paths(levels, known).withColumnRenamed("place", "above")
    proofs = subtrees(leaves, "doc_id", "shown").join(above, ["tree", "above"]).mapInPandas(
        prove, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    return proofs.join(subroots, "tree").withColumn("root", F.lit(root["node"] if root else None).cast("string")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
