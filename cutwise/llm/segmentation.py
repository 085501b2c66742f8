"""Encoding into subword pieces by sampling segmentations, and decoding.

A text's segmentations form a lattice: positions, and a vocabulary piece for every
step between them. Several distinct segmentations are sampled without replacement by
a search with Gumbel noise. The whole lattice has a noisy maximum, which one random
path attains. That path splits the other segmentations into regions (same start, then
another piece), each with a smaller maximum of its own; a priority queue always opens
the best region next. The noise comes from the row's key, so reruns give the same.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice, pairwise
from math import log

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
#: No piece reaches over the start of a blank-led word, over a line break, or out of 64 letters of a longer word.
UNIT = re.compile(r"\n| {0,64}[^ \n]{1,64}| {1,64}")
BLOCK_CHARS = 500_000
#: Lattices known per task before its memory of them starts anew.
MOST_EDGES = 2_000_000


class Letters(dict):
    """For str.translate: numbers the vocabulary's characters; any other becomes its UTF-8 bytes.

    The 256 bytes have the numbers from 1 on, the characters those that follow.
    """

    def __missing__(self, code: int) -> str:
        self[code] = "".join(chr(1 + b) for b in chr(code).encode("utf-8"))
        return self[code]


class Pieces:
    """The vocabulary of a SentencePiece model, with weights that fall with a piece's rank.

    ``steps`` and ``targets`` are the prefix tree of all pieces: a step is a state and the
    next character. ``ids`` and ``weights`` tell which piece ends in a state, if any.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.text = {i: p for i, p in self.text.items() if SPACE not in p.lstrip(SPACE)}
        singles = sorted(p for p in self.text.values() if len(p) == 1)
        self.letters = Letters({ord(p.replace(SPACE, " ")): chr(257 + i) for i, p in enumerate(singles)})
        total = log(sum(1 / (rank + 1) for rank in range(n)))
        ranked = sorted(self.text, key=lambda i: (-model.get_score(i), i))
        weighed = [(self.text[i].replace(SPACE, " ").translate(self.letters), i, -log(rank + 1) - total) for rank, i in enumerate(ranked)]
        weighed += [(chr(1 + b), i, -log(n) - total) for b, i in self.byte_ids.items()]
        self.letter_bits = (257 + len(singles)).bit_length()
        states, steps = {"": 0}, []
        for piece, _, _ in weighed:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    steps.append(states[piece[:end - 1]] << self.letter_bits | ord(piece[end - 1]))
                    states[piece[:end]] = len(steps)
        order = np.argsort(steps)
        size = np.int32 if len(states) << self.letter_bits < 1 << 31 else np.int64  # small numbers are found faster
        self.steps, self.targets = np.array(steps, size)[order], (order + 1).astype(size)
        self.ids, self.weights = np.full(len(states), -1), np.zeros(len(states))
        for piece, i, weight in weighed:
            self.ids[states[piece]], self.weights[states[piece]] = i, weight

    def decode(self, ids: list[int]) -> str:
        """The exact text that was encoded."""
        values, out, raw = {i: b for b, i in self.byte_ids.items()}, [], bytearray()
        for i in ids:
            if i in values:
                raw.append(values[i])
                continue
            if raw:
                out.append(raw.decode("utf-8"))
                raw.clear()
            out.append(self.text[i].replace(SPACE, " "))
        return "".join(out) + raw.decode("utf-8")


class Lattices:
    """The lattices of the units met so far, as flat arrays that grow.

    A node is a place in a unit. The edges of node v, which are the pieces that fit there,
    lie from ``first[v]`` to ``first[v + 1]``; their ``since`` is v plus the probability of
    choosing one before it. ``next`` is the node after an edge, -1 at a unit's end.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.units: dict[str, int] = {}
        self.start, self.next, self.piece = (np.zeros(0, np.int32) for _ in range(3))
        self.first = np.zeros(1, np.int64)
        self.logs, self.chance, self.since = (np.zeros(0) for _ in range(3))

    def find(self, texts: list[str]) -> list[np.ndarray]:
        """The nodes that the units of each text start from."""
        if len(self.logs) > MOST_EDGES:
            self.clear()
        units, old = self.units, len(self.units)
        found = [np.array([units.setdefault(u, len(units)) for u in UNIT.findall(text)], np.int64) for text in texts]
        if len(units) > old:
            self.add(list(islice(units, old, None)))
        return [self.start[x] for x in found]

    def add(self, units: list[str]) -> None:
        pieces = self.pieces
        text = "\0".join([*(u.translate(pieces.letters) for u in units), ""])
        codes = np.frombuffer(text.encode("utf-32-le"), np.int32)
        stops = np.flatnonzero(codes == 0)
        sizes = np.diff(stops, prepend=-1)
        to_end = np.repeat(stops, sizes) - np.arange(len(codes))

        at, depth, fits = np.flatnonzero(codes), 0, []
        state = np.zeros(len(at), pieces.steps.dtype)
        while depth == 0 or len(at):
            step = state << pieces.letter_bits | codes[at + depth]
            slot = np.minimum(np.searchsorted(pieces.steps, step), len(pieces.steps) - 1)
            known = pieces.steps[slot] == step
            at, state, depth = at[known], pieces.targets[slot[known]], depth + 1
            whole = pieces.ids[state] >= 0
            fits.append((at[whole], at[whole] + depth, state[whole]))
        begin, end, state = (np.concatenate(x) for x in zip(*fits))
        order = np.argsort(to_end[begin] * len(codes) + begin, kind="stable")
        begin, end, state = begin[order], end[order], state[order]

        starts = np.flatnonzero(np.diff(begin, prepend=-1))
        n, nodes = len(starts), len(self.first) - 1
        first = np.append(starts, len(begin))
        node = np.full(len(codes), -1, np.int32)
        node[begin[starts]] = np.arange(nodes, nodes + n)
        # From the units' ends on, a node adds up the weights of all that can follow it.
        logs, ahead = pieces.weights[state], np.zeros(len(codes))
        levels = np.append(np.flatnonzero(np.diff(to_end[begin[starts]], prepend=0)), n)
        for low, high in pairwise(levels.tolist()):
            a, b = first[low], first[high]
            logs[a:b] += ahead[end[a:b]]
            ahead[begin[starts[low:high]]] = np.logaddexp.reduceat(logs[a:b], starts[low:high] - a)
        logs -= ahead[begin]
        chance = np.exp(logs)
        before = np.cumsum(chance) - chance
        since = before - np.repeat(before[starts] - np.arange(nodes, nodes + n), np.diff(first))
        self.first = np.append(self.first, first[1:] + len(self.logs))
        for name, new in (("logs", logs), ("chance", chance), ("since", since), ("piece", pieces.ids[state]),
                          ("next", node[end]), ("start", node[stops - sizes + 1])):
            setattr(self, name, np.concatenate([old := getattr(self, name), new.astype(old.dtype)]))

    def siblings(self, edge: int) -> tuple[int, int]:
        """The range of the edges that leave the same node."""
        node = int(np.searchsorted(self.first, edge, side="right"))
        return int(self.first[node - 1]), int(self.first[node])

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from every node to its unit's end: all edges in order, and their number per node."""
        steps, counts = [], np.zeros(len(nodes), np.int64)
        rows, at = np.arange(len(nodes)), nodes
        while len(rows):
            draw = at + uniform(keys[rows] + np.uint64(len(steps)))
            edges = self.first[at + 1] - 1  # the longest piece, which is mostly the one
            back = np.flatnonzero(self.since[edges] > draw)
            while len(back):
                edges[back] -= 1
                back = back[self.since[edges[back]] > draw[back]]
            steps.append((rows, edges))
            counts[rows] += 1
            at = self.next[edges]
            rows, at = rows[at >= 0], at[at >= 0]
        begins = np.cumsum(counts) - counts
        out = np.zeros(counts.sum(), np.int64)
        for i, (rows, edges) in enumerate(steps):
            out[begins[rows] + i] = edges
        return out, counts


def scrambled(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each one given."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1), short enough to be added to a node's number."""
    return ((scrambled(x) >> np.uint64(34)).astype(float) + 0.5) / (1 << 30)


class Search:
    """The open regions of one text's segmentations."""

    def __init__(self, starts: np.ndarray, key: int) -> None:
        self.starts, self.key = starts, np.uint64(key)
        self.regions: list[tuple] = []
        self.found: list[tuple[np.ndarray, float, float]] = []

    def numbers(self, low: int, high: int) -> np.ndarray:
        """One for each place from ``low`` to ``high``, different in every round."""
        return np.arange(low + 1, high + 1, dtype=np.uint64) + (self.key + np.uint64(len(self.found) << 40))

    def keys(self, n: int) -> np.ndarray:
        """Apart by more than the steps of a path."""
        return scrambled(self.numbers(0, n))

    def close(self, lattices: Lattices, path: np.ndarray, most: float, first: int, left_out: float, k: int) -> None:
        """Record a path, and open the regions next to it from place ``first`` on."""
        chance, logs = lattices.chance[path], lattices.logs[path]
        self.found.append((path, float(logs.sum()), most))
        others = 1 - chance[first:]
        if len(others):
            others[0] -= left_out
        with np.errstate(divide="ignore"):
            mass = logs[:first].sum() + np.cumsum(logs[first:]) - logs[first:] + np.log(np.where(others > 1e-9, others, 0))
        noise = np.log(-np.log(uniform(self.numbers(first, len(path)) ^ np.uint64(0x5555555555555555))))
        bounds = -np.logaddexp(-most, noise - mass)
        best = np.argpartition(-bounds, k)[:k + 1] if len(bounds) > k + 1 else range(len(bounds))
        for i in best:
            if bounds[i] > -np.inf:
                before = left_out if i == 0 else 0.0
                excluded = self.excluded if i == 0 and before else ()
                heapq.heappush(self.regions, (-float(bounds[i]), len(self.found), first + int(i), path, (*excluded, int(path[first + i]))))

    excluded: tuple[int, ...] = ()


def sample_block(lattices: Lattices, texts: list[str], row_keys: list[int], k: int) -> list[Search]:
    """Up to ``k`` distinct segmentations of each text; all texts take each step together."""
    searches = [Search(starts, key) for starts, key in zip(lattices.find(texts), row_keys)]
    for turn in range(k):
        jobs = []  # search, part of the path that is fixed, nodes to go on from, bound, place, chance left out
        for s in searches:
            if not turn:
                noise = -log(-log(float(uniform(np.array([s.key], np.uint64))[0])))
                jobs.append((s, np.zeros(0, np.int64), s.starts, noise, 0, 0.0))
            elif s.regions:
                bound, _, place, path, excluded = heapq.heappop(s.regions)
                s.excluded = excluded
                low, high = lattices.siblings(int(path[place]))
                chance = lattices.chance[low:high].copy()
                chance[[e - low for e in excluded]] = 0
                draw = float(uniform(s.keys(1) ^ np.uint64(0x3333333333333333))[0]) * chance.sum()
                edge = low + min(int(np.searchsorted(np.cumsum(chance), draw, side="right")), int(np.flatnonzero(chance)[-1]))
                unit = int((lattices.next[path[:place]] < 0).sum())
                rest = s.starts[unit + 1:]
                if lattices.next[edge] >= 0:
                    rest = np.concatenate([[lattices.next[edge]], rest])
                jobs.append((s, np.append(path[:place], edge), rest, -bound, place, float(lattices.chance[list(excluded)].sum())))
        if not jobs:
            break
        edges, counts = lattices.walk(np.concatenate([j[2] for j in jobs]), np.concatenate([j[0].keys(len(j[2])) for j in jobs]))
        ends = np.cumsum(counts)
        at, row = 0, 0
        for s, fixed, rest, most, place, left_out in jobs:
            row += len(rest)
            upto = int(ends[row - 1]) if row else 0
            s.close(lattices, np.concatenate([fixed, edges[at:upto]]), most, place, left_out, k - turn)
            at = upto
    return searches


def encode(documents: DataFrame, model_file: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Rows (doc_id, sample, ids, log_probability, log_inclusion), ``k`` for each document.

    ``sample`` counts from 1, best noisy score first; a text with fewer segmentations gives
    all of them. ``log_inclusion`` is the log probability that the segmentation is among the
    samples given the best score left out, whose inverse weighs it in estimates. Null and empty
    texts give one empty segmentation. The seed of a row is its doc_id, so repeated
    rows give repeated results. Other columns are ignored.
    """
    pieces = Pieces(model_file)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = Lattices(pieces)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            keys = scrambled(batch["doc_id"].fillna(-1).astype("int64").to_numpy().astype(np.uint64) + np.uint64(seed << 32)).tolist()
            ids = batch["doc_id"].astype("Int64").tolist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= BLOCK_CHARS):
                    size += len(texts[end])
                    end += 1
                rows = []
                for doc_id, search in zip(ids[start:end], sample_block(lattices, texts[start:end], keys[start:end], k)):
                    limit = -search.regions[0][0] if search.regions else -np.inf
                    for i, (path, chance, _) in enumerate(search.found):
                        rows.append((doc_id, i + 1, lattices.piece[path], chance, log_inclusion(chance - limit)))
                out = pd.DataFrame(rows, columns=["doc_id", "sample", "ids", "log_probability", "log_inclusion"])
                yield out.astype({"doc_id": "Int64"})
                start = end

    return documents.select("doc_id", "text").mapInPandas(
        apply, "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double")


def log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))), which for small values is ``above`` itself."""
    if above > 30:
        return 0.0
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(above))))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, sample, text) with the exact texts that were encoded."""
    pieces = Pieces(model_file)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "sample": batch["sample"],
                "text": [pieces.decode(list(ids)) for ids in batch["ids"]]})

    return encoded.select("doc_id", "sample", "ids").mapInPandas(apply, "doc_id long, sample int, text string")
