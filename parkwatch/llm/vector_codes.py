"""Compress vectors to a few small numbers with one codebook per part of the vector.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook, improved by Lloyd's algorithm: every part goes to its nearest entry,
then each entry moves to the mean of its parts.

The assignment walks two trees together, one over the parts of a block of vectors
and one over the entries.  Boxes around their nodes bound the distances between
two nodes, which rules out most combinations early.  A node left with one entry is
assigned as a whole with its cached sum; parts in other leaves are compared one by
one.  Everything is integer arithmetic, so the result depends neither on the
blocks nor on their order.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_ROWS = 1 << 13
LEAF = 16
LARGEST = 1 << 28  # of a scaled component; squared distances of larger ones leave 64 bits


@dataclass
class Tree:
    """A balanced tree over points, whose number is a power of two.

    ``order`` lists the points leaf by leaf; level k has 2**k nodes of equal size.
    """

    order: np.ndarray
    points: np.ndarray  # in that order
    leaf: int

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        size, width = points.shape
        leaf = min(leaf, size)
        order, nodes = np.arange(size)[None], 1
        while size // nodes > leaf:
            inside = points[order]
            widest = np.argmax(np.ptp(inside, axis=1), axis=1) if width else np.zeros(nodes, np.int64)
            along = np.take_along_axis(inside, widest[:, None, None], axis=2)[:, :, 0] if width else order
            order = np.take_along_axis(order, np.argsort(along, axis=1, kind="stable"), axis=1)
            nodes *= 2
            order = order.reshape(nodes, -1)
        return cls(order.ravel(), points[order.ravel()], leaf)

    @property
    def depth(self) -> int:
        return (len(self.points) // self.leaf).bit_length() - 1

    @cached_property
    def nodes(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Smallest and largest components and the sum of each node, by level."""
        grouped = self.points.reshape(-1, self.leaf, self.points.shape[1])
        levels = [(grouped.min(axis=1), grouped.max(axis=1), grouped.sum(axis=1))]
        while len(levels[-1][0]) > 1:
            low, high, total = levels[-1]
            levels.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))
        return levels[::-1]


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, and the count and sum of each entry's points.

    Of equally near entries the one with the smallest index counts.
    """
    known = len(entries)
    # Copies of an entry never win against the first one; they also fill up to a power of two.
    _, first, same = np.unique(entries, axis=0, return_index=True, return_inverse=True)
    owner = np.zeros(1 << (known - 1).bit_length(), np.int64)
    owner[:known] = first[same.reshape(-1)]
    codebook = Tree.over(entries[owner], 1)
    owner = owner[codebook.order]
    chosen = np.zeros(len(tree.points), np.int64)
    count, total = np.zeros(known, np.int64), np.zeros(entries.shape, np.int64)

    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level = entry_level = 0
    while True:
        low, high, _ = (a[node] for a in tree.nodes[level])
        entry_low, entry_high, _ = (a[entry] for a in codebook.nodes[entry_level])
        gap = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
        reach = np.maximum(high - entry_low, entry_high - low)
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, node, (reach * reach).sum(axis=1))
        left = (gap * gap).sum(axis=1) <= bound[node]
        node, entry = node[left], entry[left]
        if entry_level == codebook.depth:
            least, most = np.full(1 << level, known), np.full(1 << level, -1)
            np.minimum.at(least, node, owner[entry])
            np.maximum.at(most, node, owner[entry])
            sure = np.flatnonzero(least == most)
            size = len(tree.points) >> level
            chosen.reshape(-1, size)[sure] = least[sure, None]
            np.add.at(count, least[sure], size)
            np.add.at(total, least[sure], tree.nodes[level][2][sure])
            open_node = least[node] != most[node]
            node, entry = node[open_node], entry[open_node]
            if level == tree.depth or not len(node):
                break
        if entry_level < codebook.depth:
            node, entry = np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], axis=1).ravel()
            entry_level += 1
        if level < tree.depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
            level += 1

    leaves, row = np.unique(node, return_inverse=True)
    if len(leaves):
        points = tree.points.reshape(-1, tree.leaf, entries.shape[1])
        distance = np.full((len(leaves), tree.leaf, known), np.iinfo(np.int64).max)
        for index in np.unique(owner[entry]):
            rows = row[owner[entry] == index]
            distance[rows, :, index] = ((points[leaves[rows]] - entries[index]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=2)
        chosen.reshape(-1, tree.leaf)[leaves] = nearest
        np.add.at(count, nearest, 1)
        np.add.at(total, nearest, points[leaves])
    return chosen, count, total


def _packed(trees: list[Tree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, order=[t.order for t in trees], points=[t.points for t in trees], leaf=trees[0].leaf)
    return out.getvalue()


def _unpacked(data: bytes) -> list[Tree]:
    found = np.load(io.BytesIO(data))
    return [Tree(order, points, int(found["leaf"])) for order, points in zip(found["order"], found["points"])]


def scaled(vectors: pd.Series, scale: int = SCALE) -> np.ndarray:
    """Integer components floor(scale * x) of vectors of one length."""
    values = np.floor(np.stack([np.asarray(v, np.float64) for v in vectors]) * scale)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector component is larger than {LARGEST // scale}")
    return values.astype(np.int64)


def _in_parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (part, vector, component)."""
    if values.shape[1] % parts:
        raise ValueError(f"vectors of {values.shape[1]} components cannot be cut into {parts} equal parts")
    return values.reshape(len(values), parts, -1).transpose(1, 0, 2)


def _blocks(parts: int, scale: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of as many vectors as fit, always a power of two, with a tree for each part."""
        waiting: list[pd.DataFrame] = []

        def blocks(rows: pd.DataFrame, last: bool) -> Iterator[pd.DataFrame]:
            while len(rows) >= BLOCK_ROWS or last and len(rows):
                size = min(BLOCK_ROWS, 1 << (len(rows).bit_length() - 1))
                block, rows = rows[:size], rows[size:]
                trees = [Tree.over(p, LEAF) for p in _in_parts(scaled(block["vector"], scale), parts)]
                yield pd.DataFrame({"rows": [list(block["row"])], "trees": [_packed(trees)]})
            waiting[:] = [rows]

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield from blocks(pd.concat(waiting), False)
        if waiting:
            yield from blocks(pd.concat(waiting), True)

    return build


def _sums(codebooks: np.ndarray):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count and sum of the parts nearest to each entry, over all blocks of a task."""
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for data in batch["trees"]:
                for part, tree in enumerate(_unpacked(data)):
                    _, n, s = nearest_entries(tree, codebooks[part])
                    count[part] += n
                    total[part] += s
        part, entry = np.nonzero(count)
        yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    return add_up


def _improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries without parts stay."""
    sums = (blocks.select("trees").mapInPandas(_sums(codebooks), "part int, entry int, n long, total array<long>")
            .select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    better = codebooks.copy()
    for part, entry, at, total, n in sums.collect():  # one row for each number in the codebooks
        better[part, entry, at] = total // n
    return better


def _codes(codebooks: np.ndarray):
    @F.pandas_udf("codes array<string>, errors array<long>")
    def assign(blocks: pd.Series) -> pd.DataFrame:
        codes, errors = [], []
        for data in blocks:
            trees = _unpacked(data)
            code = np.zeros((len(trees[0].order), len(trees)), np.uint8)
            error = np.zeros(len(code), np.int64)
            for part, tree in enumerate(trees):
                chosen, _, _ = nearest_entries(tree, codebooks[part])
                code[tree.order, part] = chosen
                error[tree.order] += ((tree.points - codebooks[part][chosen]) ** 2).sum(axis=1)
            codes.append([row.tobytes().hex() for row in code])
            errors.append(error)
        return pd.DataFrame({"codes": codes, "errors": errors})

    return assign


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    Returns rows of ``key``, the ``keep`` columns, ``code`` (two hex digits for each
    part) and ``error`` (squared distance to the decoded vector, in scaled units).
    Codebooks start with the vectors of the smallest keys; fewer vectors than
    ``entries`` (256 at most) make smaller codebooks.  Null vectors and those with a
    null or non-finite component are left out; repeated rows count and return each
    time.  Vectors must have one length that divides into ``parts``.  An empty table
    gives no rows and empty codebooks.
    """
    prepare(vectors.sparkSession)
    good = vectors.where(usable(F.col(vector)))
    first = good.select(F.col(key).alias("k"), F.col(vector).alias("v")).orderBy("k", "v").limit(entries).toPandas()
    row = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)])
    rows = good.select(row.alias("row"), F.col(vector).alias("vector"))
    codebooks = _in_parts(scaled(first["v"], scale), parts) if len(first) else np.zeros((parts, 0, 0), np.int64)
    blocks = stored(rows.mapInPandas(_blocks(parts, scale), f"rows array<{rows.schema['row'].dataType.simpleString()}>, "
                                                            "trees binary"), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        codebooks = _improved(blocks, codebooks)
    coded = (blocks.select("rows", _codes(codebooks)("trees").alias("c"))
             .select(F.explode(F.arrays_zip("rows", "c.codes", "c.errors")).alias("v")))
    return coded.select(F.col("v.rows.key").alias(key), *[F.col(f"v.rows.kept{i}").alias(c) for i, c in enumerate(keep)],
                        F.col("v.codes").alias("code"), F.col("v.errors").alias("error")), codebooks
