"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints are the paths of a binary trie.  The self-join walks pairs of its
nodes from the root together, counts the bits in which their paths differ and
leaves a pair as soon as the count exceeds the allowed distance.

To spread the join, fingerprints are grouped by shared bits: if at most three
bits differ, one of four blocks of bits is equal.  Groups that are still large
are divided again by the same rule over their free bits, so no link is lost.  Each group returns a spanning forest of its links, not all
of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored
from parkwatch.llm.components import connected_components

BITS = 64
GROUP_ROWS = 2000      # larger groups are divided further;
DIVISIONS = 3          # after so many times only those that are too large for a task
CHUNK_ROWS = 50_000    # fingerprints joined at once within a task
PAIRS_AT_ONCE = 1 << 19
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle has is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


class Forest:
    """Smallest-index labels of linked nodes, grown from batches of links."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(deeper := self.label[self.label], self.label):
                self.label = deeper


def trie_join(codes: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each code the smallest index that links within its group lead to.

    ``codes`` (unsigned) are distinct and ascending within each group; group k
    is ``codes[starts[k]:starts[k + 1]]``.  A trie node is a range of codes that
    share a path.
    """
    forest = Forest(len(codes))
    ones: dict[int, np.ndarray] = {}

    def split(depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if depth not in ones:
            bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
        return high - (ones[depth][high] - ones[depth][low])

    low, high = starts[:-1], starts[1:]
    todo = [(0, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():  # one code on each side: the bits still to come, all at once
            x, y = a[single], b[single]
            near = (x != y) & (np.bitwise_count(codes[x] ^ codes[y]) <= distance)
            forest.link(x[near], y[near])
            a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a):
            continue
        a_mid, b_mid = split(depth, a, a_end), split(depth, b, b_end)
        cross = a != b  # a node paired with itself has its mixed children once
        steps = [np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
                 np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                 np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, cross]]
        pairs = np.concatenate(steps, axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)]
        if pairs.shape[1]:
            todo.append((depth + 1, pairs))
    return forest.label


def _divide(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal blocks of its free bits added."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << b for b in free[x:y]) for x, y in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _unsigned(mask: int) -> int:
    return mask % (1 << BITS)


def _keyed(codes: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """``codes`` (fp and the mask they have so far) once for each finer mask."""
    finer = F.create_map(*[x for mask, more in masks.items() for x in (
        F.lit(_signed(mask)).cast("long"), F.array(*[F.lit(_signed(m)).cast("long") for m in more]))])
    return (codes.select("fp", F.explode(finer[F.col("mask")]).alias("mask"))
            .withColumn("shared", F.col("fp").bitwiseAND(F.col("mask"))))


def _links(distance: int):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches sorted by group, joined in chunks that end between groups."""
        rest: list[pd.DataFrame] = []

        def joined(rows: pd.DataFrame) -> pd.DataFrame:
            code = rows["fp"].to_numpy().view(np.uint64)
            mask, shared = rows["mask"].to_numpy(), rows["shared"].to_numpy()
            order = np.lexsort((code, shared, mask))
            code, mask, shared = code[order], mask[order], shared[order]
            # Different divisions can lead to the same shared bits, and a code there twice.
            once = np.append(True, (np.diff(mask) != 0) | (np.diff(shared) != 0) | (code[1:] != code[:-1]))
            code, mask, shared = code[once], mask[once], shared[once]
            new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(shared) != 0)) + 1
            root = trie_join(code, np.concatenate([[0], new, [len(code)]]), distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": code[linked].view(np.int64), "b": code[root[linked]].view(np.int64)})

        for batch in batches:
            rest.append(batch)
            if sum(map(len, rest)) >= CHUNK_ROWS:
                rows = pd.concat(rest, ignore_index=True)
                last = rows.iloc[-1]
                open_group = ((rows["mask"] == last["mask"]) & (rows["shared"] == last["shared"])).to_numpy()
                if not open_group.all():
                    yield joined(rows[~open_group])
                rest = [rows[open_group]]
        if rest:
            yield joined(pd.concat(rest, ignore_index=True))

    return join


def link_fingerprints(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, given distinct ones in ``fp``."""
    masks = {0: _divide(0, distance + 1)}
    keyed, groups, division = codes.select("fp", F.lit(0).cast("long").alias("mask")), [], 0
    while masks:
        keyed, division = _keyed(keyed, masks), division + 1
        most = GROUP_ROWS if division <= DIVISIONS else max(GROUP_ROWS, CHUNK_ROWS)
        large = stored(keyed.groupBy("mask", "shared").count().where(F.col("count") > most)
                       .select("mask", "shared"), "large-groups")
        finer = {_unsigned(r["mask"]): None for r in large.select("mask").distinct().collect()}
        # Fingerprints that share all but ``distance`` bits need no division: all of them link.
        masks = {m: _divide(m, distance + 1) for m in finer if BITS - m.bit_count() > distance}
        groups.append(keyed.join(large, ["mask", "shared"], "left_anti") if masks else keyed)
        keyed = keyed.join(large, ["mask", "shared"], "left_semi")
    links = None
    for group in groups:
        found = (group.select("mask", "shared", "fp").repartition("mask", "shared")
                 .sortWithinPartitions("mask", "shared").mapInPandas(_links(distance), "a long, b long"))
        links = found if links is None else links.unionAll(found)
    return links


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                          distance: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """key, fingerprint (16 hex digits), component_id and the ``keep`` columns of every row.

    Rows link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key reachable over links.  Null and empty
    texts have fingerprint 0 and link like any other.  Repeated rows stay, and rows
    that share a key but not a text are told apart.  Rows without a key get a
    fingerprint, and the smallest key near it, if any.  Columns not in ``keep`` are
    not carried, so their names cannot clash.
    """
    prepare(docs.sparkSession)
    marked = stored(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("fp"),
                                *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)]), "fingerprints")
    codes = stored(marked.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("rep")), "codes")
    stars = connected_components(link_fingerprints(codes, distance))
    members = stars.join(codes, stars["node"] == codes["fp"]).select("fp", "rep", "component")
    centres = (stars.select(F.col("component").alias("fp")).distinct().join(codes, "fp")
               .select("fp", "rep", F.col("fp").alias("component")))
    linked = stored(members.unionAll(centres), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("rep").alias("least"))
    placed = (codes.join(linked.join(least, "component").select("fp", "least"), "fp", "left")
              .select("fp", F.coalesce("least", "rep").alias("component_id")))
    return marked.join(placed, "fp", "left").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
        *[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)])
