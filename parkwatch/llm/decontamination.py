"""Benchmark decontamination: find and cut benchmark passages in training texts.

A passage is ``window`` consecutive words of a benchmark item (a shorter item is
one passage).  Each batch of documents is a shard with a full-text index of its
own, in which all passages are searched at once.  Words that no benchmark item
has cannot lie in a passage, so a shard indexes only the stretches between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored
from parkwatch.llm.fm_index import FMIndex

WINDOW = 10
BLOCK_CHARS = 2_000_000  # benchmark text that is searched at once, about
FOUND_TYPE = "struct<n_words:long,hit:array<int>,items:array<string>>"

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES).split()


class Vocabulary(dict):
    """Numbers of the benchmark's words, from 2; other words are 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Passages:
    """All passages of benchmark items (pairs of id and text), by length."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.vocabulary = Vocabulary()
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words(text)]
            size = min(window, len(codes))
            for at in range(len(codes) - size + 1 if size else 0):
                owners[tuple(codes[at:at + size])].add(item)
        by_size = defaultdict(list)
        for passage in owners:
            by_size[len(passage)].append(passage)
        self.groups = [(np.array(found, np.int64), [sorted(owners[p]) for p in found]) for found in by_size.values()]
        self.shortest = min(by_size, default=0)

    def search(self, texts: list[str | None]) -> list[dict]:
        """n_words, hit (ascending numbers of words inside passages) and items (ids) of each text."""
        out, stretches, owner, first = [], [], [], []
        for number, text in enumerate(texts):
            tokens = words(text)
            out.append({"n_words": len(tokens), "hit": [], "items": []})
            if not self.shortest:
                continue
            codes = np.fromiter(map(self.vocabulary.__getitem__, tokens), np.int64, len(tokens))
            gaps = np.flatnonzero(np.concatenate([[True], codes == 0, [True]]))
            for k in np.flatnonzero(np.diff(gaps) > self.shortest):
                start, end = gaps[k], gaps[k + 1] - 1
                stretches += [codes[start:end], [1]]  # 1 parts stretches
                owner.append(number)
                first.append(start)
        if not stretches:
            return out
        index = FMIndex(np.concatenate(stretches).astype(np.int64))
        begins = np.cumsum([0] + [len(s) + 1 for s in stretches[::2]])[:-1]
        hits, items = defaultdict(set), defaultdict(set)
        for passages, ids in self.groups:
            which, at = index.find(passages)
            stretch = np.searchsorted(begins, at, side="right") - 1
            for p, k, word in zip(which.tolist(), stretch.tolist(), (at - begins[stretch]).tolist()):
                start = int(first[k]) + word
                hits[owner[k]].update(range(start, start + passages.shape[1]))
                items[owner[k]].update(ids[p])
        for number in hits:
            out[number] |= {"hit": sorted(hits[number]), "items": sorted(items[number])}
        return out


def found_in(text: Column, passages: Passages) -> Column:
    @F.pandas_udf(FOUND_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(passages.search(list(texts)), columns=["n_words", "hit", "items"])

    return search(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, found: str = "found") -> DataFrame:
    """``docs`` with a column ``found``: n_words, hit (word numbers) and items (ids as text).

    A column of that name is replaced; all others stay.  Null and empty texts
    have no words.  Repeated items count once per id, items without words never;
    a null id is written as an empty one.  An empty benchmark hits nothing.

    Passages go to the executors in blocks of bounded size; a benchmark of several
    blocks takes a pass over the texts for each.
    """
    prepare(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    out = docs
    for number in range(blocks):
        passages = Passages(map(tuple, items.where(block == number).distinct().collect()), window)
        now = found_in(F.col(text), passages)
        if number:
            out = stored(out, "searched").withColumn("_now", now)
            now = F.struct(F.col("_now.n_words"), F.array_sort(F.array_union(f"{found}.hit", "_now.hit")).alias("hit"),
                           F.array_sort(F.array_union(f"{found}.items", "_now.items")).alias("items"))
        out = out.withColumn(found, now).drop("_now")
    return out


def cut_words(text: str | None, hit: np.ndarray | list[int] | None) -> str | None:
    """The text without the given words and what stands between neighbours of them."""
    if text is None or hit is None or not len(hit):
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    hit = np.asarray(hit)
    breaks = np.flatnonzero(np.diff(hit) > 1)
    out, done = [], 0
    for first, last in zip(hit[np.concatenate([[0], breaks + 1])], hit[np.append(breaks, -1)]):
        out.append(text[done:spans[first][0]])
        done = spans[last][1]
    return "".join([*out, text[done:]])


def without_passages(text: Column, hit: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, h) for t, h in zip(texts, hits)], dtype=object)

    return cut(text, hit)
