"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words that equals itself shifted by its period and that no
neighbouring word extends.  Runs are found with a dictionary of basic factors:
every stretch of 1, 2, 4, ... words gets a number, equal stretches the same one.
Where a factor occurs again within twice its length, the distance proposes a
period; equal distances at neighbouring places are one proposal.  Each proposal
is extended both ways by comparing factor numbers, from long factors to short.

The distance to the next occurrence is always the smallest period of the text it
spans, and a run of at least three periods is proposed by the first factor length
that reaches its period, so no run is missed and none has a longer period than
it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
WORDS_AT_ONCE = 1 << 18  # texts are searched together up to this many words; a longer text alone

RUNS = "runs array<struct<start long, length long, period long>>, collapsed string"


def _basic_factors(symbols: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Numbers of the factors of each power-of-two length by place, and the places whose factor repeats.

    Factors that occur once, and the place after the end, have numbers of their own.
    """
    size = len(symbols)
    names, places = [], []
    at, keys = np.arange(size), symbols
    while len(at):
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[number] > 1
        name = np.arange(size, 2 * size + 1)
        at, number = at[again], number[again]
        name[at] = number
        names.append(name)
        places.append(at)
        length = 1 << (len(names) - 1)
        whole = at + length < size
        after = name[at[whole] + length]
        repeats = after < size
        at, keys = at[whole][repeats], number[whole][repeats] * np.int64(size) + after[repeats]
    return names, places


def _proposals(names: list[np.ndarray], places: list[np.ndarray]) -> np.ndarray:
    """Rows (place, period) where the next occurrence of a factor lies within twice its length."""
    found = [np.zeros((0, 2), np.int64)]
    for level, (name, at) in enumerate(zip(names, places)):
        order = at[np.argsort(name[at], kind="stable")]
        gap = np.diff(order)
        near = (name[order[1:]] == name[order[:-1]]) & (gap <= 2 << level)
        distance = np.zeros(len(name), np.int64)
        distance[order[:-1][near]] = gap[near]
        first = np.flatnonzero((distance > 0) & (distance != np.append(0, distance[:-1])))
        found.append(np.stack([first, distance[first]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def runs_of(symbols: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of symbols, by start, then period."""
    names, places = _basic_factors(symbols)
    low, period = _proposals(names, places).T
    high = low + period
    for level in reversed(range(len(names))):  # the other way: the same for the text before
        name, length = names[level], 1 << level
        inside = low >= length
        same = inside & (name[np.where(inside, low - length, 0)] == name[np.where(inside, high - length, -1)])
        low, high = low - same * length, high - same * length
    start, end = low, high
    for level in reversed(range(len(names))):
        name, length = names[level], 1 << level
        end = end + (name[end - period] == name[end]) * length
    long = end - start >= np.maximum(min_words, min_periods * period)
    return np.unique(np.stack([start, end - start, period], axis=1)[long], axis=0)


def _together(texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are searched at once."""
    first = words = 0
    for i, text in enumerate(texts):
        if words and words + len(text) > WORDS_AT_ONCE:
            yield first, i
            first, words = i, 0
        words += len(text)
    yield first, len(texts)


def find_runs(texts: list[str | None], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> pd.DataFrame:
    """``runs`` and ``collapsed`` of each text (see ``periodic_runs``)."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    runs, collapsed = [], []
    for first, last in _together(split):
        sizes = [len(words) for words in split[first:last]]
        starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        flat = np.empty(starts[-1], object)
        flat[:] = [w for words in split[first:last] for w in words]
        word, different = pd.factorize(flat)
        # A word of one text is another symbol than the same word of the next text.
        symbols = np.repeat(np.arange(len(sizes)), sizes) * np.int64(len(different)) + word
        found = runs_of(symbols, min_words, min_periods)
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        keep = np.cumsum(change)[:-1] == 0
        of_text = np.searchsorted(found[:, 0], starts)
        for i, words in enumerate(split[first:last]):
            own = found[of_text[i]:of_text[i + 1]]
            runs.append([{"start": s - int(starts[i]), "length": n, "period": p} for s, n, p in own.tolist()])
            kept = flat[starts[i]:starts[i + 1]][keep[starts[i]:starts[i + 1]]] if len(own) else words
            collapsed.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
    return pd.DataFrame({"runs": runs, "collapsed": collapsed})


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """A struct of the runs of a text and the text without their repetitions.

    Words are split at ASCII white space and numbered from 0.  ``runs`` lists
    start, length and period in words of each run of at least ``min_words`` words
    and ``min_periods`` (3 or more) periods, by start, then period.  ``collapsed``
    joins by single spaces the words that stand in no run or in the first period of
    every run they stand in.  Null and empty texts have no runs and collapse to "".
    Each row stands alone, so repeated rows and other columns change nothing.
    """
    @F.pandas_udf(RUNS)
    def found(texts: pd.Series) -> pd.DataFrame:
        return find_runs(list(texts), min_words, min_periods)

    return found(text)
