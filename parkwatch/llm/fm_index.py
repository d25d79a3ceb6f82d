"""A full-text index over sequences of word numbers.

The Burrows-Wheeler transform of the sequence lies in a wavelet tree, so that
phrases are found backwards, one symbol at a time, in steps that do not depend on
the length of the text; positions are restored from sampled suffix positions.
All methods take arrays and answer many phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix start positions in order, by doubling the length that suffixes are sorted by."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    size, width = len(text), 1
    while True:
        after = np.zeros(size, np.int64)
        after[:size - width] = rank[width:] + 1
        pair = rank * (size + 1) + after
        order = np.argsort(pair, kind="stable")
        ranks = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank[order] = ranks
        width *= 2
        if ranks[-1] == size - 1 or width >= size:
            return order


class WaveletTree:
    """Counts of each symbol before each position; one level per bit, zeros before ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
            self.levels.append((shift, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def read(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for shift, ones, zeros in self.levels:
            one = ones[at + 1] != ones[at]
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones[at], at - ones[at])
        return symbol


class FMIndex:
    """Index of a sequence of positive integers."""

    SAMPLE = 16

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # smaller than every symbol
        order = suffix_array(text)
        last = text[order - 1]
        self.top = int(text.max())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.top + 1))])
        self.tree = WaveletTree(last, max(1, self.top.bit_length()))
        self.sampled = order % self.SAMPLE == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence of phrases of one length, a row each."""
        live = np.flatnonzero((phrases <= self.top).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.before[-1])
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, column]
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = self.before[symbol] + self.tree.rank(symbol, high)
            found = low < high
            live, low, high = live[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(live, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ranks: steps back in the text until a sampled position is met."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(~self.sampled[at])
        while len(open_rows):
            here = at[open_rows]
            symbol = self.tree.read(here)
            at[open_rows] = self.before[symbol] + self.tree.rank(symbol, here)
            steps[open_rows] += 1
            open_rows = open_rows[~self.sampled[at[open_rows]]]
        return self.samples[self.sample_at[at]] + steps
