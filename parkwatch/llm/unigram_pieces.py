"""Encoding texts to pieces of a SentencePiece vocabulary, and back.

A text is cut into the pieces whose log scores have the largest sum (Viterbi);
pieces are looked up in a double-array trie over UTF-8 bytes.  Characters that no
piece covers fall back to one piece per byte.  White space belongs to the word
after it; the vocabulary's marker for it is a space here, so a text that holds
the marker itself survives too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
# What a character without a piece costs beyond the rarest piece.
UNKNOWN_COST = 10.0
MEMO_WORDS = 300_000
# No piece spans from a word to white space, or over a line end.
UNIT = re.compile(r" *[^ \n]+| +|\n")


class DoubleArrayTrie:
    """The child of node n for byte b is slot ``base[n] + b``, if its ``check`` is n; ``value`` is a piece or -1."""

    def __init__(self, pieces: dict[bytes, int]):
        tree: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for byte in piece:
                if byte not in tree[node]:
                    tree[node][byte] = len(tree)
                    tree.append({})
                node = tree[node][byte]
            ends[node] = number
        used = np.zeros(256, bool)
        used[0] = True
        places, bases, begin, todo = [], {}, {}, [(0, 0)]
        while todo:
            node, slot = todo.pop()
            if not tree[node]:
                continue
            children = np.array(sorted(tree[node]))
            base = begin.get(len(children), 1)  # a node with as many children found nothing before it
            while True:  # the first base whose slots are all free, many at a time
                if base + 1024 > len(used):
                    used = np.append(used, np.zeros(len(used) + 1024, bool))
                taken = used[base + np.arange(512)[:, None] + children].any(axis=1)
                if not taken.all():
                    base += int(taken.argmin())
                    break
                base += 512
            bases[slot] = begin[len(children)] = base
            used[base + children] = True
            for byte, child in tree[node].items():
                places.append((base + byte, slot, ends.get(child, -1)))
                todo.append((child, base + byte))
        size = max(p[0] for p in places) + 257
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.base[0] = bases.get(0, 0)
        for slot, parent, piece in places:
            self.base[slot], self.check[slot], self.value[slot] = bases.get(slot, 0), parent, piece


@dataclass
class Pieces:
    """A vocabulary: bytes and log score by piece number, the trie, and the pieces of single bytes."""
    texts: list[bytes]
    scores: list[float]
    trie: DoubleArrayTrie
    of_byte: list[int]

    def __post_init__(self):
        self.unknown = min(self.scores) - UNKNOWN_COST

    def best(self, unit: str) -> list[int]:
        """Piece numbers with the largest sum of scores; of equal ones the path that was found first."""
        data = unit.encode("utf-8", "surrogatepass")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size, unknown = len(data), self.unknown
        total = [0.0] + [-math.inf] * size
        came: list[tuple[int, int]] = [(0, -1)] * (size + 1)
        for start in range(size):
            so_far = total[start]
            if so_far == -math.inf:
                continue  # inside a character
            lead = data[start]
            char_end = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, end, covered = 0, start, False
            while end < size:
                slot = base[node] + data[end]
                if check[slot] != node:
                    break
                node, end = slot, end + 1
                piece = value[node]
                if piece >= 0:
                    covered = covered or end == char_end
                    if so_far + scores[piece] > total[end]:
                        total[end], came[end] = so_far + scores[piece], (start, piece)
            if not covered and so_far + unknown > total[char_end]:
                total[char_end], came[char_end] = so_far + unknown, (start, -1)
        out, end = [], size
        while end:
            start, piece = came[end]
            out.append([piece] if piece >= 0 else [self.of_byte[b] for b in data[start:end]])
            end = start
        return list(chain.from_iterable(reversed(out)))


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model with byte pieces.

    A model trained by merging pairs stores merge ranks, not log scores; its
    pieces get the scores of Zipf's law over those ranks.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    raw = [model.get_score(i) for i in range(size)]
    ranked = max(-s for s in raw) >= size - 1000
    texts, scores, of_byte, named = [], [], [0] * 256, {}
    for i in range(size):
        piece = model.id_to_piece(i)
        scores.append(-math.log(2 - raw[i]) - math.log(math.log(size)) if ranked else raw[i])
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            of_byte[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(MARKER, " ").encode())
            named[texts[-1]] = i
    return Pieces(texts, scores, DoubleArrayTrie(named), of_byte)


class Encoder(dict):
    """Pieces of each unit asked for; remembers up to ``MEMO_WORDS`` units."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, unit: str) -> list[int]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[unit] = found = self.pieces.best(unit)
        return found

    def encode(self, text: str | None) -> list[int] | None:
        """Piece numbers of a text, which is read with a space before it; none for an empty text, null for null."""
        if not text:
            return None if text is None else []
        return list(chain.from_iterable(map(self.__getitem__, UNIT.findall(" " + text))))


def decode(pieces: Pieces, ids: list[int] | np.ndarray | None) -> str | None:
    """The text of piece numbers; numbers of control pieces add nothing."""
    if ids is None:
        return None
    data = b"".join(map(pieces.texts.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))
    return data.removeprefix(b" ").decode("utf-8", "replace")


def encoded(text: Column, pieces: Pieces) -> Column:
    """Struct of a text column's piece numbers ``ids`` and ``exact``, whether they decode to the text again.

    A null text has null ids, an empty text none; both are exact.
    """
    @F.pandas_udf("struct<ids:array<int>,exact:boolean>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(pieces)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": pd.Series([None if x is None else np.array(x, np.int32) for x in ids],
                                                 dtype=object),
                                "exact": [decode(pieces, x) == t for x, t in zip(ids, texts)]})

    return encode(text)


def decoded(ids: Column, pieces: Pieces) -> Column:
    @F.pandas_udf("string")
    def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([decode(pieces, x) for x in rows], dtype=object)

    return restore(ids)
