"""Removing passages that repeat across documents, exactly, by sorted suffixes.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with
a smaller id.  Equal strings have to meet in one task first:

1. Every string is named by its anchor, the 16-byte stretch inside it with the
   smallest hash.  Neighbouring strings mostly share their anchor and travel
   together, as one piece of text.
2. Anchors of a single document cannot repeat; only pieces with shared anchors
   go on.  Of equal pieces in a block only those of the smallest document do: the
   others repeat it from end to end.  An anchor with very many different pieces,
   say the start of a footer that follows another text each time, would bring them
   all to one task: its pieces are cut into single strings, each named by a hash of
   all its bytes, which spread over all buckets.
3. The pieces of a bucket of anchors are sorted as one collection, column by
   column from their ends: each round puts one more symbol of every piece before
   its suffixes, and the order follows from the collection's Burrows-Wheeler
   transform of the round before.  Neighbours in the final order that share
   ``LENGTH`` bytes are repeats.

Documents travel in compressed blocks, so a shuffle moves few and large rows.
Strings are judged on the input, not on what is left of it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored

LENGTH = 50
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1    # anchors inside one string, and most strings in one piece
BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 3_000_000      # text per bucket of anchors, about
COLLECTION_BYTES = 100_000    # text that is sorted together, about: it fits in a processor's cache
WORDS = (*range(0, LENGTH - 8, 8), LENGTH - 8)  # where the eight-byte words that cover a string start
CROWDED = 50_000              # different pieces of one anchor that still meet in one task, about
SLICE = 1 << 19
EDGE = 0xFF                   # no byte of UTF-8
NO_ID = np.iinfo(np.int64).max

BLOCK_TYPE = "block long, n_bytes long, ids binary, sizes binary, data binary"
SUMMARY_TYPE = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids: list[int] = []
    texts: list[bytes] = []

    def block() -> pd.DataFrame:
        data = b"".join(texts)
        return pd.DataFrame({"block": [int.from_bytes(os.urandom(8), "big", signed=True)], "n_bytes": [len(data)],
                             "ids": [np.array(ids, np.int64).tobytes()],
                             "sizes": [np.array([len(t) for t in texts], np.int64).tobytes()],
                             "data": [zstandard.compress(data, 3)]})

    size = 0
    for batch in batches:
        for key, missing, text in zip(batch["id"], batch["id"].isna(), batch["text"]):
            ids.append(NO_ID if missing else int(key))
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def _read(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ends and bytes of a block's documents."""
    return (np.frombuffer(row.ids, np.int64), np.cumsum(np.frombuffer(row.sizes, np.int64)),
            np.frombuffer(zstandard.decompress(row.data), np.uint8))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts[i]`` to ``starts[i] + counts[i]``, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _codes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    word = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)).copy()
    code = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(32)
    return code


def pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor of every piece of the documents that end at ``ends``.

    A piece covers neighbouring strings with one anchor; every string that lies
    within a document is in exactly one piece.
    """
    begins = np.concatenate([[0], ends[:-1]])
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(begins, ends - LENGTH + 1), 1)
    np.add.at(edge, ends, -1)
    inside = np.cumsum(edge[:-1]) == 0
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    found = []
    for at in range(0, len(data), SLICE):
        size = min(SLICE, len(data) - at)
        code = _codes(padded[at:at + size + LENGTH - 1])
        width = 1
        while 2 * width <= SPAN:
            code = np.minimum(code[:-width], code[width:])
            width *= 2
        code = np.minimum(code[:size], code[SPAN - width:][:size])
        ok = inside[at:at + size]
        new = np.append(True, (code[1:] != code[:-1]) | (ok[1:] != ok[:-1]))
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, size))
        start, count = start[ok[start]], count[ok[start]]
        parts = -(-count // SPAN)  # a repetitive text keeps its anchor for long
        part = _spread(np.zeros_like(parts), parts)
        start, count = np.repeat(start, parts) + part * SPAN, np.minimum(SPAN, np.repeat(count, parts) - part * SPAN)
        found.append((start + at, count, code[start]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_bucket(anchor: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by bucket, and the buckets with the places where they start."""
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    return order, names.astype(np.int64), np.append(starts, len(order))


def _word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))[at]


def _mixed(*words: np.ndarray) -> np.ndarray:
    """One hash of several words, row by row."""
    code = np.zeros(len(words[0]), np.uint64)
    for word in words:
        code = (code ^ word) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(31)
    return code


def _distinct_anchors(ends: np.ndarray, start: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a block's pieces in order, and which of them several of its documents have."""
    order = np.argsort(anchor, kind="stable")
    doc, anchor = np.searchsorted(ends, start[order], side="right"), anchor[order]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(anchor)) - 1 if len(first) else first
    return anchor[first], doc[first] != doc[last]


def _contexts(data: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray,
              anchors: np.ndarray) -> np.ndarray:
    """How many different pieces each of the sorted ``anchors`` has, as a power of two that is no less.

    Pieces that are equal at both ends count as one.
    """
    if not len(start):
        return np.zeros(0, np.uint8)
    code = _mixed(anchor, _word(data, start), _word(data, start + count + LENGTH - 9), count.astype(np.uint64))
    _, one = np.unique(code, return_index=True)
    return np.ceil(np.log2(np.bincount(np.searchsorted(anchors, anchor[one]), minlength=len(anchors)))).astype(np.uint8)


def _anchors(buckets: int):
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, ends, data = _read(row)
                start, count, each = pieces(data, ends)
                anchor, several = _distinct_anchors(ends, start, each)
                contexts = _contexts(data, start, count, each, anchor)
                order, names, cuts = _by_bucket(anchor, buckets)
                low, several, contexts = anchor[order].astype(np.uint32), several[order], contexts[order]
                spans = list(zip(cuts, cuts[1:]))
                yield pd.DataFrame({"block": row.block, "bucket": names,
                                    "anchors": [low[a:b].tobytes() for a, b in spans],
                                    "several": [np.packbits(several[a:b]).tobytes() for a, b in spans],
                                    "contexts": [contexts[a:b].tobytes() for a, b in spans]})

    return anchors


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """For the anchors of one bucket, by block: whether several documents have them, and which are crowded, if any."""
    each = [np.frombuffer(x, np.uint32) for x in rows["anchors"]]
    anchor = np.concatenate(each)
    several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(e))
                              for x, e in zip(rows["several"], each)]).astype(bool)
    _, name, count = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = count > 1
    shared[name[several]] = True
    contexts = np.exp2(np.frombuffer(b"".join(rows["contexts"]), np.uint8).astype(np.float64))
    crowded = shared & (np.bincount(name, contexts) > CROWDED)
    cuts = np.cumsum([len(e) for e in each])[:-1]
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                         "shared": [np.packbits(b).tobytes() for b in np.split(shared[name], cuts)],
                         "crowded": [np.packbits(b).tobytes() if b.any() else None
                                     for b in np.split(crowded[name], cuts)]})


def _repeat_within(data: np.ndarray, start: np.ndarray, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which pieces stand in a smaller document of the same block too."""
    text, names = data.tobytes(), {}
    name = np.fromiter((names.setdefault(text[a:b], len(names))
                        for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist())), np.int64, len(start))
    least = np.full(len(names), NO_ID)
    np.minimum.at(least, name, doc)
    return doc > least[name]


def _marked(anchor: np.ndarray, buckets: int, answers, mark: str) -> np.ndarray:
    """Those of a block's distinct anchors that the answers of their buckets mark, in order."""
    order, names, cuts = _by_bucket(anchor, buckets)
    bits = {r["bucket"]: r[mark] for r in answers}
    found = [anchor[order[a:b]][np.unpackbits(np.frombuffer(bits[n], np.uint8), count=b - a).astype(bool)]
             for n, a, b in zip(names.tolist(), cuts, cuts[1:]) if bits[n] is not None]
    return np.sort(np.concatenate(found)) if found else anchor[:0]


def _single_strings(data: np.ndarray, start: np.ndarray, count: np.ndarray, doc: np.ndarray):
    """Start, document and hash of every string of some pieces, and which a smaller document of the block has too."""
    start, doc = _spread(start, count), np.repeat(doc, count)
    gone = [_repeat_within(data, start[at:at + SLICE], np.ones(min(SLICE, len(start) - at), np.int64), doc[at:at + SLICE])
            for at in range(0, len(start), SLICE)]
    code = _mixed(*(_word(data, start + at) for at in WORDS))
    return start, doc, code, np.concatenate(gone)


def _shared_pieces(buckets: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends, data = _read(row)
                start, count, anchor = pieces(data, ends)
                distinct, _ = _distinct_anchors(ends, start, anchor)
                wanted = _marked(distinct, buckets, row.answers, "shared")
                crowded = _marked(distinct, buckets, row.answers, "crowded")
                if not len(wanted):
                    continue
                place = np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)
                keep = wanted[place] == anchor
                start, count, anchor = start[keep], count[keep], anchor[keep]
                doc = ids[np.searchsorted(ends, start, side="right")]
                gone = _repeat_within(data, start, count, doc)
                cut = ~gone & np.isin(anchor, crowded)
                if cut.any():
                    one, of, code, again = _single_strings(data, start[cut], count[cut], doc[cut])
                    start, count = np.append(start[~cut], one), np.append(count[~cut], np.ones_like(one))
                    doc, anchor = np.append(doc[~cut], of), np.append(anchor[~cut], code)
                    gone = np.append(gone[~cut], again)
                # Already answered: a bucket of its own, below zero, and no text.
                out = [(row.block, -1 - (row.block & NO_ID), start[gone].astype(np.uint32).tobytes(),
                        count[gone].astype(np.uint8).tobytes(), None, None)] if gone.any() else []
                start, count, anchor, doc = start[~gone], count[~gone], anchor[~gone], doc[~gone]
                order, names, cuts = _by_bucket(anchor, buckets)
                start, count, doc = start[order], count[order], doc[order]
                for name, a, b in zip(names, cuts, cuts[1:]):
                    text = data[_spread(start[a:b], count[a:b] + LENGTH - 1)]
                    out.append((row.block, name, start[a:b].astype(np.uint32).tobytes(),
                                count[a:b].astype(np.uint8).tobytes(), doc[a:b].tobytes(),
                                zstandard.compress(text.tobytes(), 3)))
                yield pd.DataFrame(out, columns=["block", "bucket", "starts", "counts", "docs", "text"])

    return cut


def sorted_suffixes(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start positions in ``flat`` of all suffixes of a collection, in order.

    Each string stands after an ``EDGE`` byte and stops at its end.  A round has
    the suffixes of up to one symbol more than the round before: the empty ones,
    then the old ones with the symbol before them, sorted by that symbol alone.
    Those symbols are the Burrows-Wheeler transform of the round.  Whole strings,
    which stand after an ``EDGE``, sort last and have nothing to grow by.
    """
    order = ends
    while True:
        before = order - 1
        transform = flat.take(before, mode="clip")
        grown = np.argsort(transform, kind="stable")[:np.count_nonzero(transform != EDGE)]
        if len(grown) + len(ends) == len(order):
            return order
        order = np.concatenate([ends, before.take(grown, mode="clip")])


def first_document(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document of each string of ``LENGTH`` bytes, by position in the joined texts; and the texts' starts."""
    flat = np.frombuffer(b"".join(b"\xff" + t for t in texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int32)
    ends = np.cumsum(size + 1, dtype=np.int32)
    starts = ends - size
    order = sorted_suffixes(flat, ends)
    owner = np.repeat(np.arange(len(texts)), size + 1)
    order = order[order < len(flat)]
    owners = owner[order]
    whole = order + LENGTH <= ends[owners]
    order, owners = order[whole], owners[whole]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for at in WORDS:  # common prefixes of neighbours
        word = _word(flat, order + at)
        new[1:] |= word[1:] != word[:-1]
    first = np.full(len(flat), NO_ID)
    least = np.minimum.reduceat(docs[owners], np.flatnonzero(new))
    first[order] = least[np.cumsum(new) - 1]
    return first, starts


def collections(texts: list[bytes]) -> list[np.ndarray]:
    """Numbers of the pieces to be sorted together: all with one anchor are in one collection.

    A piece's anchor is the smallest hash in it.
    """
    size = np.array([len(t) for t in texts])
    ends = np.cumsum(size)
    code = np.append(_codes(np.frombuffer(b"".join(texts), np.uint8)), np.zeros(ANCHOR, np.uint64))
    anchor = np.minimum.reduceat(code, np.stack([ends - size, ends - ANCHOR + 1], axis=1).ravel())[::2]
    order = np.argsort(anchor, kind="stable")
    new = np.flatnonzero(np.diff(anchor[order])) + 1
    share = np.cumsum(size[order]) // COLLECTION_BYTES
    return np.split(order, new[np.flatnonzero(np.diff(share[new])) + 1])


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """For the pieces of one bucket, by block: stretches of strings that a smaller document has too."""
    if rows["text"].isna().all():
        return rows[["block", "starts", "counts"]]
    counts = [np.frombuffer(x, np.uint8).astype(np.int64) for x in rows["counts"]]
    count, doc = np.concatenate(counts), np.concatenate([np.frombuffer(x, np.int64) for x in rows["docs"]])
    start = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["starts"]]).astype(np.int64)
    text = b"".join(map(zstandard.decompress, rows["text"]))
    stops = np.cumsum(count + LENGTH - 1)
    names: dict[bytes, int] = {}
    name = np.fromiter((names.setdefault(text[a:b], len(names))
                        for a, b in zip((stops - count - LENGTH + 1).tolist(), stops.tolist())), np.int64, len(count))
    least = np.full(len(names), NO_ID)
    np.minimum.at(least, name, doc)
    texts, parts, done = list(names), [], 0
    starts = np.zeros(len(texts), np.int64)
    for some in collections(texts):
        part, start_of = first_document([texts[i] for i in some], least[some])
        starts[some] = start_of + done
        parts.append(part)
        done += len(part)
    gone = np.concatenate(parts)[_spread(starts[name], count)] < np.repeat(doc, count)
    piece = np.repeat(np.arange(len(count)), count)
    place = _spread(start, count)
    turn = np.append(True, (gone[1:] != gone[:-1]) | (piece[1:] != piece[:-1]))
    run = np.flatnonzero(turn)
    length = np.diff(np.append(run, len(gone)))
    run, length = run[gone[run]], length[gone[run]]
    block = np.repeat(np.arange(len(rows)), [len(c) for c in counts])[piece[run]]
    cuts = np.searchsorted(block, np.arange(len(rows) + 1))
    return pd.DataFrame({"block": rows["block"],
                         "starts": [place[run[a:b]].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])],
                         "counts": [length[a:b].astype(np.uint8).tobytes() for a, b in zip(cuts, cuts[1:])]})


def removed_bytes(size: int, answers) -> np.ndarray:
    """Which bytes of a block lie under a repeated string."""
    cover = np.zeros(size + 1, np.int32)
    for r in answers if answers is not None else ():
        start = np.frombuffer(r["starts"], np.uint32).astype(np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + np.frombuffer(r["counts"], np.uint8) + LENGTH - 1, -1)
    return np.cumsum(cover[:-1]) > 0


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids, ends, data = _read(row)
            gone = removed_bytes(len(data), row.answers)
            out = []
            for key, a, b in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                cut = gone[a:b]
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                out.append((None if key == NO_ID else key, b - a, int(cut.sum()), spans,
                            hashlib.sha256(data[a:b][~cut].tobytes()).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype(
                {"id": "Int64"})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes, n_removed, n_spans and kept_sha256 of every row.

    A null text is empty; texts under ``LENGTH`` bytes lose nothing.  Rows with
    equal keys count as one document, as each other's copies they stay.  Rows
    without a key come after all others.  Other columns are not carried, so their
    names cannot clash.
    """
    spark = docs.sparkSession
    prepare(spark)
    blocks = stored(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                    .mapInPandas(_blocks, BLOCK_TYPE), "blocks")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    anchors = blocks.mapInPandas(_anchors(buckets), "block long, bucket long, anchors binary, several binary, contexts binary")
    shared = (anchors.groupBy("bucket").applyInPandas(_shared, "block long, bucket long, shared binary, crowded binary")
              .groupBy("block").agg(F.collect_list(F.struct("bucket", "shared", "crowded")).alias("answers")))
    found = (blocks.join(shared, "block").mapInPandas(
        _shared_pieces(buckets),
        "block long, bucket long, starts binary, counts binary, docs binary, text binary")
        .groupBy("bucket").applyInPandas(_repeats, "block long, starts binary, counts binary")
        .groupBy("block").agg(F.collect_list(F.struct("starts", "counts")).alias("answers")))
    return (blocks.join(found, "block", "left").mapInPandas(_summaries, SUMMARY_TYPE)
            .withColumnRenamed("id", key))
