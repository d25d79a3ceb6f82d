"""Nearest neighbours by largest inner product, with a permutation index.

A vector is represented by the order in which it meets its nearest pivots.  Each
pivot has an inverted file that holds how early it comes for every vector of a
segment.  A query adds up the files of its own nearest pivots, which ranks
vectors by footrule distance between the orders, and the best ranked share of
each segment is scored on the original vectors.

The order of pivots tells a vector's direction, not its length, which inner
products grow with.  Vectors of unequal length are therefore ranked within bands
of length, and longer bands get a larger part of the share.

Every vector is indexed; pivots come from a bounded sample.  On 64-dimensional
vectors without clusters the defaults find 95 % of the true neighbours; a share of
1 scores every row and finds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.common import bounded_sample, prepare, stored
from parkwatch.session import new_run_dir

PIVOTS = 256
PREFIX = 64            # nearest pivots that represent a vector
SHARE = 0.15           # of each segment that is scored exactly
LEAST_SCORED = 400     # rows of a segment scored exactly, at least
BANDS = 16             # of vector length in a segment
EQUAL_LENGTHS = 1.01   # lengths that differ by no more than this factor are one band
SEGMENT_ROWS = 1 << 14
QUERIES_AT_ONCE = 4096
PIVOT_SAMPLE = 4 * PIVOTS
HITS = "query_id long, vec_id long, score double"


def closeness(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Row per vector, column per pivot: ``prefix`` for the nearest pivot down to 1, 0 for pivots beyond."""
    near = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]
    out = np.zeros((len(vectors), len(pivots)), np.uint8)
    np.put_along_axis(out, near, np.arange(prefix, 0, -1, dtype=np.uint8)[None], axis=1)
    return out


def length_bands(vectors: np.ndarray, scored: int) -> list[tuple[np.ndarray, int]]:
    """Rows of each band of length, longest first, and how many of them to score: by their squared lengths."""
    squares = np.square(vectors, dtype=np.float64).sum(axis=1)
    if squares.max() <= EQUAL_LENGTHS ** 2 * squares.min():
        return [(np.arange(len(vectors)), scored)]
    bands, weight = [], squares.sum()
    for rows in np.array_split(np.argsort(-squares, kind="stable"), min(BANDS, len(vectors))):
        part = squares[rows].sum()
        most = min(len(rows), scored, int(np.ceil(scored * min(1.0, part / weight)))) if weight > 0 else 0
        bands.append((np.sort(rows), most))
        scored, weight = scored - most, weight - part
    return [(rows, most) for rows, most in bands if most]


class Segment:
    """An index over some of the vectors: their ids, and a file per pivot.  Repeated rows are held once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int, share: float = SHARE):
        order = np.argsort(ids, kind="stable")  # equal vectors rank by id
        ids, vectors = ids[order], vectors[order]
        if (ids[1:] == ids[:-1]).any():
            seen: dict[tuple[int, bytes], int] = {}
            for row, (key, vector) in enumerate(zip(ids.tolist(), vectors)):
                seen.setdefault((key, vector.tobytes()), row)
            ids, vectors = ids[list(seen.values())], vectors[list(seen.values())]
        self.ids, self.vectors = ids, vectors
        self.files = np.ascontiguousarray(closeness(self.vectors, pivots, prefix).T)
        self.scored = min(len(ids), max(LEAST_SCORED, int(np.ceil(share * len(ids)))))
        self.bands = length_bands(self.vectors, self.scored)
        self.last = np.arange(len(ids) - 1, -1, -1)

    def search(self, query: int, vector: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own, best first."""
        used = np.flatnonzero(near)
        # The footrule distance of two orders is a constant less twice this sum.
        common = np.minimum(self.files[used], near[used, None]).sum(axis=0, dtype=np.int64)
        rank = common * len(self.ids) + self.last
        rows = (np.concatenate([band[np.argpartition(-rank[band], most - 1)[:most]] for band, most in self.bands])
                if self.scored < len(rank) else np.arange(len(rank)))
        rows = rows[self.ids[rows] != query]
        rough = self.vectors[rows] @ vector
        if len(rows) > k:  # all that single precision can't tell from the k-th go on
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-5 * max(1.0, np.abs(rough).max())]
        scores = self.vectors[rows].astype(np.float64) @ vector.astype(np.float64)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _search_all(pivots: np.ndarray, prefix: int, share: float, query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = closeness(queries, pivots, prefix)

        def found(rows: list[pd.DataFrame]) -> pd.DataFrame:
            ids = np.concatenate([r["id"].to_numpy() for r in rows])
            segment = Segment(ids, np.stack([v for r in rows for v in r["vector"]]), pivots, prefix, share)
            hits = [segment.search(q, v, n, k) for q, v, n in zip(query_ids, queries, near)]
            return pd.DataFrame({"query_id": np.repeat(query_ids, [len(h[0]) for h in hits]),
                                 "vec_id": np.concatenate([h[0] for h in hits]),
                                 "score": np.concatenate([h[1] for h in hits])})

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SEGMENT_ROWS:
                yield found(waiting)
                waiting = []
        if any(map(len, waiting)):
            yield found(waiting)

    return search


def _matrix(vectors: list) -> np.ndarray:
    return np.array(vectors, np.float32)


def nearest(table: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id",
            vector: str = "embedding", share: float = SHARE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows found for each query row.

    Queries are the rows whose key ``every`` divides; the row itself is no
    neighbour.  ``share`` of the rows are scored on their vectors: 1 finds all true
    neighbours.  Equal scores rank by key.  Rows that repeat both key and vector
    count once.  Rows without key, null, empty and zero vectors, those with null or
    non-finite components and those of another length than most take no part.
    Other columns are not read.

    Queries are broadcast in blocks of ``QUERIES_AT_ONCE``; each block is one pass
    over the vectors, whose result is written before the next one starts.
    """
    spark = table.sparkSession
    prepare(spark)
    wide = table.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = wide.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = wide.where(F.size("vector") == (length["n"] if length else 0))
    sample = bounded_sample(rows, "id", PIVOT_SAMPLE).distinct().orderBy("id", "vector").collect()
    pivots = list(dict.fromkeys(tuple(r["vector"]) for r in sample))[:PIVOTS]
    prefix = min(PREFIX, len(pivots))
    asked = stored(rows.where(F.pmod("id", F.lit(every)) == 0).distinct(), "nearest-queries")
    blocks = 1 + asked.count() // QUERIES_AT_ONCE
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = new_run_dir(spark, "nearest")
    ranked = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranked.write.parquet(path)
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        if queries:
            search = _search_all(_matrix(pivots), prefix, share, np.array([q["id"] for q in queries]),
                                 _matrix([q["vector"] for q in queries]), k)
            hits = rows.mapInPandas(search, HITS).distinct()  # a repeated row may lie in two segments
            (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
             .select(ranked.columns).write.mode("append").parquet(path))
    return spark.read.schema(ranked.schema).parquet(path)
