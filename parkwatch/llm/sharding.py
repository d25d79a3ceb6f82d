"""Sharding by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone; no ring
or lookup table exists.  Growing from n to n + 1 shards moves about 1/(n + 1) of
the keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key.

    Every key jumps ahead through the shard numbers, driven by a linear
    congruential generator seeded with the key; its last jump below ``shards``
    is its shard.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = ahead[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        stretch = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[live] = ((shard[live] + 1) * stretch).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a 64-bit key column without nulls."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return place(key)


def assign_shards(docs: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Shard and slot of every row: key, size, text_crc32, shard, slot, grown_shard.

    ``grown_shard`` is the shard once one more is appended.  ``size`` is the
    text's UTF-8 length plus 8; a null text counts as empty.  Rows with a null
    key share one shard.  Repeated rows keep a slot each.  Other columns are not
    carried, so their names cannot clash.

    Slots count gaplessly from 0 within a shard.  Each shard's rows are numbered
    in many lanes at once; a lane starts where the lanes before it end.
    """
    spark = docs.sparkSession
    prepare(spark)
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    hashed = F.xxhash64(F.col(key))
    rows = stored(
        docs.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
                    F.crc32(body).alias("text_crc32"),
                    shard_of(hashed, shards).alias("shard"),
                    shard_of(hashed, shards + 1).alias("grown_shard")), "shards")
    rows = rows.withColumn("lane", F.pmod(F.xxhash64(F.col(key), "size", "text_crc32", F.lit("lane")),
                                          F.lit(lanes)))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "lane").count()
              .select("shard", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    in_lane = Window.partitionBy("shard", "lane").orderBy(F.col(key), "size", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(in_lane) - 1)
            .join(F.broadcast(starts), ["shard", "lane"])  # at most shards x lanes rows
            .select(F.col(key), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))
