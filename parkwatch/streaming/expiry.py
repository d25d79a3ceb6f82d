"""Deleting expired items from the message table.

The table keeps every write in folders by the day it expires.  An item is expired
when its newest write is; then all of its writes go, so that no older one comes
back.  Days on which every write belongs to expired items are dropped whole, days
with others are written anew without them, and all other days are not read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkwatch.operators.keyed import last_per_key
from parkwatch.streaming.tables import BatchTables

NEVER = "never"
DAY_SECONDS = 86_400


def expiry_day(ttl: Column) -> Column:
    """The day, counted from the epoch, on which an item expires, as text."""
    return F.coalesce(F.floor(ttl / DAY_SECONDS).cast("string"), F.lit(NEVER))


def purge_expired(tables: BatchTables, as_of: int, table: str = "message_table") -> None:
    """Delete the items whose newest write has expired at ``as_of`` (epoch seconds), with all their writes.

    Run it while no consumer writes to the table.  Folders made by ``tables`` itself
    are removed from disk; those of earlier runs are left to ``unused_folders``.
    """
    writes = tables.read(table)
    if writes is None:
        return
    newest = last_per_key(writes.select("id", "seq", "ttl"), ["id"], ["seq"])
    expired = newest.where(F.col("ttl") <= as_of).select("id", F.lit(True).alias("gone")).persist()
    day = expiry_day(F.col("ttl"))
    days = (writes.select("id", day.alias("day")).join(expired, "id", "left")
            .groupBy("day").agg(F.count("gone").alias("gone"), F.count(F.lit(1)).alias("all"))).where("gone > 0").collect()
    mixed = tables.read(table, [d["day"] for d in days if d["gone"] < d["all"]])
    tables.replace(table, mixed.join(expired, "id", "left_anti").select(*writes.columns), day, [d["day"] for d in days])
    tables.commit()
    expired.unpersist()
