"""The stored message table: last-write-wins resolution, expiry, change feed.

The table is an append-only log of writes; a write replaces the whole item
with the same ``id``.  Readers resolve the current items on read, which also
keeps the history the change feed needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.dates import ticket_month
from parkwatch.operators.keyed import DEFAULT_ORDER_SPAN, last_per_key, with_previous
from parkwatch.schemas import ITEM_FIELDS, ITEM_IMAGE, MESSAGE_FIELDS, STORED_COLUMNS


def scan_message_table(writes: DataFrame) -> DataFrame:
    """Every written item as written, with the nine declared columns."""
    return writes.select(*STORED_COLUMNS)


def latest_by_key(writes: DataFrame, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Current items: per ``id`` the write with the largest ``seq``, whole row.

    ``tie_break`` names further columns (descending) for writes sharing a seq.
    Neither write time nor ttl decide.  Idempotent: duplicated input gives the
    same rows.
    """
    return last_per_key(writes, ["id"], ["seq", *tie_break])


def expire_messages(current: DataFrame, as_of: int | None) -> DataFrame:
    """Drop current items whose ttl is at or before ``as_of``; NULL ttl never expires.

    Apply after ``latest_by_key`` so an expired latest write does not bring an
    older one back.  ``as_of=None`` expires nothing.
    """
    if as_of is None:
        return current
    return current.where(F.col("ttl").isNull() | (F.col("ttl") > F.lit(as_of)))


def stored_to_messages(current: DataFrame) -> DataFrame:
    """Current items as messages for the statistics; key, expiry and image id dropped."""
    return current.select("seq", "location", "time", "droneId", "violationCode",
                          F.lit(None).cast("string").alias("violationImageId"))


def with_month(current: DataFrame) -> DataFrame:
    """Current items whose time is a real M/D/YYYY date, with that month; others dropped."""
    return (current.select("seq", "id", ticket_month(F.col("time")).alias("month"))
                   .where(F.col("month").isNotNull()))


def item_image(prefix: str = ""):
    """The seven item attributes as one struct (the change-feed image)."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in ITEM_FIELDS])


def change_feed(writes: DataFrame, span: int = DEFAULT_ORDER_SPAN) -> DataFrame:
    """Old and new image of every write that changes its item.

    Per id in seq order: the first write is an INSERT, a write whose image
    differs from the previous write's is a MODIFY, an identical rewrite gives
    nothing.  No expiry is applied here.
    """
    images = writes.select("id", "seq", item_image().alias("new"))
    with_old = with_previous(images, "id", "seq", "new", "old", span=span)
    changed = with_old.where(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(
        "id", "seq",
        F.when(F.col("old").isNull(), F.lit("INSERT")).otherwise(F.lit("MODIFY")).alias("op"),
        F.col("old").cast(ITEM_IMAGE), F.col("new").cast(ITEM_IMAGE))


def removals(current: DataFrame, as_of: int) -> DataFrame:
    """REMOVE rows for current items whose ttl is at or before ``as_of``."""
    expired = current.where(F.col("ttl").isNotNull() & (F.col("ttl") <= F.lit(as_of)))
    return expired.select("id", "seq", F.lit("REMOVE").alias("op"),
                          item_image().cast(ITEM_IMAGE).alias("old"),
                          F.lit(None).cast(ITEM_IMAGE).alias("new"))


def change_feed_with_expiry(writes: DataFrame, as_of: int,
                            span: int = DEFAULT_ORDER_SPAN) -> DataFrame:
    """``change_feed`` plus one REMOVE per current item expired at ``as_of``."""
    return change_feed(writes, span=span).unionByName(removals(latest_by_key(writes), as_of))


def replay_change_feed(changes: DataFrame) -> DataFrame:
    """Apply INSERT/MODIFY rows per id in seq order; the result is each id's final item.

    Every INSERT and MODIFY sets the item to its new image, so the final item
    is the new image of the id's last change.  REMOVE rows delete the item.
    """
    last = last_per_key(changes, ["id"], ["seq", F.when(F.col("op") == "REMOVE", 1).otherwise(0)])
    return last.where(F.col("op") != "REMOVE").select(
        *[F.col(f"new.{f}").alias(f) for f in ITEM_FIELDS])


def key_collisions(writes: DataFrame) -> DataFrame:
    """Ids written by more than one distinct message (equal drone and time, different content)."""
    message = F.struct(*[F.col(f) for f in MESSAGE_FIELDS])
    per_id = writes.groupBy("id").agg(F.count(F.lit(1)).alias("writes"),
                                      F.count_distinct(message).alias("messages"))
    return per_id.where(F.col("messages") > 1).select(
        "id", "writes", F.col("messages").cast("bigint"))
