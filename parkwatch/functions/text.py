"""Small text expressions: storage keys, alert text and stable ticket drone ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkwatch.schemas import TICKET_DRONE_RANGE


def storage_key(drone_id: Column, time: Column) -> Column:
    """Key of the message table: drone id, underscore, raw time text (no trimming)."""
    return F.concat(drone_id, F.lit("_"), time)


def option_text(value: Column) -> Column:
    """Render an optional value the way the alert text shows it: ``Some(v)`` or ``None``."""
    return F.coalesce(F.concat(F.lit("Some("), value, F.lit(")")), F.lit("None"))


def alert_body(location: Column, time: Column, drone_id: Column,
               code: Column, image: Column) -> Column:
    """Alert text ``Message(loc,time,drone,Some(code),None)``; nothing trimmed or escaped."""
    return F.concat(F.lit("Message("), location, F.lit(","), time, F.lit(","), drone_id,
                    F.lit(","), option_text(code), F.lit(","), option_text(image), F.lit(")"))


def ticket_drone_id(ticket_key: Column) -> Column:
    """Stable drone id for a ticket: first 8 hex digits of MD5(key) mod 100000, as decimal text.

    A hash instead of a random number, so reloading the archive gives the same ids.
    """
    head = F.conv(F.substring(F.md5(ticket_key), 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(TICKET_DRONE_RANGE)).cast("string")
