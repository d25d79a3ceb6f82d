"""Month extraction from the two time formats that share the ``time`` column.

Tickets carry an issue date ``M/D/YYYY``; drones carry Java's ``Date.toString``
form such as ``Sun Apr 12 14:03:22 CEST 2020``.  Both are checked by pattern
and by calendar arithmetic, so no date parser's leniency decides what counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/D/YYYY with one- or two-digit month and day, nothing before or after.
TICKET_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Day, month, day-of-month, HH:MM:SS, zone letters, year.
LIVE_TIME_PATTERN = (r"^[A-Za-z]{3} ([A-Za-z]{3}) [0-9]{2} "
                     r"[0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ [0-9]{4}\z")

# The same with every part captured, and the zones whose offset from UTC is known, in hours.
LIVE_TIME_PARTS = (r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) "
                   r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([A-Za-z]+) ([0-9]{4})\z")
ZONE_HOURS = {"UTC": 0, "CET": 1, "CEST": 2, "EST": -5}

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Days per month in a common year, January first.
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def ticket_month(time: Column) -> Column:
    """Month 1-12 (BIGINT) of an existing calendar date written M/D/YYYY, else NULL."""
    matches = time.rlike(TICKET_DATE_PATTERN)
    m = F.regexp_extract(time, TICKET_DATE_PATTERN, 1).try_cast("int")
    d = F.regexp_extract(time, TICKET_DATE_PATTERN, 2).try_cast("int")
    y = F.regexp_extract(time, TICKET_DATE_PATTERN, 3).try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_ok = (m >= 1) & (m <= 12)
    days = F.element_at(F.array(*[F.lit(n) for n in DAYS_IN_MONTH]),
                        F.when(month_ok, m).otherwise(F.lit(1)))
    days = days + F.when(leap & (m == 2), F.lit(1)).otherwise(F.lit(0))
    valid = matches & month_ok & (d >= 1) & (d <= days)
    return F.when(valid, m.cast("bigint"))


def live_month(time: Column) -> Column:
    """Month 1-12 (BIGINT) named in a live drone timestamp, as written, without zone conversion."""
    token = F.regexp_extract(time, LIVE_TIME_PATTERN, 1)
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), token)
    return F.when(time.rlike(LIVE_TIME_PATTERN) & (pos > 0), pos.cast("bigint"))


def any_month(time: Column) -> Column:
    """Ticket-date month, else the live-timestamp month, else NULL."""
    return F.coalesce(ticket_month(time), live_month(time))


def live_moment(time: Column) -> Column:
    """Epoch seconds (BIGINT) of a live drone timestamp, NULL if the date, time or zone does not exist."""
    month, day, hour, minute, second, zone, year = (F.regexp_extract(time, LIVE_TIME_PARTS, i) for i in range(1, 8))
    number = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month).cast("string")
    days = F.unix_date(F.concat_ws("-", year, F.lpad(number, 2, "0"), day).try_cast("date"))
    h, m, s = (part.try_cast("bigint") for part in (hour, minute, second))
    offset = F.try_element_at(F.create_map(*[F.lit(x) for pair in ZONE_HOURS.items() for x in pair]), zone)
    return F.when((h < 24) & (m < 60) & (s < 60), days * F.lit(86_400).cast("bigint") + (h - offset) * 3600 + m * 60 + s)


def ticket_year(time: Column) -> Column:
    """Year of an existing calendar date written M/D/YYYY, else NULL."""
    return F.when(ticket_month(time).isNotNull(), F.regexp_extract(time, TICKET_DATE_PATTERN, 3).try_cast("int"))
