"""The text dump of the message table: one item per line, attributes ``name={S: value,}``.

Lines are parsed by attribute name with one regular expression, so attribute
order, outer braces and junk between attributes do not matter.  A line is
accepted when no name repeats and ``id``, ``droneId``, ``location`` and
``time`` are present; every other line goes to the rejects with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.operators.keyed import last_per_key
from parkwatch.operators.rows import select_where
from parkwatch.schemas import ALERT_CODE, MESSAGE_FIELDS, STORED_COLUMNS

# One attribute: name, type letter S or N, one space, the shortest value up to ",}".
ATTRIBUTE_PATTERN = r"(?s)(\w+)=\{([SN]): (.*?),\}"

REQUIRED_ATTRIBUTES = ("id", "droneId", "location", "time")

DUMP_ITEM_COLUMNS = ("line_no", "id") + MESSAGE_FIELDS + ("ttl",)


# Attributes in the order an exported line gives them.
EXPORTED_ATTRIBUTES = ("violationCode", "droneId", "violationImageId", "location", "time", "id", "ttl")


def with_dump_line(items: DataFrame) -> DataFrame:
    """Add ``value``, the dump line of each item, and ``restorable``, whether that line gives the item back.

    NULL attributes are left out.  The format has no escapes, so it cannot hold
    a text with ``,}`` or a newline.
    """
    texts = [F.col(a) for a in EXPORTED_ATTRIBUTES if a != "ttl"]
    attributes = [F.concat(F.lit(f"{a}={{{'N' if a == 'ttl' else 'S'}: "), F.col(a).cast("string"), F.lit(",}"))
                  for a in EXPORTED_ATTRIBUTES]
    broken = [F.coalesce(text.contains(",}") | text.contains("\n"), F.lit(False)) for text in texts]
    return items.select("*", F.concat(F.lit("{"), F.concat_ws(", ", *attributes), F.lit("}")).alias("value"),
                        (~reduce(Column.__or__, broken)).alias("restorable"))


def scan_dump(lines: DataFrame) -> DataFrame:
    """Dump lines unchanged, one row each; nothing is split on commas."""
    return lines.select("line_no", "value")


def _parsed(lines: DataFrame) -> DataFrame:
    names = F.regexp_extract_all(F.col("value"), F.lit(ATTRIBUTE_PATTERN), 1)
    values = F.regexp_extract_all(F.col("value"), F.lit(ATTRIBUTE_PATTERN), 3)
    d = lines.select("line_no", "value", names.alias("_names"), values.alias("_values"))
    distinct = F.size(F.array_distinct("_names")) == F.size("_names")
    reason = (F.when(F.col("value").isNull() | (F.size("_names") == 0), F.lit("no attribute"))
               .when(~distinct, F.lit("repeated attribute")))
    for a in REQUIRED_ATTRIBUTES:
        reason = reason.when(~F.array_contains("_names", a), F.lit(f"missing {a}"))
    # map_from_arrays fails on repeated keys, so it is only built for lines without them.
    attrs = F.when(distinct, F.map_from_arrays("_names", "_values"))
    return d.select("line_no", "value", reason.alias("reason"), attrs.alias("_attrs"))


def _integer(text):
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def dump_to_table(lines: DataFrame) -> DataFrame:
    """Accepted dump lines as items: line_no, id, five message fields, ttl (NULL unless an integer)."""
    get = {a: F.col("_attrs").getItem(a) for a in ("id",) + MESSAGE_FIELDS + ("ttl",)}
    return select_where(_parsed(lines), F.col("reason").isNull(),
                        F.col("line_no"), get["id"].alias("id"),
                        *[get[f].alias(f) for f in MESSAGE_FIELDS],
                        _integer(get["ttl"]).alias("ttl"))


def dump_split(lines: DataFrame) -> DataFrame:
    """Every dump line once, tagged ``output`` = "items" or "rejects", parsed once.

    Items carry the columns of ``dump_to_table``; rejects carry the raw line
    and the reason.  Write it with ``partitionBy("output")``.
    """
    parsed = _parsed(lines)
    ok = F.col("reason").isNull()
    get = {a: F.when(ok, F.col("_attrs").getItem(a)) for a in ("id",) + MESSAGE_FIELDS + ("ttl",)}
    return parsed.select(
        F.when(ok, F.lit("items")).otherwise(F.lit("rejects")).alias("output"),
        "line_no", get["id"].alias("id"), *[get[f].alias(f) for f in MESSAGE_FIELDS],
        _integer(get["ttl"]).alias("ttl"),
        F.when(~ok, F.col("value")).alias("value"), "reason")


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Dump lines that are not items, unchanged, with the reason."""
    return select_where(_parsed(lines), F.col("reason").isNotNull(),
                        F.col("line_no"), F.col("value"), F.col("reason"))


def dump_alert_lines(lines: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Lines containing the alert attribute text, found by plain substring search without parsing."""
    return lines.where(F.col("value").contains(f"violationCode={{S: {code},}}")).select("line_no", "value")


def dump_alerts(items: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Parsed dump items whose code is exactly ``code``."""
    return items.where(F.col("violationCode") == F.lit(code))


def recover_table(items: DataFrame) -> DataFrame:
    """The message table rebuilt from parsed dump items: per id the item on the last line.

    The line number stands in for the write sequence; arrival time is unknown.
    """
    latest = last_per_key(items, ["id"], ["line_no"])
    return latest.select(F.col("line_no").alias("seq"),
                         F.lit(None).cast("bigint").alias("ingest_epoch"),
                         *[c for c in STORED_COLUMNS if c not in ("seq", "ingest_epoch")])
