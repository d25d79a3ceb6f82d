"""Steps on the message stream: decode, validate, filter, key and shape for storage.

All steps are narrow (no shuffle) except ``distinct_records``, and work the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.json_codec import add_decoded, encode_message
from parkwatch.functions.text import alert_body, storage_key
from parkwatch.operators.rows import select_where
from parkwatch.schemas import ALERT_CODE, LEGACY_ALERT_CODE, MESSAGE_FIELDS, STORED_COLUMNS, TTL_SECONDS

DECODED_COLUMNS = ("seq", "ingest_epoch") + MESSAGE_FIELDS


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One record per seq; re-delivered copies of a record are identical rows, so any copy will do.

    A whole-row ``distinct`` is a hash aggregate with map-side partial
    aggregation, so copies collapse before the shuffle and nothing is sorted.
    """
    return envelopes.distinct()


def with_decoded(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_msg``: the decoded message struct with a ``reason`` for invalid records."""
    return add_decoded(envelopes, F.col(value_col))


def valid_messages(decoded: DataFrame, keep: tuple[str, ...] = ("seq", "ingest_epoch")) -> DataFrame:
    """Rows whose message decoded, as ``keep`` columns plus the five message fields."""
    return select_where(decoded, F.col("_msg.reason").isNull(),
                        *[F.col(c) for c in keep], *[F.col(f"_msg.{f}").alias(f) for f in MESSAGE_FIELDS])


def rejected_records(decoded: DataFrame, keep: tuple[str, ...] = ("seq", "ingest_epoch", "value")) -> DataFrame:
    """Rows whose message did not decode: ``keep`` columns unchanged and the reason."""
    return select_where(decoded, F.col("_msg.reason").isNotNull(),
                        *[F.col(c) for c in keep], F.col("_msg.reason").alias("reason"))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Valid messages, one per seq: seq, ingest_epoch and the five fields."""
    return valid_messages(with_decoded(distinct_records(envelopes)))


def decode_rejects(envelopes: DataFrame) -> DataFrame:
    """Invalid records, one per seq: seq, ingest_epoch, the raw value and a reason."""
    return distinct_records(rejected_records(with_decoded(envelopes)))


def delivered_alerts(envelopes: DataFrame, *codes: str) -> DataFrame:
    """Messages that carry one of ``codes``, re-delivered copies included."""
    return select_where(with_decoded(envelopes), F.col("_msg.violationCode").isin(*codes),
                        F.col("seq"), F.col("ingest_epoch"), *[F.col(f"_msg.{f}").alias(f) for f in MESSAGE_FIELDS])


def decode_alerts(envelopes: DataFrame, *codes: str) -> DataFrame:
    """Messages that carry one of ``codes``, one per seq; only these are shuffled to drop re-delivered copies."""
    return distinct_records(delivered_alerts(envelopes, *codes))


def filter_violations(messages: DataFrame) -> DataFrame:
    """Messages that carry a code (the empty code included); heartbeats dropped."""
    return messages.where(F.col("violationCode").isNotNull())


def filter_alerts(messages: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Messages whose code equals ``code`` exactly as text."""
    return messages.where(F.col("violationCode") == F.lit(code))


def filter_alerts_legacy(messages: DataFrame) -> DataFrame:
    return filter_alerts(messages, LEGACY_ALERT_CODE)


def with_storage_key(messages: DataFrame) -> DataFrame:
    """Add ``id`` = droneId + "_" + time, raw; equal drone and time share a key by design."""
    return messages.withColumn("id", storage_key(F.col("droneId"), F.col("time")))


def with_ttl(messages: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Add ``ttl`` = arrival + ``ttl_seconds``; the message time plays no part."""
    return messages.withColumn("ttl", F.col("ingest_epoch") + F.lit(ttl_seconds))


def pair_violation_fields(messages: DataFrame) -> DataFrame:
    """Keep code and image only when both are present, else neither (the storage default)."""
    both = F.col("violationCode").isNotNull() & F.col("violationImageId").isNotNull()
    return (messages.withColumn("violationCode", F.when(both, F.col("violationCode")))
                    .withColumn("violationImageId", F.when(both, F.col("violationImageId"))))


def with_alert_body(messages: DataFrame) -> DataFrame:
    """Add ``body``: the alert text sent to an operator."""
    return messages.withColumn("body", alert_body(*[F.col(f) for f in MESSAGE_FIELDS]))


def to_stored_writes(messages: DataFrame, paired: bool = True,
                     ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Shape decoded messages as writes to the message table (nine columns).

    ``paired`` (the default) keeps code and image only together; without it
    both are stored as decoded, so ticket codes survive.
    """
    shaped = with_ttl(with_storage_key(messages), ttl_seconds)
    if paired:
        shaped = pair_violation_fields(shaped)
    return shaped.select(*STORED_COLUMNS)


def stored_or_rejected(decoded: DataFrame, paired: bool = True,
                       ttl_seconds: int = TTL_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every decoded record once, tagged ``output`` = "message_table" or "rejects".

    Valid records carry the nine stored columns; invalid ones carry seq,
    ingest_epoch, the raw value and the reason; ``keep`` columns ride along on
    both.  Writing this once with ``partitionBy("output")`` stores and
    quarantines the stream in one pass.
    """
    valid = F.col("_msg.reason").isNull()
    field = {f: F.when(valid, F.col(f"_msg.{f}")) for f in MESSAGE_FIELDS}
    code, image = field["violationCode"], field["violationImageId"]
    if paired:
        both = code.isNotNull() & image.isNotNull()
        code, image = F.when(both, code), F.when(both, image)
    return decoded.select(
        F.when(valid, F.lit("message_table")).otherwise(F.lit("rejects")).alias("output"),
        "seq", "ingest_epoch",
        storage_key(field["droneId"], field["time"]).alias("id"),
        field["location"].alias("location"), field["time"].alias("time"),
        field["droneId"].alias("droneId"), code.alias("violationCode"), image.alias("violationImageId"),
        F.when(valid, F.col("ingest_epoch") + F.lit(ttl_seconds)).alias("ttl"),
        F.when(~valid, F.col("value")).alias("value"), F.col("_msg.reason").alias("reason"), *keep)


def encode_messages(rows: DataFrame) -> DataFrame:
    """Add ``value``: the compact wire JSON of the five message fields."""
    return rows.withColumn("value", encode_message(*[F.col(f) for f in MESSAGE_FIELDS]))
