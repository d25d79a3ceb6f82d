"""The legacy Kafka topic: records with binary values, offsets per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.json_codec import add_decoded
from parkwatch.operators.messages import stored_or_rejected
from parkwatch.operators.rows import select_where
from parkwatch.schemas import MESSAGE_FIELDS


def utf8_text(raw) -> F.Column:
    """Binary value as text, NULL when NULL or not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def topic_envelopes(records: DataFrame) -> DataFrame:
    """Topic records as envelopes: partition, seq = offset, arrival in epoch seconds, value as text.

    ``seq`` orders records only within a partition.
    """
    return records.select(
        "partition", F.col("offset").alias("seq"),
        F.unix_seconds(F.col("timestamp")).alias("ingest_epoch"),
        utf8_text(F.col("value")).alias("value"))


def _decoded(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    base = records.select(*keep, "partition", "offset", F.unix_seconds(F.col("timestamp")).alias("ingest_epoch"),
                          F.col("value"), utf8_text(F.col("value")).alias("_utf8"))
    decoded = add_decoded(base, F.col("_utf8"))
    reason = (F.when(F.col("value").isNull(), F.lit("tombstone"))
               .when(F.col("_utf8").isNull(), F.lit("value is not valid UTF-8"))
               .otherwise(F.col("_msg.reason")))
    return decoded.withColumn("reason", reason)


# What identifies a topic record.  Offsets order records only within a partition, so its time comes first.
RECORD_ORDER = ("timestamp", "partition", "offset", "topic")


def stored_or_rejected_records(records: DataFrame, paired: bool = True) -> DataFrame:
    """``messages.stored_or_rejected`` for topic records: ``RECORD_ORDER`` stands in for ``seq``."""
    decoded = _decoded(records, keep=("timestamp", "topic"))
    decoded = decoded.select("*", F.col("offset").alias("seq")).withColumn(
        "_msg", F.col("_msg").withField("reason", F.col("reason"))).drop("reason")
    return stored_or_rejected(decoded, paired=paired, keep=RECORD_ORDER).drop("seq")


def topic_split(records: DataFrame) -> DataFrame:
    """Every topic record once, tagged ``output`` = "messages" or "rejects", decoded once.

    Write it with ``partitionBy("output")``.
    """
    decoded = _decoded(records)
    ok = F.col("reason").isNull()
    return decoded.select(
        F.when(ok, F.lit("messages")).otherwise(F.lit("rejects")).alias("output"),
        "partition", "offset", "ingest_epoch",
        *[F.when(ok, F.col(f"_msg.{f}")).alias(f) for f in MESSAGE_FIELDS],
        F.when(~ok, F.col("value")).alias("value"), "reason")


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Valid topic messages: partition, offset, ingest_epoch and the five fields."""
    return select_where(_decoded(records), F.col("reason").isNull(),
                        F.col("partition"), F.col("offset"), F.col("ingest_epoch"),
                        *[F.col(f"_msg.{f}").alias(f) for f in MESSAGE_FIELDS])


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records that are not messages, with the raw bytes and the reason."""
    return select_where(_decoded(records), F.col("reason").isNotNull(),
                        *[F.col(c) for c in ("partition", "offset", "ingest_epoch", "value", "reason")])
