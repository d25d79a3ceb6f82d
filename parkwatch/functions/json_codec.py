"""Strict JSON decoding and compact encoding of messages, as column expressions.

Decoding parses the text once into a ``VARIANT`` (``try_parse_json``), which
rejects malformed text and repeated keys and ignores text after the closing
brace.  Each field is then checked by its JSON type, so the number ``666`` is
not the code ``"666"`` -- ``from_json`` would silently turn it into one.
Everything runs inside the JVM and whole-stage codegen; no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.schemas import MESSAGE_FIELDS, OPTIONAL_FIELDS, REQUIRED_FIELDS


def add_decoded(df: DataFrame, text: Column, name: str = "_msg") -> DataFrame:
    """Add column ``name``: ``struct<reason, location, time, droneId, violationCode, violationImageId>``.

    ``reason`` is NULL for a valid message and names the first problem
    otherwise; the five fields are set only for valid messages.  The text is
    parsed once and each field looked up once: every step is its own
    projection, which Catalyst keeps apart because its result is used several
    times, so no CASE branch parses the text again.
    """
    cols = df.columns
    staged = df.withColumn("_text", text).withColumn("_json", F.try_parse_json(F.col("_text")))
    staged = staged.select(*cols, "_text", "_json", *[
        F.try_variant_get(F.col("_json"), f"$.{f}", "variant").alias(f"_var_{f}") for f in MESSAGE_FIELDS])
    staged = staged.select(*cols, "_text", "_json", *[
        F.col(f"_var_{f}") for f in MESSAGE_FIELDS], *[
        F.schema_of_variant(F.col(f"_var_{f}")).alias(f"_type_{f}") for f in MESSAGE_FIELDS])

    def kind(f: str) -> Column:
        return F.col(f"_type_{f}")

    reason = F.when(F.col("_text").isNull(), F.lit("null value")).when(
        F.col("_json").isNull(), F.lit("malformed JSON or repeated key"))
    for f in REQUIRED_FIELDS:
        reason = reason.when(kind(f).isNull() | (kind(f) == "VOID"), F.lit(f"missing or null {f}"))
        reason = reason.when(kind(f) != "STRING", F.lit(f"{f} is not a string"))
    for f in OPTIONAL_FIELDS:
        reason = reason.when(kind(f).isNotNull() & ~kind(f).isin("STRING", "VOID"),
                             F.lit(f"{f} is not a string"))
    # A value that is not an object has no fields, so it fails on the first required one.
    reason = F.when(reason.isNotNull() & ~F.schema_of_variant(F.col("_json")).startswith("OBJECT")
                    & F.col("_json").isNotNull(), F.lit("not a JSON object")).otherwise(reason)

    values = [F.when(kind(f) == "STRING", F.variant_get(F.col(f"_var_{f}"), "$", "string")).alias(f)
              for f in MESSAGE_FIELDS]
    return staged.select(*cols, F.struct(reason.alias("reason"), *values).alias(name))


def encode_message(location: Column, time: Column, drone_id: Column,
                   code: Column, image: Column) -> Column:
    """Compact JSON of a message, keys in wire order, NULL fields left out, other text raw UTF-8."""
    return F.to_json(F.struct(location.alias("location"), time.alias("time"),
                              drone_id.alias("droneId"), code.alias("violationCode"),
                              image.alias("violationImageId")))
