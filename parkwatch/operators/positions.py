"""The position of a record in its stream.

A stream with one order of records numbers them: ``seq`` is a long.  A Kafka topic
has an order only within each partition, so there ``seq`` is a struct of arrival
time, partition and offset.  Structs compare field by field: a later record in
another partition comes after an earlier one, however small its offset is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# About an hour of arrivals, in microseconds.
ARRIVAL_SPAN = 1 << 32


def is_composite(rows: DataFrame, column: str = "seq") -> bool:
    return isinstance(rows.schema[column].dataType, StructType)


def kafka_position(timestamp: Column, partition: Column, offset: Column) -> Column:
    return F.struct(timestamp.alias("arrival"), partition.alias("partition"), offset.alias("offset"))


def place(rows: DataFrame) -> tuple[Column, Column]:
    """What identifies a record: the source that numbers it, as text, and its number there."""
    if "seq" not in rows.columns:
        return F.concat_ws("/", "topic", "partition"), F.col("offset")
    if is_composite(rows):
        return F.col("seq.partition").cast("string"), F.col("seq.offset")
    return F.lit(""), F.col("seq")


def span(rows: DataFrame, column: str, width: int) -> Column:
    """The stretch of the stream that a record falls in, so that a busy key is spread over several."""
    if is_composite(rows, column):
        return F.floor(F.unix_micros(F.col(column)["arrival"]) / F.lit(ARRIVAL_SPAN))
    return F.floor(F.col(column) / F.lit(width))
