"""Batch readers for the tables this package works on.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader names only the columns it needs, so Parquet scans prune the rest,
and filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.schemas import STORED_COLUMNS, TICKET_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_wire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered stream records: seq, ingest_epoch, partition_key, value."""
    return read_table(spark, tables_dir, "wire_messages").select(
        "seq", "ingest_epoch", "partition_key", "value")


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered stream records as envelopes (seq, ingest_epoch, value)."""
    return read_wire_messages(spark, tables_dir).select("seq", "ingest_epoch", "value")


def read_stored_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write to the message table, with its declared nine columns."""
    return read_table(spark, tables_dir, "stored_writes").select(*STORED_COLUMNS)


def read_ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_rows").select(*TICKET_COLUMNS)


def read_ticket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_lines").select("file_id", "line_no", "line")


def read_table_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_dump").select("line_no", "value")


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def read_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts to notify the operator: seq, droneId, arrival_ms, delivered_ms (NULL when the attempt failed)."""
    return read_table(spark, tables_dir, "alert_log").select("seq", "droneId", "arrival_ms", "delivered_ms")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dump on disk as rows (line_no, value); ``line_no`` grows within a file but has gaps.

    Only a newline ends a line, so carriage returns stay in the values.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_no"), "value")
