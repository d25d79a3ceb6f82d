"""Writers and readers for the message table and other job outputs on Parquet.

The message table is append-only: every write is kept and readers resolve the
current item per id (``operators.table.latest_by_key``).  Appending the same
rows again therefore changes no result, and the history stays available for
the change feed.  ``compact_message_table`` rewrites it to one row per id at a
new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.operators.table import latest_by_key
from parkwatch.schemas import STORED_COLUMNS, STORED_ROW


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder (created on first write)."""
    df.write.mode("append").parquet(path)


def write_new_table(df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet table folder; fails if it already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_message_table(rows: DataFrame, path: str) -> None:
    """Append writes (nine stored columns) to the message table; a later seq per id wins on read."""
    append_table(rows.select(*STORED_COLUMNS), path)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Every write in the message table, with the declared schema."""
    return spark.read.schema(STORED_ROW).parquet(path).select(*STORED_COLUMNS)


def compact_message_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the current items of ``source`` as a new table at ``target``; ``source`` is not touched."""
    write_new_table(latest_by_key(read_message_table(spark, source)), target)
    return read_message_table(spark, target)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_outputs(rows: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by their ``output`` column in one job, and read them back.

    Select one with a filter on ``output``: the scan reads only its folder, and
    an output that got no rows is simply empty.
    """
    rows.write.partitionBy("output").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
