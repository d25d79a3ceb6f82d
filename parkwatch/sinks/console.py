"""Console output for an operator: alerts, stored messages or dump matches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(rows: DataFrame) -> None:
    """Print every row, tab-separated; the driver holds one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def console_sink(rows: DataFrame, checkpoint: str | None = None):
    """Print rows: a batch DataFrame once, a stream with each micro-batch.

    Returns the started streaming query for a stream, else the rows.
    """
    if rows.isStreaming:
        writer = rows.writeStream.foreachBatch(lambda batch, _: print_rows(batch))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    print_rows(rows)
    return rows
