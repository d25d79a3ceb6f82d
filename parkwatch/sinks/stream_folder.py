"""Stream folders: envelope records on Parquet that a file stream source can read.

A folder stands in for the message stream where no broker is configured:
``publish_records`` appends records and ``streaming.sources`` reads them as
a stream, so producers and consumers are decoupled exactly as through a
broker.  Records of one partition key are written in seq order: rows are
range-partitioned by (key, seq), so a very busy key spans several files that
follow each other instead of filling one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_records(records: DataFrame, folder: str, key: str | None = None) -> None:
    """Append envelope records to a stream folder, ordered by ``key`` then seq when a key is given."""
    if key is not None:
        records = records.repartitionByRange(key, "seq").sortWithinPartitions(key, "seq")
    records.write.mode("append").parquet(folder)
