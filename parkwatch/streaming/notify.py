"""Alert delivery to operators.

Stored alerts are handed to a notifier on the executors in chunks.  When the
notifier returns, the chunk is acknowledged by a small file.  A delivery that stops
half way and is tried again sends only the chunks without that file, so at most one
chunk per task goes out twice; each alert carries its key (id, seq), by which a
messaging service drops such repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parkwatch.streaming.runner import path_exists

# Alerts handed over at once; a task holds one such chunk in memory.
CHUNK_ALERTS = 500

# Called on executors with the alerts (id, seq, body) of one chunk.
Notifier = Callable[[Iterable[Row]], None]


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if re.match(r"\w+:/", folder) else (pafs.LocalFileSystem(), folder)


def deliver(alerts: DataFrame, notifier: Notifier, ledger: str, chunk: int = CHUNK_ALERTS) -> None:
    """Hand stored alerts to ``notifier``, except the chunks that the folder ``ledger`` acknowledges.

    ``alerts`` must come straight from files: their names and row numbers make up the
    chunks, which are therefore the same each time.
    """
    def send(rows: Iterator[Row]) -> None:
        fs, root = _file_system(ledger)
        fs.create_dir(root, recursive=True)
        for (file, number), alerts_of_chunk in groupby(rows, key=lambda r: (r["_file"], r["_chunk"])):
            receipt = f"{root}/{file}-{number}"
            if fs.get_file_info(receipt).type == pafs.FileType.NotFound:
                notifier([Row(id=r["id"], seq=r["seq"], body=r["body"]) for r in alerts_of_chunk])
                fs.open_output_stream(receipt).close()

    (alerts.select("id", "seq", "body", F.col("_metadata.file_name").alias("_file"),
                   F.floor(F.col("_metadata.row_index") / chunk).alias("_chunk"))
           .repartition("_file", "_chunk").sortWithinPartitions("_file", "_chunk", "seq").foreachPartition(send))


class LogNotifier:
    """Record each delivered alert (id, seq, body) in a notification log folder.

    ``folder`` is a path or URI every executor can reach (for example
    ``hdfs://`` or ``s3://``); executors write to it directly.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, rows: Iterable[Row]) -> None:
        batch = [(r["id"], r["seq"], r["body"]) for r in rows]
        if not batch:
            return
        batch.sort(key=lambda r: (r[1], r[0]))
        # The file name depends only on the delivered keys, so a retry rewrites the same file.
        digest = hashlib.sha1(repr([(r[0], r[1]) for r in batch]).encode("utf-8")).hexdigest()
        fs, root = _file_system(self.folder)
        fs.create_dir(root, recursive=True)
        table = pa.Table.from_pylist([{"id": i, "seq": s.asDict() if isinstance(s, Row) else s, "body": b}
                                      for i, s, b in batch])
        pq.write_table(table, f"{root}/delivered-{digest}.parquet", filesystem=fs)


def read_notification_log(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered notifications, one row per (id, seq), however often a chunk was sent.

    A log that nothing was delivered to has no rows.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "id string, seq long, body string")
    return spark.read.parquet(folder).dropDuplicates(["id", "seq"])
