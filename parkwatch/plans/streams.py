"""Streaming jobs run over a table folder until they have caught up.

Each job subscribes to a table as a stream (a Parquet file or folder read by
the file stream source), runs the consumer with its own checkpoint under a
fresh run folder until everything available is processed, and returns the
written output read back.  In production the same consumers run
continuously (``until_caught_up=False``) against a broker or stream folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.schemas import ALERT_CODE, MESSAGE_FIELDS
from parkwatch.session import new_run_dir
from parkwatch.sources.tables import read_stored_writes, table_path
from parkwatch.streaming import consumers, expiry, sources, ticket_loader
from parkwatch.streaming.notify import LogNotifier, read_notification_log
from parkwatch.streaming.tables import BatchTables, read_batches

# 2024-03-09T16:00:00Z
PURGE_AS_OF = 1_710_000_000

# The message table without expired items, over ``stored_writes``.
PURGE_EXPIRED_ITEMS_SQL = f"""
WITH newest AS (SELECT id, arg_max(struct_pack(ttl := ttl), seq).ttl AS ttl FROM stored_writes GROUP BY id)
SELECT w.seq, w.ingest_epoch, w.id, w.location, w.time, w.droneId, w.violationCode, w.violationImageId, w.ttl
FROM stored_writes w JOIN newest n ON w.id = n.id WHERE n.ttl IS NULL OR n.ttl > {PURGE_AS_OF}
"""


def _wire_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_message_stream(spark, table_path(tables_dir, "wire_messages"))


def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record, read as a stream from the earliest record, copied as is."""
    run = new_run_dir(spark, "read_message_stream")
    consumers.run_copy(_wire_stream(spark, tables_dir), f"{run}/records", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/records").select("seq", "ingest_epoch", "partition_key", "value")


def read_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy topic read as a stream of envelopes (offset as seq, record time as arrival)."""
    run = new_run_dir(spark, "read_topic_stream")
    records = sources.read_topic_stream(spark, table_path(tables_dir, "topic_records"))
    consumers.run_copy(records, f"{run}/records", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/records").select("partition", "seq", "ingest_epoch", "value")


def stream_alerts(spark: SparkSession, tables_dir: str, code: str = ALERT_CODE) -> DataFrame:
    """Alerts raised continuously from the stream: seq, ingest_epoch, id, body."""
    run = new_run_dir(spark, "stream_alerts")
    consumers.run_alert_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint", code=code,
                                 notifier=LogNotifier(f"{run}/notifications")).awaitTermination()
    return read_batches(spark, run, "alerts")


def notify_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification log after the alert consumer delivered every alert: id, seq, body."""
    run = new_run_dir(spark, "notify_alerts")
    consumers.run_alert_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint",
                                 notifier=LogNotifier(f"{run}/notifications")).awaitTermination()
    return read_notification_log(spark, f"{run}/notifications")


def stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table written by the storage consumer: one write per valid record."""
    run = new_run_dir(spark, "stream_to_table")
    consumers.run_storage_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, run, "message_table")


def stream_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table maintained from the stream: one row per id, the write with the largest seq."""
    run = new_run_dir(spark, "stream_upsert_table")
    consumers.run_upsert_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, run, "message_table")


def topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table stored from the legacy topic: one row per id, the write with the latest record time."""
    run = new_run_dir(spark, "topic_to_table")
    records = sources.read_topic_records(spark, table_path(tables_dir, "topic_records"))
    consumers.run_topic_storage_consumer(records, run, f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, run, "message_table").select("id", "partition", "offset", "ingest_epoch", *MESSAGE_FIELDS, "ttl")


def live_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the summary report, kept while the stream is stored: statistic, value, n."""
    run = new_run_dir(spark, "live_statistics")
    consumers.run_statistics_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint").awaitTermination()
    return consumers.read_statistics(spark, run)


def purge_expired_items(spark: SparkSession, tables_dir: str, as_of: int = PURGE_AS_OF) -> DataFrame:
    """The message table on disk after the items that had expired at ``as_of`` were deleted from it."""
    run = new_run_dir(spark, "purge_expired_items")
    tables = BatchTables(spark, run, grace_seconds=0)
    tables.append("message_table", read_stored_writes(spark, tables_dir), part=expiry.expiry_day(F.col("ttl")))
    tables.commit()
    expiry.purge_expired(tables, as_of)
    return read_batches(spark, run, "message_table")


def load_ticket_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the ticket CSV files of ``folder`` that ``out`` has not loaded yet.

    Returns what became of every file so far: file_id, header_ok, data_lines,
    loaded, rejected.  ``{out}/lines/output=records`` is the stream folder.
    """
    ticket_loader.run_ticket_loader(spark, folder, out, f"{out}/checkpoint").awaitTermination()
    return ticket_loader.read_file_reports(spark, out)


def stream_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream emitted while the stream is stored: id, seq, op, old, new.

    One consumer decodes each batch once, appends its writes to the message
    table and emits their changes.
    """
    run = new_run_dir(spark, "stream_change_feed")
    consumers.run_change_feed_consumer(_wire_stream(spark, tables_dir), run, f"{run}/checkpoint").awaitTermination()
    return consumers.read_changes(spark, run)


def consumer_outputs(spark: SparkSession, alerts: str, table: str) -> DataFrame:
    """What an alert consumer and a storage consumer have written: sink, seq, id."""
    return (read_batches(spark, alerts, "alerts").select(F.lit("alert").alias("sink"), "seq", "id")
            .unionAll(read_batches(spark, table, "message_table").select(F.lit("table").alias("sink"), "seq", "id")))


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert and storage consumers on one stream, each with its own checkpoint: sink, seq, id."""
    run = new_run_dir(spark, "stream_fanout")
    alerts = consumers.run_alert_consumer(_wire_stream(spark, tables_dir), f"{run}/alert",
                                          f"{run}/alert/checkpoint")
    storage = consumers.run_storage_consumer(_wire_stream(spark, tables_dir), f"{run}/table",
                                             f"{run}/table/checkpoint")
    alerts.awaitTermination()
    storage.awaitTermination()
    return consumer_outputs(spark, f"{run}/alert", f"{run}/table")


def legacy_topic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy alerter over the topic stream: partition, offset, body for code 42."""
    run = new_run_dir(spark, "legacy_topic_alerts")
    records = sources.read_topic_records(spark, table_path(tables_dir, "topic_records"))
    consumers.run_topic_alert_consumer(records, run, f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, run, "alerts")
