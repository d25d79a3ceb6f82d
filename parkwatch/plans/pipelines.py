"""End-to-end batch jobs: store, backfill, recover, publish, then report.

Each job takes ``(spark, tables_dir)``, writes its tables under a fresh run
folder in the session's shared work folder (``spark.checkpoint.dir``), and
returns a DataFrame read back from what it wrote, so the result is what later
jobs would see and the lineage is cut at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.operators import dump as dp
from parkwatch.operators import messages as msg
from parkwatch.operators import stats, table
from parkwatch.operators import tickets as tk
from parkwatch.operators import topic as tp
from parkwatch.schemas import ALERT_CODE, DEFAULT_LOAD_EPOCH, ITEM_FIELDS, STORED_COLUMNS
from parkwatch.session import new_run_dir
from parkwatch.sinks import tables as sink
from parkwatch.sinks.console import console_sink
from parkwatch.sinks.stream_folder import publish_records
from parkwatch.sinks.topic import publish_topic as write_topic
from parkwatch.sources.tables import (read_envelopes, read_stored_writes, read_table_dump,
                                      read_text_lines, read_ticket_lines, read_topic_records)

LEGACY_TOPIC = "violations"


# -- storage of the delivered stream ------------------------------------------

def store_stream(spark: SparkSession, envelopes: DataFrame, run: str, paired: bool = True) -> DataFrame:
    """Decode records once; write valid ones as the message table and invalid ones as rejects.

    One job without a shuffle: the stream is scanned and decoded once and
    written partitioned by output, so ``{run}/records/output=message_table`` is
    the message table and ``{run}/records/output=rejects`` the quarantine.
    Returns the message table as written: all writes, copies of re-delivered
    records included, which collapse when the current items are resolved.
    """
    decoded = msg.with_decoded(envelopes)
    written = sink.write_outputs(msg.stored_or_rejected(decoded, paired=paired), f"{run}/records")
    return written.where("output = 'message_table'").select(*STORED_COLUMNS)


def _report_of(writes: DataFrame, tie_break: tuple[str, ...] = ()) -> DataFrame:
    return stats.summary_report(table.stored_to_messages(table.latest_by_key(writes, tie_break)))


def wire_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole stream (code and image kept only together), then report the five statistics."""
    run = new_run_dir(spark, "wire_to_report")
    return _report_of(store_stream(spark, read_envelopes(spark, tables_dir), run))


def summary_report_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the stream keeping code and image independently (ticket codes survive), then report."""
    run = new_run_dir(spark, "summary_report_independent")
    return _report_of(store_stream(spark, read_envelopes(spark, tables_dir), run, paired=False))


def overwritten_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised from the stream whose id no longer shows that alert in the stored table.

    Either a later write replaced it, or pairing dropped the code.
    """
    decoded = msg.valid_messages(msg.with_decoded(read_envelopes(spark, tables_dir)))
    is_alert = (F.col("violationCode") == F.lit(ALERT_CODE)).alias("is_alert")
    shaped = msg.pair_violation_fields(msg.with_storage_key(decoded.select("*", is_alert)))
    # Written once, so that both sides below read three small columns instead of decoding the stream twice.
    writes = f"{new_run_dir(spark, 'overwritten_alerts')}/writes"
    sink.write_new_table(shaped.select("seq", "id", "violationCode", "is_alert"), writes)
    shaped = spark.read.parquet(writes)
    alerts = shaped.where(F.col("is_alert")).select("seq", "id").distinct()
    current = table.latest_by_key(shaped).select(
        "id", F.col("seq").alias("current_seq"), F.col("violationCode").alias("current_code"))
    joined = alerts.join(current, "id")
    gone = (F.col("current_seq") != F.col("seq")) | ~F.col("current_code").eqNullSafe(F.lit(ALERT_CODE))
    return joined.where(gone).select("seq", "id", "current_seq", "current_code")


def write_message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all writes to a message table, then read it back resolved to one row per id."""
    run = new_run_dir(spark, "write_message_table")
    sink.write_message_table(read_stored_writes(spark, tables_dir), f"{run}/message_table")
    return table.latest_by_key(sink.read_message_table(spark, f"{run}/message_table"))


def compact_message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log as a message table, then compact it into one row per id at a new location."""
    run = new_run_dir(spark, "compact_message_table")
    sink.write_message_table(read_stored_writes(spark, tables_dir), f"{run}/message_table")
    return sink.compact_message_table(spark, f"{run}/message_table", f"{run}/compacted")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary report as five text lines, written as a text file and returned."""
    run = new_run_dir(spark, "report_lines")
    current = table.stored_to_messages(table.latest_by_key(read_stored_writes(spark, tables_dir)))
    lines = stats.report_lines(stats.summary_report(current))
    sink.write_new_table(lines, f"{run}/report_rows")
    written = spark.read.parquet(f"{run}/report_rows")
    sink.write_text(written.orderBy("line_no"), f"{run}/report.txt")
    return written


# -- tickets -------------------------------------------------------------------

def _backfill(spark: SparkSession, tables_dir: str, run: str, legacy: bool = False,
              load_epoch: int = DEFAULT_LOAD_EPOCH) -> DataFrame:
    """Send the archive: one job writes the kept records and the rejected lines; returns the records.

    ``{run}/backfill/output=records`` is a stream folder of envelope records;
    ``{run}/backfill/output=rejects`` holds the rejected lines with reasons.
    """
    lines = read_ticket_lines(spark, tables_dir)
    sink.append_table(tk.ticket_file_rejects(lines), f"{run}/file_rejects")
    written = sink.write_outputs(tk.backfill_split(lines, load_epoch, legacy=legacy), f"{run}/backfill")
    return written.where("output = 'records'")


def backfill_tickets(spark: SparkSession, tables_dir: str,
                     load_epoch: int = DEFAULT_LOAD_EPOCH) -> DataFrame:
    """Load the ticket CSV files into the message stream folder, one envelope record per kept ticket."""
    run = new_run_dir(spark, "backfill_tickets")
    return _backfill(spark, tables_dir, run, load_epoch=load_epoch).select("file_id", "line_no", "seq", "ingest_epoch", "value")


def legacy_backfill_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy loader: ticket records to the Kafka topic without keys, one constant drone id."""
    run = new_run_dir(spark, "legacy_backfill_topic")
    records = _backfill(spark, tables_dir, run, legacy=True).select(
        "file_id", "line_no", F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"))
    write_topic(records, LEGACY_TOPIC, folder=f"{run}/topics")
    return spark.read.parquet(f"{run}/topics/{LEGACY_TOPIC}").select("file_id", "line_no", "key", "value")


def ticket_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the archive through the stream folder into a message table, then report the history.

    Ticket records keep their file and line so writes sharing a ticket number
    resolve to the later line.
    """
    run = new_run_dir(spark, "ticket_history_report")
    records = _backfill(spark, tables_dir, run)
    decoded = msg.with_decoded(records.select("file_id", "line_no", "seq", "ingest_epoch", "value"))
    split = msg.stored_or_rejected(decoded, keep=("file_id", "line_no"))
    stored = sink.write_outputs(split, f"{run}/records").where("output = 'message_table'").select(
        *STORED_COLUMNS, "file_id", "line_no")
    return _report_of(stored, tie_break=("file_id", "line_no"))


def merge_feeds(spark: SparkSession, tables_dir: str,
                load_epoch: int = DEFAULT_LOAD_EPOCH) -> DataFrame:
    """The backfilled ticket records and the delivered stream records as one feed, duplicates kept."""
    lines = read_ticket_lines(spark, tables_dir)
    tickets = tk.backfill_records(tk.scan_tickets(lines), load_epoch).select("seq", "ingest_epoch", "value")
    return read_envelopes(spark, tables_dir).unionByName(tickets)


# -- publishing ----------------------------------------------------------------

def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.encode_messages(read_stored_writes(spark, tables_dir)).select("seq", "value")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored message to a stream folder as envelopes partitioned by storage key."""
    run = new_run_dir(spark, "publish_messages")
    records = msg.encode_messages(read_stored_writes(spark, tables_dir)).select(
        "seq", "ingest_epoch", F.col("id").alias("partition_key"), "value")
    publish_records(records, f"{run}/stream", key="partition_key")
    return spark.read.parquet(f"{run}/stream")


def publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored message to the legacy topic without a key."""
    run = new_run_dir(spark, "publish_topic")
    records = msg.encode_messages(read_stored_writes(spark, tables_dir)).select(
        "seq", F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
    write_topic(records, LEGACY_TOPIC, folder=f"{run}/topics")
    return spark.read.parquet(f"{run}/topics/{LEGACY_TOPIC}").select("seq", "key", "value")


# -- the table dump ------------------------------------------------------------

def _split_dump(lines: DataFrame, run: str) -> DataFrame:
    """Parse the dump once: items and rejected lines in one write; returns the items."""
    written = sink.write_outputs(dp.dump_split(lines), f"{run}/dump")
    return written.where("output = 'items'").select(*dp.DUMP_ITEM_COLUMNS)


def _recover(lines: DataFrame, run: str) -> DataFrame:
    sink.write_new_table(dp.recover_table(_split_dump(lines, run)), f"{run}/message_table")
    return sink.read_message_table(lines.sparkSession, f"{run}/message_table")


def recover_dump_file(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Rebuild the message table from a dump on disk into ``{out}/message_table``; rejected lines to ``{out}/dump``."""
    return _recover(read_text_lines(spark, path), out)


def recover_table_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the message table from its text dump and write it; rejected lines are quarantined."""
    return _recover(read_table_dump(spark, tables_dir), new_run_dir(spark, "recover_table_from_dump"))


def dump_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five statistics of the message table recovered from its dump."""
    recovered = _recover(read_table_dump(spark, tables_dir), new_run_dir(spark, "dump_summary_report"))
    return stats.summary_report(table.stored_to_messages(recovered))


def dump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert items parsed from the dump; unparseable lines quarantined, matches printed."""
    run = new_run_dir(spark, "dump_alerts")
    alerts = dp.dump_alerts(_split_dump(read_table_dump(spark, tables_dir), run))
    console_sink(alerts)
    return alerts


def export_table_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the current items as a text dump, and check that it restores them: id, value, restorable.

    Items that the format cannot hold are printed and left out of the dump.
    """
    run = new_run_dir(spark, "export_table_dump")
    sink.write_new_table(dp.with_dump_line(table.latest_by_key(read_stored_writes(spark, tables_dir))), f"{run}/items")
    items = spark.read.parquet(f"{run}/items")
    console_sink(items.where(~F.col("restorable")).select(F.lit("not in the dump"), "id"))
    kept = items.where("restorable")
    sink.write_text(kept, f"{run}/dump.txt", "value")
    restored = dp.dump_to_table(read_text_lines(spark, f"{run}/dump.txt")).select(*ITEM_FIELDS)
    changed = kept.select(*ITEM_FIELDS, F.lit(1).alias("n")).unionAll(restored.select("*", F.lit(-1)))
    if not changed.groupBy(*ITEM_FIELDS).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
        raise RuntimeError(f"{run}/dump.txt does not restore the table")
    return items.select("id", "value", "restorable")


# -- the legacy topic ----------------------------------------------------------

def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic messages; tombstones, non-UTF-8 values and bad JSON are quarantined in the same write."""
    run = new_run_dir(spark, "decode_topic_records")
    written = sink.write_outputs(tp.topic_split(read_topic_records(spark, tables_dir)), f"{run}/records")
    return written.where("output = 'messages'").select(
        "partition", "offset", "ingest_epoch", "location", "time", "droneId", "violationCode", "violationImageId")


def console_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the alerts of the stream and of the table dump for an operator: source, position, text."""
    alerts = msg.with_alert_body(msg.decode_alerts(read_envelopes(spark, tables_dir), ALERT_CODE))
    dumped = dp.dump_alert_lines(read_table_dump(spark, tables_dir))
    return console_sink(alerts.select(F.lit("stream").alias("source"), F.col("seq").alias("position"), "body")
                        .unionAll(dumped.select(F.lit("dump"), "line_no", "value")))
