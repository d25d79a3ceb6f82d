"""The continuous consumers of the message stream.

* ``run_alert_consumer``   decodes every record and raises one alert per
  alert-code message, appends it to the alerts table and hands it to the
  caller's notifier with its key (id, seq);
* ``run_storage_consumer`` stores every valid message as a write to the
  message table, with key and expiry;
* ``run_upsert_consumer``  keeps the message table at one row per id, the
  newest write; ``run_topic_storage_consumer`` does so for the legacy topic;
* ``run_change_feed_consumer`` stores the writes as well and emits an
  INSERT/MODIFY row for each write that changes its item, in whatever order
  the writes arrive;
* ``run_statistics_consumer`` stores the writes and keeps the counts of the
  summary report up to date.

Each consumer keeps its tables below one output folder (see
``streaming.tables``) and changes all of them at once, batch by batch; read them
with ``read_batches``.  Records are recognised by their place in the stream, so one
that is delivered again counts once, however late it comes.  Invalid records go to
a rejects table with a reason.  No consumer interprets the message time, so there
is no event-time watermark: years-old tickets flow like live messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkwatch.functions.dates import ticket_month
from parkwatch.operators import messages as msg
from parkwatch.operators import topic as tp
from parkwatch.operators.keyed import last_per_key, with_previous
from parkwatch.operators.table import item_image
from parkwatch.schemas import ALERT_CODE, ITEM_IMAGE, LEGACY_ALERT_CODE, STORED_COLUMNS
from parkwatch.session import ship_package
from parkwatch.sinks.console import print_rows
from parkwatch.streaming.expiry import expiry_day
from parkwatch.streaming.notify import Notifier, deliver
from parkwatch.streaming.runner import start
from parkwatch.streaming.tables import BUCKETS, MERGE_FOLDERS, BatchTables, read_batches

# One batch's changes to the tables of a consumer.
Step = Callable[[DataFrame, BatchTables], None]


def _run(records: DataFrame, out: str, checkpoint: str, step: Step, after: Step | None = None,
         from_newest: bool = False, merge_folders: int = MERGE_FOLDERS, **start_args) -> StreamingQuery:
    """Apply ``step`` to each batch once and commit; ``after`` follows the commit, again if it was interrupted.

    With ``from_newest`` the first start leaves out what is in the stream by then;
    later starts go on where the consumer stopped.
    """
    tables = BatchTables(records.sparkSession, out, checkpoint, merge_folders)
    if from_newest and not tables.state.get("joined"):
        # Batches that nothing reads move the progress past the backlog.
        start(records.writeStream.foreachBatch(lambda batch, batch_id: None), checkpoint).awaitTermination()
        tables.join()

    def process(batch: DataFrame, batch_id: int) -> None:
        if tables.begin(batch, batch_id):
            step(batch, tables)
            tables.commit()
        if after is not None:
            after(batch, tables)

    return start(records.writeStream.foreachBatch(process), checkpoint, **start_args)


def alert_rows(decoded: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Alerts of decoded records: seq, ingest_epoch, id and the alert text."""
    alerts = msg.with_alert_body(msg.with_storage_key(msg.filter_alerts(msg.valid_messages(decoded), code)))
    return alerts.select("seq", "ingest_epoch", "id", "body")


def run_alert_consumer(records: DataFrame, out: str, checkpoint: str, code: str = ALERT_CODE,
                       notifier: Notifier | None = None, **start_args) -> StreamingQuery:
    """Raise alerts from a record stream into the table ``alerts``; invalid records go to ``rejects``.

    ``notifier`` gets the alerts of each batch after they are stored (see ``notify.deliver``).
    """
    if notifier is not None:
        ship_package(records.sparkSession)

    def raise_alerts(batch: DataFrame, tables: BatchTables) -> None:
        # Only alerts and rejects, a few percent of the stream, keep their content.
        kept = F.filter(F.array(F.struct("ingest_epoch", "value", "_msg")),
                        lambda _: F.col("_msg.reason").isNotNull() | (F.col("_msg.violationCode") == F.lit(code)))
        batch = msg.with_decoded(batch).select("seq", kept.alias("kept")).persist()
        decoded = tables.unseen(batch.where(F.size("kept") > 0)).select("seq", F.inline("kept")).distinct()
        tables.append("rejects", msg.rejected_records(decoded))
        tables.append("alerts", alert_rows(decoded, code), deliver=notifier is not None)
        tables.mark_seen(batch)
        batch.unpersist()

    def notify(_: DataFrame, tables: BatchTables) -> None:
        for batch_id, alerts in tables.undelivered():
            deliver(alerts, notifier, f"{out}/delivered/{batch_id}")
            tables.delivered()

    return _run(records, out, checkpoint, raise_alerts, notify if notifier is not None else None, **start_args)


def _new_writes(batch: DataFrame, tables: BatchTables, paired: bool) -> DataFrame:
    """The batch's valid records as writes, those that came before left out; stores the rejects.

    Records are cached once their copies are dropped: Spark bounds the parts of that
    shuffle, while a part of the source may hold any number of records.
    """
    records = msg.stored_or_rejected(msg.with_decoded(tables.unseen(batch)), paired=paired)
    records = tables.cache(records.distinct())
    tables.append("rejects", records.where("output = 'rejects'").select("seq", "ingest_epoch", "value", "reason"))
    return records.where("output = 'message_table'").select(*STORED_COLUMNS)


def run_storage_consumer(records: DataFrame, out: str, checkpoint: str, paired: bool = True,
                         **start_args) -> StreamingQuery:
    """Store every valid message as a write in the table ``message_table``; invalid records go to ``rejects``.

    Writes lie together by the day they expire (see ``expiry.purge_expired``).
    """
    def store(batch: DataFrame, tables: BatchTables) -> None:
        tables.append("message_table", _new_writes(batch, tables, paired), part=expiry_day(F.col("ttl")))
        tables.mark_seen(batch)

    return _run(records, out, checkpoint, store, **start_args)


def run_upsert_consumer(records: DataFrame, out: str, checkpoint: str, paired: bool = True,
                        buckets: int = BUCKETS, **start_args) -> StreamingQuery:
    """Merge each batch into ``message_table``: one row per id, the write with the largest seq."""
    def merge(batch: DataFrame, tables: BatchTables) -> None:
        tables.upsert("message_table", _new_writes(batch, tables, paired), "id", ["seq"], buckets)
        tables.mark_seen(batch)

    return _run(records, out, checkpoint, merge, **start_args)


def run_topic_storage_consumer(records: DataFrame, out: str, checkpoint: str, paired: bool = True,
                               buckets: int = BUCKETS, **start_args) -> StreamingQuery:
    """``run_upsert_consumer`` for the legacy topic: per id the write with the latest record time."""
    def merge(batch: DataFrame, tables: BatchTables) -> None:
        decoded = tp.stored_or_rejected_records(tables.unseen(batch), paired=paired).distinct().persist()
        tables.append("rejects", decoded.where("output = 'rejects'").select(*tp.RECORD_ORDER, "ingest_epoch", "value", "reason"))
        writes = decoded.where("output = 'message_table'").drop("output", "value", "reason")
        tables.upsert("message_table", writes, "id", tp.RECORD_ORDER, buckets)
        tables.mark_seen(batch)
        decoded.unpersist()

    return _run(records, out, checkpoint, merge, **start_args)


def _changes_around(fresh: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Changes made by ``fresh`` writes, and the changes that now differ for the writes right after them.

    A late write becomes the predecessor of a write whose change was already
    emitted.  That change is emitted again with its new old image, or with a
    NULL ``op`` if the two images are equal and it is no change any more.
    """
    def images(writes: DataFrame, new: bool) -> DataFrame:
        return writes.select("id", "seq", F.struct(item_image().alias("image"), F.lit(new).alias("fresh")).alias("now"))

    writes = images(fresh, True)
    if earlier is not None:
        writes = writes.unionAll(images(earlier, False))
    pairs = with_previous(writes, "id", "seq", "now", "before")
    op = (F.when(F.col("before").isNull(), F.lit("INSERT"))
           .when(~F.col("before.image").eqNullSafe(F.col("now.image")), F.lit("MODIFY")))
    emitted = (F.col("now.fresh") & op.isNotNull()) | (~F.col("now.fresh") & F.coalesce("before.fresh", F.lit(False)))
    return pairs.where(emitted).select("id", "seq", op.alias("op"), F.col("before.image").cast(ITEM_IMAGE).alias("old"),
                                       F.col("now.image").cast(ITEM_IMAGE).alias("new"))


def _newest_changes(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["id", "seq"], ["batch_id"])


def run_change_feed_consumer(records: DataFrame, out: str, checkpoint: str, paired: bool = True,
                             **start_args) -> StreamingQuery:
    """Store the stream and emit the message table's change stream into the table ``changes``.

    Writes go to ``message_table``, sorted by id, and invalid records to ``rejects``,
    as the storage consumer does.  A batch looks up the stored writes of its own ids,
    so its cost follows the batch and not the table.  Records may arrive in any order
    and again: read the result with ``read_changes``.
    """
    def emit(batch: DataFrame, tables: BatchTables) -> None:
        writes = _new_writes(batch, tables, paired)
        earlier = tables.lookup("message_table", "id", writes)
        changes = _changes_around(writes, earlier).withColumn("batch_id", F.lit(tables.batch_id).cast("long"))
        tables.append("changes", changes, merge=_newest_changes)
        tables.append("message_table", writes, sort=("id", "seq"))
        tables.mark_seen(batch)

    return _run(records, out, checkpoint, emit, **start_args)


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """The change stream in its newest version: id, seq, op, old, new, one row per change."""
    newest = _newest_changes(read_batches(spark, out, "changes"))
    return newest.where(F.col("op").isNotNull()).select("id", "seq", "op", "old", "new")


def _tally(changes: DataFrame) -> DataFrame:
    """By how much changed items (``before`` and ``now``) change the count of each group."""
    sides = F.array(F.struct(F.lit(-1).cast("long").alias("n"), F.col("before").alias("row")),
                    F.struct(F.lit(1).cast("long").alias("n"), F.col("now").alias("row")))
    rows = changes.select(F.inline(sides)).where("row IS NOT NULL").select("n", "row.*")
    groups = F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(column).cast("string").alias("value"))
                       for name, column in (("drone", "droneId"), ("month", "month"), ("violation", "violationCode"))])
    return _summed(rows.select("n", F.inline(groups)).where("value IS NOT NULL"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("statistic", "value").agg(F.sum("n").alias("n")).where("n <> 0")


def run_statistics_consumer(records: DataFrame, out: str, checkpoint: str, paired: bool = True,
                            buckets: int = BUCKETS, **start_args) -> StreamingQuery:
    """Store the stream as the storage consumer does, and count the current items after each batch.

    A write that replaces an item takes the item's old groups back and adds its new
    ones, so no batch counts the whole table.  Read the counts with ``read_statistics``.
    """
    def count(batch: DataFrame, tables: BatchTables) -> None:
        writes = tables.append("message_table", _new_writes(batch, tables, paired))
        items = writes.select("id", "seq", "droneId", ticket_month(F.col("time")).alias("month"), "violationCode")
        tables.append("counts", _tally(tables.upsert("items", items, "id", ["seq"], buckets)), merge=_summed)
        tables.mark_seen(batch)

    return _run(records, out, checkpoint, count, **start_args)


def read_statistics(spark: SparkSession, out: str) -> DataFrame:
    """Current items per drone, month of ticket date and violation code: statistic, value, n."""
    return _summed(read_batches(spark, out, "counts"))


def run_topic_alert_consumer(records: DataFrame, out: str, checkpoint: str, code: str = LEGACY_ALERT_CODE,
                             show: bool = True, **start_args) -> StreamingQuery:
    """Legacy alerter: decode topic records, alert on ``code``, print alerts; rejects quarantined."""
    def raise_alerts(batch: DataFrame, tables: BatchTables) -> None:
        batch = batch.persist()
        fresh = tables.unseen(batch)
        tables.append("rejects", tp.topic_rejects(fresh).distinct())
        alerts = msg.with_alert_body(msg.filter_alerts(tp.decode_topic_records(fresh), code))
        written = tables.append("alerts", alerts.select("partition", "offset", "body").distinct())
        tables.mark_seen(batch)
        batch.unpersist()
        if show:
            print_rows(written)

    return _run(records, out, checkpoint, raise_alerts, **start_args)


def run_copy(records: DataFrame, out: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Append every record of a stream to the Parquet folder ``out`` (exactly once, via the file sink)."""
    return start(records.writeStream.format("parquet").option("path", out), checkpoint, **start_args)
