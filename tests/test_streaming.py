"""Stream results equal batch results, across batch splits and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from parkwatch.operators import messages as msg
from parkwatch.operators import table
from parkwatch.schemas import STORED_COLUMNS
from parkwatch.streaming import consumers
from parkwatch.streaming.notify import LogNotifier, read_notification_log
from parkwatch.streaming.sources import read_message_stream
from parkwatch.streaming.tables import read_batches

from .fixtures import WIRE_LINES, envelopes


def _records(spark, rows):
    return spark.createDataFrame(rows, "seq long, ingest_epoch long, value string").select(
        "seq", "ingest_epoch", F.lit(None).cast("string").alias("partition_key"), "value")


def _split_input(spark, folder):
    env = [(r.seq, r.ingest_epoch, r.value) for r in envelopes(spark).collect()]
    first, second = env[:5], env[5:9]
    # The third file re-delivers record 1 and brings the rest.
    third = [env[0]] + env[9:]
    for i, part in enumerate([first, second]):
        _records(spark, part).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return third, env


def _run_all(spark, src, run):
    def stream():
        return read_message_stream(spark, src, max_files_per_trigger=1)

    consumers.run_storage_consumer(stream(), f"{run}/store", f"{run}/ck_store", merge_folders=2).awaitTermination()
    consumers.run_alert_consumer(stream(), f"{run}/alert", f"{run}/ck_alert",
                                 notifier=LogNotifier(f"{run}/notes")).awaitTermination()
    consumers.run_upsert_consumer(stream(), f"{run}/upsert", f"{run}/ck_upsert").awaitTermination()
    consumers.run_change_feed_consumer(stream(), f"{run}/feed", f"{run}/ck_feed",
                                       merge_folders=2).awaitTermination()


def test_restart_loses_and_repeats_nothing(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(run, "input")
    third, env = _split_input(spark, os.path.join(src))
    _run_all(spark, os.path.join(src, "*"), run)
    _records(spark, third).coalesce(1).write.parquet(os.path.join(src, "part2"))
    _run_all(spark, os.path.join(src, "*"), run)

    batch = msg.to_stored_writes(msg.decode_messages(envelopes(spark)))
    stored = read_batches(spark, f"{run}/store", "message_table")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, batch.collect()))

    alerts = read_batches(spark, f"{run}/alert", "alerts")
    assert sorted(r.seq for r in alerts.collect()) == [1, 4, 9]
    notes = read_notification_log(spark, f"{run}/notes").collect()
    assert sorted((r.id, r.seq) for r in notes) == sorted((r.id, r.seq) for r in alerts.collect())
    rejects = read_batches(spark, f"{run}/alert", "rejects")
    assert sorted(r.seq for r in rejects.collect()) == [11, 12, 13]

    current = read_batches(spark, f"{run}/upsert", "message_table").select(*STORED_COLUMNS)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, table.latest_by_key(batch).collect()))

    rejects = read_batches(spark, f"{run}/upsert", "rejects")
    assert sorted(r.seq for r in rejects.collect()) == [11, 12, 13]

    feed = consumers.read_changes(spark, f"{run}/feed")
    fed_table = read_batches(spark, f"{run}/feed", "message_table")
    assert sorted(map(tuple, fed_table.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(repr, feed.collect())) == sorted(map(repr, table.change_feed(batch).collect()))
    assert len(WIRE_LINES) == len(env)


def _message(code):
    return '{"location":"1 Alder St","time":"05/03/2017","droneId":"7","violationCode":"%s","violationImageId":"i"}' % code


def test_late_copies_of_alerts_count_once(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(run, "input")
    alert = _message("666")
    # Record 1 arrives, record 2 a day later, then a copy of record 1.
    t0 = 1_706_659_200
    for i, rows in enumerate([[(1, t0, alert)], [(2, t0 + 86_400, alert)], [(1, t0, alert)]]):
        _records(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = read_message_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    consumers.run_alert_consumer(stream, f"{run}/alert", f"{run}/ck").awaitTermination()
    assert sorted(r.seq for r in read_batches(spark, f"{run}/alert", "alerts").collect()) == [1, 2]


def test_change_feed_places_late_writes(spark):
    """Writes of one id arrive as 1, 4, 2, 3, with a copy of 4 and a restart before the last ones."""
    run = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(run, "input")
    rows = {1: (1, 100, _message("21")), 4: (4, 100, _message("38")),
            2: (2, 100, _message("14")), 3: (3, 100, _message("38"))}

    def deliver(name, *seqs):
        _records(spark, [rows[s] for s in seqs]).coalesce(1).write.parquet(os.path.join(src, name))

    def catch_up():
        stream = read_message_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        consumers.run_change_feed_consumer(stream, f"{run}/feed", f"{run}/ck", merge_folders=2).awaitTermination()
        return sorted(map(repr, consumers.read_changes(spark, f"{run}/feed").collect()))

    def expected(*seqs):
        writes = msg.to_stored_writes(msg.decode_messages(_records(spark, [rows[s] for s in seqs])))
        return sorted(map(repr, table.change_feed(writes).collect()))

    deliver("part0", 1)
    deliver("part1", 4)
    assert catch_up() == expected(1, 4)
    deliver("part2", 2, 4)
    assert catch_up() == expected(1, 2, 4)
    # Write 3 has the image of write 4, which therefore changes nothing any more.
    deliver("part3", 3)
    last = catch_up()
    assert last == expected(1, 2, 3, 4) and len(last) == 3
    stored = read_batches(spark, f"{run}/feed", "message_table")
    assert sorted(r.seq for r in stored.collect()) == [1, 2, 3, 4]
