"""Tables that consumers change batch by batch: what is on disk between batches, after failures and at scale."""

import datetime
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from parkwatch.operators import messages as msg
from parkwatch.operators import stats, table
from parkwatch.plans import pipelines, streams
from parkwatch.streaming import consumers
from parkwatch.streaming.expiry import expiry_day, purge_expired
from parkwatch.streaming.notify import deliver
from parkwatch.streaming.sources import kafka_envelopes, read_message_stream
from parkwatch.streaming.tables import CURRENT, BatchTables, read_batches

from .sql_parity import assert_same_rows

SCHEMA = "seq long, ingest_epoch long, partition_key string, value string"


def _value(drone, time="05/03/2017", code=None):
    return json.dumps({"location": "1 Alder St", "time": time, "droneId": drone} | (
        {"violationCode": code, "violationImageId": "i"} if code else {}))


def _arrive(spark, folder, rows):
    spark.createDataFrame([(s, 1000 + s, None, v) for s, v in rows], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_a_lookup_reads_a_small_share_of_the_table(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    rows = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("id"), F.col("id").alias("seq"))
    tables.append("writes", rows, sort=("id", "seq"))
    some = spark.range(0, 400_000, 80_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    others = spark.range(20).select(F.concat(F.lit("0f"), F.col("id")).alias("id"))
    found = tables.lookup("writes", "id", some.unionAll(others))
    assert sorted(r.seq for r in found.collect()) == list(range(0, 400_000, 80_000))
    scan = found._jdf.queryExecution().executedPlan()
    while scan.children().size():
        scan = scan.children().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_many_batches_leave_few_files(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path), merge_folders=3, grace_seconds=0)
    for i in range(14):
        batch = spark.createDataFrame([(i, i % 2)], "seq long, kind int")
        assert tables.begin(batch, i) and not (i and tables.begin(batch, i - 1))
        tables.begin(batch, i)
        tables.append("log", batch.coalesce(1), part=F.col("kind").cast("string"))
        tables.commit()
    assert sorted(r.seq for r in read_batches(spark, str(tmp_path), "log").collect()) == list(range(14))
    assert _files(tmp_path / "log") == 6  # 7 batches of each kind: two merged folders and one new


def test_one_row_per_id_and_reject_between_batches(spark, tmp_path):
    stream, out = f"{tmp_path}/stream", f"{tmp_path}/out"
    batches = [[(1, _value("7", code="21")), (2, "bad"), (3, _value("8"))], [(5, _value("7")), (2, "bad")],
               [(4, _value("7", code="38")), (6, _value("9")), (5, _value("7"))]]
    sent = []
    for rows in batches:
        _arrive(spark, stream, rows)
        sent += rows
        for consumer in (consumers.run_upsert_consumer, consumers.run_statistics_consumer):
            consumer(read_message_stream(spark, stream), f"{out}/{consumer.__name__}", f"{out}/ck/{consumer.__name__}",
                     buckets=3).awaitTermination()
        writes = msg.to_stored_writes(msg.decode_messages(
            spark.createDataFrame([(s, 1000 + s, v) for s, v in sent], "seq long, ingest_epoch long, value string")))
        current = table.latest_by_key(writes)
        stored = read_batches(spark, f"{out}/run_upsert_consumer", "message_table")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, current.collect()))
        assert [r.seq for r in read_batches(spark, f"{out}/run_upsert_consumer", "rejects").collect()] == [2]
        counts = consumers.read_statistics(spark, f"{out}/run_statistics_consumer").collect()
        assert {(r.value, r.n) for r in counts if r.statistic == "drone"} == {
            tuple(r) for r in stats.count_by_drone(current).collect()}
        assert {(r.value, r.n) for r in counts if r.statistic == "violation"} == {
            tuple(r) for r in stats.count_by_violation(current).collect()}
        assert {(r.value, r.n) for r in counts if r.statistic == "month"} == {
            (str(r.month), r.n) for r in stats.count_by_month(current).collect()}


def test_statistics_of_the_stream_fit_the_report(spark, sf0001):
    counts = streams.live_statistics(spark, sf0001).collect()
    report = pipelines.wire_to_report(spark, sf0001).first()
    assert sum(r.n for r in counts if r.statistic == "drone") == report.total_messages
    for name, best, n in (("drone", report.top_drone, report.top_drone_count),
                          ("month", str(report.top_month), report.top_month_count),
                          ("violation", report.top_violation, report.top_violation_count)):
        assert max(r.n for r in counts if r.statistic == name) == n
        assert (name, best, n) in {tuple(r) for r in counts}


def test_a_batch_that_failed_is_done_again_from_the_last_commit(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    batch = spark.createDataFrame([(1,), (2,)], "seq long")
    tables.begin(batch, 0)
    tables.append("log", batch)
    tables.mark_seen(batch)
    again = BatchTables(spark, str(tmp_path))  # the first one stopped before its commit
    assert again.begin(batch, 0)
    assert again.unseen(batch).count() == 2
    again.append("log", batch)
    again.mark_seen(batch)
    again.commit()
    assert read_batches(spark, str(tmp_path), "log").count() == 2
    assert again.unseen(spark.createDataFrame([(2,), (3,), (-1,)], "seq long")).count() == 2
    with pytest.raises(ValueError):
        read_batches(spark, str(tmp_path), "other")


def test_new_checkpoint_reads_the_stream_again_without_repeats(spark, tmp_path):
    stream, out = f"{tmp_path}/stream", f"{tmp_path}/out"
    _arrive(spark, stream, [(1, _value("7")), (2, _value("8"))])
    for checkpoint in ("a", "b"):
        consumers.run_storage_consumer(read_message_stream(spark, stream), out, f"{tmp_path}/{checkpoint}").awaitTermination()
        _arrive(spark, stream, [(3, _value("9"))])
    assert sorted(r.seq for r in read_batches(spark, out, "message_table").collect()) == [1, 2, 3]


def test_delivery_goes_on_where_it_stopped(spark, tmp_path):
    alerts = f"{tmp_path}/alerts"
    spark.range(1000).select(F.lit("a").alias("id"), F.col("id").alias("seq"), F.lit("b").alias("body")).coalesce(2).write.parquet(alerts)
    log, broken = f"{tmp_path}/log", f"{tmp_path}/broken"

    def notifier(rows):
        rows = list(rows)
        if os.path.exists(broken) and any(r["seq"] == 950 for r in rows):
            raise OSError("made-up failure of the messaging service")
        with open(log, "a") as file:
            file.write("".join(f"{r['seq']}\n" for r in rows))

    open(broken, "w").close()
    with pytest.raises(Exception, match="made-up failure"):
        deliver(spark.read.parquet(alerts), notifier, f"{tmp_path}/ledger", chunk=50)
    os.rename(broken, f"{broken}-no-more")
    deliver(spark.read.parquet(alerts), notifier, f"{tmp_path}/ledger", chunk=50)
    with open(log) as file:
        assert sorted(map(int, file)) == list(range(1000))


def test_newest_record_counts_across_kafka_partitions(spark, tmp_path):
    noon = datetime.datetime(2024, 1, 1, 12)
    sent = [(0, 900, noon, _value("7", code="21")), (1, 5, noon + datetime.timedelta(seconds=1), _value("7", code="38")),
            (0, 5, noon, _value("8"))]
    raw = spark.createDataFrame([(p, o, t, None, bytearray(v, "utf8")) for p, o, t, v in sent],
                                "partition int, offset long, timestamp timestamp, key binary, value binary")
    records = msg.with_decoded(kafka_envelopes(raw))
    tables = BatchTables(spark, str(tmp_path))
    writes = msg.to_stored_writes(msg.valid_messages(records))
    tables.upsert("items", writes, "id", ["seq"], 4)
    tables.mark_seen(records)
    assert {r.droneId: r.violationCode for r in tables.read("items").collect()} == {"7": "38", "8": None}
    assert tables.unseen(records).count() == 0
    changes = consumers._changes_around(writes, None).collect()
    assert {(r.seq.partition, r.op) for r in changes if r.new.droneId == "7"} == {(0, "INSERT"), (1, "MODIFY")}


def test_only_the_first_start_leaves_records_out(spark, tmp_path):
    stream, out = f"{tmp_path}/stream", f"{tmp_path}/out"

    def catch_up():
        consumers.run_alert_consumer(read_message_stream(spark, stream), out, f"{tmp_path}/ck", from_newest=True).awaitTermination()

    _arrive(spark, stream, [(9, _value("7", code="666"))])
    catch_up()
    _arrive(spark, stream, [(3, _value("8", code="666"))])
    catch_up()
    _arrive(spark, stream, [(4, _value("9", code="666")), (5, _value("9"))])
    catch_up()
    assert sorted(r.seq for r in read_batches(spark, out, "alerts").collect()) == [3, 4]


def test_purged_table_equals_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(streams.purge_expired_items(spark, tables), tables, streams.PURGE_EXPIRED_ITEMS_SQL)


def test_purge_leaves_no_file_with_an_expired_item(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"k{rng.randrange(60)}", rng.choice([None, *range(0, 9 * 86_400, 40_000)])) for i in range(300)]
    tables = BatchTables(spark, str(tmp_path), grace_seconds=0)
    tables.append("message_table", spark.createDataFrame(rows, "seq long, id string, ttl long"), part=expiry_day(F.col("ttl")))
    for as_of in (100_000, 400_000, 400_000):
        purge_expired(tables, as_of)
    newest = {k: ttl for _, k, ttl in rows}
    want = [r for r in rows if newest[r[1]] is None or newest[r[1]] > 400_000]
    on_disk = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/message_table")
    assert sorted(tuple(r) for r in on_disk.select("seq", "id", "ttl").collect()) == want
    assert os.path.exists(tmp_path / CURRENT)


@pytest.mark.parametrize("job", [streams.live_statistics, streams.stream_change_feed, streams.stream_fanout,
                                 streams.stream_to_table, streams.stream_upsert_table])
def test_no_task_holds_a_whole_part_of_the_source(spark, tmp_path, monkeypatch, job):
    # Made-up records, all in one file, which one task reads.
    value = F.format_string('{"location":"%s Alder St","time":"05/03/2017","droneId":"%s"}', F.repeat(F.lit("1"), 100), F.col("id"))
    spark.range(0, 4000, 1, 1).select(F.col("id").alias("seq"), F.lit(1000).cast("long").alias("ingest_epoch"),
                                      F.lit(None).cast("string").alias("partition_key"), value.alias("value")
                                      ).write.parquet(f"{tmp_path}/wire_messages.parquet")
    largest = []
    persist = type(spark.range(1)).persist

    def measured(rows, *args):
        cached = persist(rows, *args)
        size = F.sum(F.length(F.to_json(F.struct("*")))).alias("size")
        largest.append(cached.groupBy(F.spark_partition_id()).agg(size).agg(F.max("size")).first()[0])
        return cached

    monkeypatch.setattr(type(spark.range(1)), "persist", measured)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert job(spark, str(tmp_path)).count() > 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert largest and max(largest) < 4000 * 150 / 4
