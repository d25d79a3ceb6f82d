"""Whole jobs over a small table folder, with expected rows worked out by hand from the fixtures."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from parkwatch.operators import messages as msg
from parkwatch.plans import pipelines, streams, tickets
from parkwatch.schemas import TOPIC_RECORD
from parkwatch.streaming.sources import kafka_envelopes, read_message_stream

from .fixtures import TICKET_CSV, WIRE_LINES, csv_lines, dump_lines, envelopes, stored

# Tickets of TICKET_CSV that have a street: number, line and location.
KEPT_TICKETS = [(1, 2, "10 Alder St"), (2, 3, "22 Birch Ave"), (3, 4, " Cedar Rd"),
                (7, 8, "9 Elm St, North"), (8, 9, "3 Fir Ln"), (9, 10, "5 Gum Way")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The fixtures as tables; record 4, an alert, is delivered twice."""
    folder = str(tmp_path_factory.mktemp("tables"))
    wire = envelopes(spark).select("seq", "ingest_epoch", F.lit(None).cast("string").alias("partition_key"), "value")
    topic = [("violations", i % 2, i, None, bytearray(v, "utf-8"), datetime.datetime(2020, 4, 12), 0)
             for i, v in enumerate(WIRE_LINES, start=1)]
    for name, rows in {
        "wire_messages": wire.unionAll(wire.where("seq = 4")),
        "stored_writes": msg.to_stored_writes(msg.decode_messages(envelopes(spark)), paired=False),
        "ticket_lines": csv_lines(spark, {"a.csv": TICKET_CSV, "b.csv": "Summons Number,Issue Date\n1,05/03/2017"}),
        "table_dump": dump_lines(spark),
        "topic_records": spark.createDataFrame(topic, TOPIC_RECORD),
    }.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overwritten_alerts(spark, tables):
    """Record 5 replaces alert 4; alert 9 has no image, so it is stored without its code."""
    assert _rows(pipelines.overwritten_alerts(spark, tables)) == [
        (4, "8_Sun Apr 12 14:03:25 CEST 2020", 5, "671"), (9, "903_02/30/2017", 9, None)]


def test_reports_of_the_stored_stream(spark, tables):
    paired = pipelines.wire_to_report(spark, tables).first()
    assert (paired.total_messages, paired.alert_count, paired.top_drone, paired.top_drone_count) == (9, 1, "7", 3)
    assert (paired.top_violation, paired.top_violation_count) == ("671", 2)
    independent = pipelines.summary_report_independent(spark, tables).first()
    assert (independent.total_messages, independent.alert_count) == (9, 2)
    assert (independent.top_violation, independent.top_violation_count) == ("21", 3)


def test_backfill(spark, tables, capsys):
    sent = pipelines.backfill_tickets(spark, tables).orderBy("line_no").collect()
    assert [(r.seq, r.line_no, json.loads(r.value)["location"]) for r in sent] == KEPT_TICKETS
    legacy = pipelines.legacy_backfill_topic(spark, tables).orderBy("line_no").collect()
    assert [(r.line_no, r.key, json.loads(r.value)["droneId"]) for r in legacy] == [
        (line, None, "123droneID") for _, line, _ in KEPT_TICKETS]
    report = pipelines.ticket_history_report(spark, tables).first()
    assert (report.total_messages, report.top_month_count) == (6, 2)
    tickets.scan_tickets(spark, tables)
    assert capsys.readouterr().out == "b.csv\tmissing header: Violation Code, House Number, Street Name\n"


def test_merged_feed_keeps_every_record(spark, tables):
    seqs = sorted(r.seq for r in pipelines.merge_feeds(spark, tables).collect())
    assert seqs == sorted([*range(1, 14), 4, *[number for number, _, _ in KEPT_TICKETS]])


def test_publish_topic(spark, tables):
    published = {r.seq: (r.key, json.loads(r.value)) for r in pipelines.publish_topic(spark, tables).collect()}
    assert sorted(published) == list(range(1, 11))
    assert published[2] == (None, json.loads(WIRE_LINES[1]))
    assert published[10] == (None, json.loads(WIRE_LINES[9]))


def test_console_shows_stream_and_dump_alerts(spark, tables, capsys):
    pipelines.console_alerts(spark, tables)
    shown = sorted(line.split("\t")[:2] for line in capsys.readouterr().out.splitlines())
    assert shown == [["dump", "1"], ["stream", "1"], ["stream", "4"], ["stream", "9"]]


def test_consumers_side_by_side(spark, tables):
    fanned = _rows(streams.stream_fanout(spark, tables).select("sink", "seq"))
    assert fanned == sorted([("alert", i) for i in (1, 4, 9)] + [("table", i) for i in range(1, 11)], key=repr)
    assert _rows(streams.legacy_topic_alerts(spark, tables).select("partition", "offset")) == [(0, 10)]
    merged = _rows(streams.stream_upsert_table(spark, tables).select("seq"))
    assert merged == sorted([(i,) for i in (1, 2, 3, 5, 6, 7, 8, 9, 10)], key=repr)


def test_equal_offsets_of_two_partitions_stay_apart(spark):
    raw = spark.createDataFrame([(0, 5, "a"), (1, 5, "b"), (1, 5, "b")], "partition int, offset long, value string")
    records = kafka_envelopes(raw.withColumn("key", F.lit(None)).withColumn("timestamp", F.timestamp_seconds(F.lit(7))))
    assert sorted(r.value for r in msg.distinct_records(records).collect()) == ["a", "b"]


def test_start_position_of_a_folder(spark, tables, tmp_path):
    stream = read_message_stream(spark, f"{tables}/wire_messages.parquet", starting=1_000_010)
    query = (stream.writeStream.format("parquet").option("path", f"{tmp_path}/out")
             .option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [10, 11, 12, 13]
    with pytest.raises(ValueError):
        read_message_stream(spark, tables, starting="latest")


def test_dump_restores_what_it_can_hold(spark, tmp_path, capsys):
    texts = {"plain": "Pier 4", "cr": "a\r", "comma": "b,", "empty": "", "like": "x={S: y", "end": "c,}d", "newline": "e\nf"}
    rows = [(i, 0, key, text, "t", "7", None, None, None if key == "plain" else i)
            for i, (key, text) in enumerate(texts.items())]
    stored(spark, rows).write.parquet(f"{tmp_path}/stored_writes.parquet")
    dumped = {r.id: r for r in pipelines.export_table_dump(spark, str(tmp_path)).collect()}
    assert {key for key, r in dumped.items() if not r.restorable} == {"end", "newline"}
    assert dumped["plain"].value == "{droneId={S: 7,}, location={S: Pier 4,}, time={S: t,}, id={S: plain,}}"
    assert dumped["empty"].value == "{droneId={S: 7,}, location={S: ,}, time={S: t,}, id={S: empty,}, ttl={N: 3,}}"
    assert sorted(capsys.readouterr().out.splitlines()) == ["not in the dump\tend", "not in the dump\tnewline"]


def test_topic_table_keeps_the_latest_record_of_an_id(spark, tmp_path):
    """Of one id, the later record time wins, then the larger partition, then the larger offset."""
    def record(partition, offset, micros, drone, code):
        value = f'{{"location":"Pier 4","time":"t","droneId":"{drone}","violationCode":"{code}","violationImageId":"1"}}'
        at = datetime.datetime(2020, 4, 12, 0, 0, 0, micros)
        return "violations", partition, offset, None, bytearray(value, "utf-8"), at, 0

    records = [record(0, 9, 1, "a", "1"), record(0, 2, 2, "a", "2"), record(1, 2, 2, "b", "3"), record(0, 5, 2, "b", "4"),
               record(1, 7, 0, "c", "5"), record(1, 8, 0, "c", "6"), ("violations", 0, 1, None, None, datetime.datetime.now(), 0)]
    table = spark.createDataFrame([*records, records[0]], TOPIC_RECORD)
    table.write.parquet(f"{tmp_path}/topic_records.parquet")
    got = streams.topic_to_table(spark, str(tmp_path)).select("id", "partition", "offset", "violationCode")
    assert _rows(got) == [("a_t", 0, 2, "2"), ("b_t", 1, 2, "3"), ("c_t", 1, 8, "6")]


def test_topic_table_without_messages(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert streams.topic_to_table(spark, str(tmp_path)).collect() == []
