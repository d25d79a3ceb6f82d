import json

from pyspark.sql import functions as F

from parkwatch.operators import messages as msg
from parkwatch.schemas import ENVELOPE

from .fixtures import WIRE_LINES, envelopes


def test_valid_and_rejected_split_every_record(spark):
    env = envelopes(spark)
    valid = {r.seq for r in msg.decode_messages(env).collect()}
    rejected = {r.seq: r.reason for r in msg.decode_rejects(env).collect()}
    assert valid == set(range(1, 11))
    assert set(rejected) == {11, 12, 13}
    assert all(rejected.values())


def test_alert_filters_compare_text(spark):
    decoded = msg.decode_messages(envelopes(spark))
    assert sorted(r.seq for r in msg.filter_alerts(decoded).collect()) == [1, 4, 9]
    assert [r.seq for r in msg.filter_alerts_legacy(decoded).collect()] == [10]
    assert 2 not in {r.seq for r in msg.filter_violations(decoded).collect()}


def test_alert_body(spark):
    decoded = msg.with_alert_body(msg.decode_messages(envelopes(spark)))
    body = {r.seq: r.body for r in decoded.collect()}
    assert body[9] == "Message(5 Gum Way,02/30/2017,903,Some(666),None)"
    assert body[1] == "Message(Pier 4,Sun Apr 12 14:03:22 CEST 2020,7,Some(666),Some(12))"


def test_strict_types_and_odd_json(spark):
    # Made-up records for the test: odd spacing, escapes, repeated keys, trailing text.
    odd = [
        '{ "location" : "a\\u00e9" , "time":"t", "droneId":"" }',
        '{"location":"a","time":"t","droneId":"1","droneId":"2"}',
        '{"location":"a","time":"t","droneId":"1"} trailing text',
        '{"location":"a","time":"t","droneId":1}',
        '{"Location":"a","time":"t","droneId":"1"}',
        '["location"]',
        '{"location":"a","time":"t","droneId":"1","violationCode":"","violationImageId":null}',
        '{"location":"a","time":"t","droneId":"1","violationCode":["666"]}',
        '{"location":"a","time":"t","droneId":null}',
        '{"location":"a","time":"t","droneId":"1"',
    ]
    env = envelopes(spark, odd)
    got = {r.seq: r for r in msg.decode_messages(env).collect()}
    assert sorted(got) == [1, 3, 7]
    assert got[1].location == "aé" and got[1].droneId == ""
    assert got[7].violationCode == "" and got[7].violationImageId is None


def test_redelivered_copies_count_once(spark):
    rows = [(1, 5, WIRE_LINES[0]), (1, 5, WIRE_LINES[0]), (2, 6, WIRE_LINES[1])]
    env = spark.createDataFrame(rows, ENVELOPE)
    assert msg.decode_messages(env).count() == 2


def test_encode_then_decode_gives_fields_back(spark):
    # Made-up field values with quotes, backslashes, control characters and non-ASCII text.
    rows = [("1", 'q"uote', "back\\slash", "tab\tnew\nline", "", None),
            ("2", "ünï©ødé ✓", "Sun Apr 12 14:03:22 CEST 2020", " 42", "0666", "7"),
            ("3", "\u0001ctl", "5/3/2017", "٤٢", None, None)]
    df = spark.createDataFrame(rows, "k string, location string, time string, droneId string, "
                                     "violationCode string, violationImageId string")
    encoded = msg.encode_messages(df).select(F.col("k").cast("long").alias("seq"),
                                             F.lit(0).cast("long").alias("ingest_epoch"), "value")
    for r in encoded.collect():
        parsed = json.loads(r.value)
        assert all(v is not None for v in parsed.values())
    back = {r.seq: r for r in msg.decode_messages(encoded).collect()}
    for row in rows:
        b = back[int(row[0])]
        assert (b.location, b.time, b.droneId, b.violationCode, b.violationImageId) == row[1:]


def test_pairing_and_storage_shape(spark):
    decoded = msg.decode_messages(envelopes(spark))
    writes = {r.seq: r for r in msg.to_stored_writes(decoded).collect()}
    assert writes[6].violationCode is None  # a ticket has no image, so pairing drops its code
    assert writes[1].violationCode == "666" and writes[1].violationImageId == "12"
    assert writes[4].id == writes[5].id == "8_Sun Apr 12 14:03:25 CEST 2020"
    assert writes[3].ttl == 1_000_003 + 432_000
    independent = {r.seq: r for r in msg.to_stored_writes(decoded, paired=False).collect()}
    assert independent[6].violationCode == "21"
