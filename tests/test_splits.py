"""One-pass splits hold exactly the rows of the separate valid and rejected operators."""

import datetime

from pyspark.sql import functions as F

from parkwatch.operators import dump as dp
from parkwatch.operators import messages as msg
from parkwatch.operators import topic as tp
from parkwatch.schemas import STORED_COLUMNS, TOPIC_RECORD

from .fixtures import WIRE_LINES, dump_lines, envelopes


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_or_rejected(spark):
    decoded = msg.with_decoded(msg.distinct_records(envelopes(spark)))
    split = msg.stored_or_rejected(decoded)
    stored = split.where(F.col("output") == "message_table").select(*STORED_COLUMNS)
    rejects = split.where(F.col("output") == "rejects").select("seq", "ingest_epoch", "value", "reason")
    assert _rows(stored) == _rows(msg.to_stored_writes(msg.valid_messages(decoded)))
    assert _rows(rejects) == _rows(msg.rejected_records(decoded))


def test_dump_split(spark):
    lines = dump_lines(spark)
    split = dp.dump_split(lines)
    items = split.where(F.col("output") == "items").select(*dp.DUMP_ITEM_COLUMNS)
    rejects = split.where(F.col("output") == "rejects").select("line_no", "value", "reason")
    assert _rows(items) == _rows(dp.dump_to_table(lines))
    assert _rows(rejects) == _rows(dp.dump_rejects(lines))


def test_topic_split_and_reasons(spark):
    ts = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up topic records: a valid message, a tombstone, bytes that are not UTF-8, and bad JSON.
    rows = [("violations", 0, 0, None, WIRE_LINES[9].encode("utf-8"), ts, 0),
            ("violations", 0, 1, None, None, ts, 0),
            ("violations", 1, 0, b"k", b"\xff\xfe{", ts, 0),
            ("violations", 1, 1, None, b'{"location":"x"', ts, 0)]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    split = tp.topic_split(records)
    messages = split.where(F.col("output") == "messages").drop("output", "value", "reason")
    assert _rows(messages) == _rows(tp.decode_topic_records(records))
    reasons = {(r.partition, r.offset): r.reason for r in tp.topic_rejects(records).collect()}
    assert reasons == {(0, 1): "tombstone", (1, 0): "value is not valid UTF-8",
                       (1, 1): "malformed JSON or repeated key"}
    envelopes_ = {(r.partition, r.seq): r for r in tp.topic_envelopes(records).collect()}
    assert envelopes_[(1, 0)].value is None and envelopes_[(0, 0)].ingest_epoch == 1_704_067_200
