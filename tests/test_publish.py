import json
import os

import pyarrow.parquet as pq

from parkwatch.operators import messages as msg
from parkwatch.plans import pipelines
from parkwatch.sinks.stream_folder import publish_records
from parkwatch.sources.tables import read_stored_writes


def test_records_of_one_key_follow_each_other_in_seq_order(spark, sf0001, tmp_path):
    records = msg.encode_messages(read_stored_writes(spark, sf0001)).select(
        "seq", "ingest_epoch", "id", "value").withColumnRenamed("id", "partition_key")
    folder = str(tmp_path / "stream")
    publish_records(records, folder, key="partition_key")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    previous = None
    for name in files:
        for row in pq.read_table(os.path.join(folder, name)).to_pylist():
            key = (row["partition_key"], row["seq"])
            assert previous is None or key > previous
            previous = key
    assert sum(pq.read_metadata(os.path.join(folder, f)).num_rows for f in files) == records.count()


def test_published_values_decode_to_the_stored_fields(spark, sf0001):
    published = pipelines.publish_messages(spark, sf0001)
    stored = {r.seq: r for r in read_stored_writes(spark, sf0001).collect()}
    for row in published.collect():
        fields = json.loads(row.value)
        item = stored[row.seq]
        assert row.partition_key == item.id
        assert fields == {k: getattr(item, k) for k in
                          ("location", "time", "droneId", "violationCode", "violationImageId")
                          if getattr(item, k) is not None}
