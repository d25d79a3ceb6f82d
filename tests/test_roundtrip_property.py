"""Decoding what the encoder writes gives every field back exactly."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parkwatch.operators import messages as msg

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
ROW = st.tuples(TEXT, TEXT, TEXT, st.none() | TEXT, st.none() | TEXT)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60))
def test_encode_decode_round_trip(spark, rows):
    numbered = [(i,) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(numbered, "seq long, location string, time string, droneId string, "
                                         "violationCode string, violationImageId string")
    encoded = msg.encode_messages(df).select("seq", F.lit(0).cast("long").alias("ingest_epoch"), "value")
    decoded = {r.seq: tuple(r)[2:] for r in msg.decode_messages(encoded).collect()}
    assert decoded == {r[0]: r[1:] for r in numbered}
    assert msg.decode_rejects(encoded).count() == 0
