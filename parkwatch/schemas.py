"""Schemas and constants of the message model.

A *message* has three required text fields (``location``, ``time``,
``droneId``) and two optional ones (``violationCode``, ``violationImageId``).
Every stream record travels in an *envelope* ``(seq, ingest_epoch, value)``:
``seq`` orders writes, ``ingest_epoch`` is the arrival time in epoch seconds
and ``value`` the JSON text.  The stored message table adds the storage key
``id`` and the expiry ``ttl``.
"""

from pyspark.sql import types as T

# Alert code of the current drone fleet and of the legacy Kafka pipeline.
ALERT_CODE = "666"
LEGACY_ALERT_CODE = "42"

# Items expire five days after they are written.
TTL_SECONDS = 432_000

# Arrival time stamped on backfilled tickets: 2024-01-31T00:00:00Z.
DEFAULT_LOAD_EPOCH = 1_706_659_200

# Drone id the legacy loader writes on every ticket.
LEGACY_TICKET_DRONE_ID = "123droneID"

# Ticket drone ids fall in 0 .. TICKET_DRONE_RANGE - 1.
TICKET_DRONE_RANGE = 100_000

REQUIRED_FIELDS = ("location", "time", "droneId")
OPTIONAL_FIELDS = ("violationCode", "violationImageId")
MESSAGE_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

# Attributes of one item in the message table (the change-feed image).
ITEM_FIELDS = ("id",) + MESSAGE_FIELDS + ("ttl",)

# Header names of the ticket CSV files the loader needs.
TICKET_KEY_HEADER = "Summons Number"
TICKET_REQUIRED_HEADERS = ("Issue Date", "Violation Code", "House Number", "Street Name")

ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_epoch", T.LongType()),
    T.StructField("value", T.StringType()),
])

WIRE_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_epoch", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGE = T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])

STORED_ROW = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingest_epoch", T.LongType()),
     T.StructField("id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS]
    + [T.StructField("ttl", T.LongType())]
)
STORED_COLUMNS = tuple(f.name for f in STORED_ROW.fields)

ITEM_IMAGE = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS]
    + [T.StructField("ttl", T.LongType())]
)

TICKET_ROW = T.StructType([T.StructField(c, T.StringType()) for c in (
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_make", "issuer_precinct", "house_number", "street_name",
    "violation_time", "source_file")])
TICKET_COLUMNS = tuple(f.name for f in TICKET_ROW.fields)

TICKET_LINE = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DUMP_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REPORT = T.StructType([
    T.StructField("total_messages", T.LongType()),
    T.StructField("alert_count", T.LongType()),
    T.StructField("top_drone", T.StringType()),
    T.StructField("top_drone_count", T.LongType()),
    T.StructField("top_month", T.LongType()),
    T.StructField("top_month_count", T.LongType()),
    T.StructField("top_violation", T.StringType()),
    T.StructField("top_violation_count", T.LongType()),
])
