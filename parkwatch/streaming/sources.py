"""Streaming sources: the message stream and the legacy Kafka topic as envelope streams.

A folder of Parquet records (a stream folder, or one Parquet file) is read
with Spark's file stream source; ``kafka`` uses Spark's Kafka source and any
other format name (for example a Kinesis connector) is passed through with
its options.  Progress is kept in the consuming query's checkpoint, so a
restarted consumer resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.operators.positions import kafka_position
from parkwatch.operators.topic import topic_envelopes
from parkwatch.schemas import TOPIC_RECORD, WIRE_RECORD

FILE_FORMATS = ("parquet",)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def kafka_envelopes(raw: DataFrame) -> DataFrame:
    """Kafka records as stream records, ordered by arrival, partition and offset together."""
    return raw.select(kafka_position(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("seq"),
                      F.unix_seconds(F.col("timestamp")).alias("ingest_epoch"),
                      F.col("key").cast("string").alias("partition_key"), F.col("value").cast("string").alias("value"))


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        starting: str | int = "earliest", max_files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None,
                        columns: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the message stream: rows (seq, ingest_epoch, partition_key, value), not decoded.

    ``starting`` is the start position: ``earliest``, an arrival time in epoch
    seconds, or for brokers also ``latest`` (consumers can start at the newest record
    of any source with ``from_newest``).  From Kafka, ``seq`` is a struct of arrival
    time, partition and offset.  Other connectors name their columns differently;
    ``columns`` gives a SQL expression over them for each of the four (a ``seq`` must
    be unique and grow with arrival).
    """
    options = dict(options or {})
    since = starting if isinstance(starting, int) else None
    if fmt in FILE_FORMATS:
        if since is None and starting != "earliest":
            raise ValueError("a folder starts at 'earliest' or at an arrival time in epoch seconds")
        reader = spark.readStream.schema(WIRE_RECORD).format(fmt).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        records = reader.load(stream_path(spark, source)).select(*WIRE_RECORD.fieldNames())
        return records if since is None else records.where(F.col("ingest_epoch") >= since)
    if fmt == "kafka":
        position = {"startingOffsets": starting} if since is None else {"startingTimestamp": str(since * 1000)}
        return kafka_envelopes(spark.readStream.format("kafka").option("subscribe", source)
                                    .options(**position).options(**options).load())
    position = "earliest" if since is not None else starting
    raw = (spark.readStream.format(fmt).option("streamName", source)
                .option("initialPosition", position.upper()).options(**options).load())
    columns = columns or {}
    records = raw.select(*[F.expr(columns.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                           for f in WIRE_RECORD.fields])
    return records if since is None else records.where(F.col("ingest_epoch") >= since)


def read_topic_records(spark: SparkSession, source: str, fmt: str = "parquet",
                       starting: str = "earliest", max_files_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the legacy topic: Kafka record rows (topic, partition, offset, key, value, timestamp, ...)."""
    options = dict(options or {})
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("subscribe", source)
                     .option("startingOffsets", starting).options(**options).load()
                     .select(*TOPIC_RECORD.fieldNames()))
    reader = spark.readStream.schema(TOPIC_RECORD).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(spark, source)).select(*TOPIC_RECORD.fieldNames())


def read_topic_stream(spark: SparkSession, source: str, **kwargs) -> DataFrame:
    """The legacy topic as envelopes: partition, seq = offset, ingest_epoch, value as UTF-8 text."""
    return topic_envelopes(read_topic_records(spark, source, **kwargs))
