"""Starting streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of ``table``.

    A retried batch has the same id and the same rows, so overwriting its
    folder makes the write idempotent: nothing is lost or written twice.
    """
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def write_batch_outputs(rows: DataFrame, table: str, batch_id: int) -> None:
    """``write_batch`` for rows with an ``output`` column: one job writes ``output=<name>/batch_id=<n>`` for each.

    Every ``{table}/output=<name>`` is a table, and can be read as a stream, of its own.
    """
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("output", "batch_id").parquet(table))


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True,
          interval: str = "1 second", name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``until_caught_up`` processes everything available now, in as many
    batches as the source's rate limits give, then stops; otherwise the query
    runs continuously with a processing-time trigger of ``interval``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    return writer.start()


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if there is none."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers find the old content or the new one."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, new = file_system(spark, f"{path}.new")
    stream = fs.create(new, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri() if new.toUri().getScheme() else fs.getUri(),
                                                                  spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)
