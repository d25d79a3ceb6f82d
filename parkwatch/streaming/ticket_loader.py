"""Load ticket CSV files into the message stream as they appear in a folder.

The file stream source remembers in its checkpoint which files were loaded, so
loading the folder again, or going on after a stop, sends no record twice.
Large files are read in blocks by many tasks; lines get their numbers from the
number of lines in the blocks before theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkwatch.operators import tickets as tk
from parkwatch.schemas import DEFAULT_LOAD_EPOCH
from parkwatch.streaming.runner import path_exists, start, write_batch, write_batch_outputs

# The file source forgets files older than this, measured from the newest one.
REMEMBER_FILES = "36500d"

FILE_REPORT = "file_id string, header_ok boolean, data_lines long, loaded long, rejected long"


def _qualified(spark: SparkSession, folder: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below ``folder`` as a stream: file_id (path in the folder), block, line.

    Only a newline ends a line.
    """
    lines = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
                  .option("maxFileAge", REMEMBER_FILES).text(folder))
    # The path comes URL-encoded, but with plain plus signs.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    file_id = F.substring(path, len(_qualified(spark, folder)) + 2, 1 << 30)
    return lines.select(file_id.alias("file_id"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))


def numbered(lines: DataFrame) -> DataFrame:
    """Lines of whole files with their number in the file: file_id, line_no, line."""
    placed = lines.select("*", F.monotonically_increasing_id().alias("place"))
    blocks = placed.groupBy("file_id", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(before, F.lit(0)) - F.col("first") + 1
    return placed.join(blocks.select("file_id", "block", shift.alias("shift")), ["file_id", "block"]).select(
        "file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def run_ticket_loader(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      load_epoch: int = DEFAULT_LOAD_EPOCH, **start_args) -> StreamingQuery:
    """Send the tickets of new files to the stream folder ``out``/lines/output=records.

    Rejected lines go to ``out``/lines/output=rejects, one report per file,
    with the reason if its header is incomplete, to ``out``/files.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = numbered(batch).persist()
        write_batch_outputs(tk.backfill_split(lines, load_epoch), f"{out}/lines", batch_id)
        written = spark.read.schema("file_id string, output string, batch_id long").parquet(f"{out}/lines")
        counts = written.where(F.col("batch_id") == batch_id).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("output") == "records").alias("sent"))
        files = tk.ticket_headers(lines).join(tk.ticket_file_rejects(lines), "file_id", "left").join(counts, "file_id", "left")
        n, sent = F.coalesce("n", F.lit(0)), F.coalesce("sent", F.lit(0))
        write_batch(files.select("file_id", F.col("reason").isNull().alias("header_ok"), n.alias("data_lines"),
                                 sent.alias("loaded"), (n - sent).alias("rejected"), "reason"), f"{out}/files", batch_id)
        lines.unpersist()

    return start(read_file_lines(spark, folder).writeStream.foreachBatch(load), checkpoint, **start_args)


def read_file_reports(spark: SparkSession, out: str) -> DataFrame:
    """What became of every file loaded into ``out``; no rows before the first."""
    if not path_exists(spark, f"{out}/files"):
        return spark.createDataFrame([], FILE_REPORT)
    return spark.read.schema(FILE_REPORT).parquet(f"{out}/files").drop("batch_id")
