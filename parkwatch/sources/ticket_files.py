"""Ticket CSV files on disk, read with Spark's CSV reader.

Files of the archive differ in column sets and order.  Spark applies one
header to every file of a read, so the files are grouped by their header
line (read from each file's first line on the driver -- metadata, not data)
and each group is read once with an all-text schema; the needed columns are
then picked by header name and the groups are unioned.  Quoting, doubled
quotes, carriage returns and blank lines are handled by the CSV reader.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwatch.operators.tickets import TICKET_FIELDS
from parkwatch.schemas import TICKET_REQUIRED_HEADERS

SCANNED_FILE_COLUMNS = ("file_id",) + tuple(TICKET_FIELDS.values())


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    files = []
    for st in statuses:
        if st.isDirectory():
            files += [s.getPath().toString() for s in fs.listStatus(st.getPath()) if s.isFile()
                      and not s.getPath().getName().startswith((".", "_"))]
        else:
            files.append(st.getPath().toString())
    return sorted(files)


def _header(spark: SparkSession, file: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return []
    return next(csv.reader(io.StringIO(line.rstrip("\r"))), [])


def read_ticket_files(spark: SparkSession, pattern: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Ticket rows from CSV files matching ``pattern``, and the files skipped with a reason.

    Rows: file_id and the cells Summons Number, Issue Date, Violation Code,
    House Number and Street Name as text (NULL when missing or empty).
    """
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    skipped = []
    for file in _list_files(spark, pattern):
        header = tuple(_header(spark, file))
        missing = [h for h in TICKET_REQUIRED_HEADERS if h not in header]
        if missing:
            skipped.append((file, "missing header: " + ", ".join(missing)))
        else:
            layouts[header].append(file)
    parts = []
    for header, files in layouts.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        df = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
                   .option("escape", '"').csv(files))
        cells = [F.col(f"c{header.index(name)}") if name in header else F.lit(None).cast("string")
                 for name in TICKET_FIELDS]
        parts.append(df.select(F.input_file_name().alias("file_id"),
                               *[F.nullif(c, F.lit("")).alias(col) for c, col in
                                 zip(cells, TICKET_FIELDS.values())]))
    if not parts:
        empty = T.StructType([T.StructField(c, T.StringType()) for c in SCANNED_FILE_COLUMNS])
        return spark.createDataFrame([], empty), skipped
    return reduce(DataFrame.unionByName, parts), skipped
