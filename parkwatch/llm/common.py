"""What several operators of this subpackage share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwatch.session import new_run_dir, ship_package
from parkwatch.sources.tables import read_table

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make the package importable on the executors and keep Arrow batches of texts small.

    A batch of 10,000 rows (Spark's default) can hold gigabytes of long
    documents; a batch size that the session chose itself stays.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read the result instead of computing it again, also after
    executors were lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, among: str | None = None) -> DataFrame:
    """At most ``rows`` rows of ``df``: those whose key hashes lowest, so the choice is stable.

    With ``among`` each value of that column gives equally many, as far as it has them.
    """
    keys, order = df.select(key).distinct(), [F.xxhash64(F.col(key)), F.col(key)]
    if among is not None:
        turn = F.row_number().over(Window.partitionBy(among).orderBy(*order))
        keys = df.groupBy(key).agg(F.min(among).alias(among)).withColumn("turn", turn).where(F.col("turn") <= rows)
        order = [F.col("turn"), *order]
    keys = keys.orderBy(*order).limit(rows).select(key)
    return df.join(F.broadcast(keys), key, "left_semi")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
