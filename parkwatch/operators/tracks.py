"""Where each drone was and when, by its own clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import live_moment

SPAN_SECONDS = 3600


def drone_track(messages: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per stay: droneId, first_seq, location, from_epoch, to_epoch, messages, violations.

    A stay is a longest run of successive live messages with one location, in order
    of the drone's clock, then seq.  Runs are found within spans of time, so a busy
    drone is spread over many tasks; only the first and last run of each span can
    go on in another one, and only those are put together per drone.
    """
    live = messages.withColumn("moment", live_moment(F.col("time"))).where("moment IS NOT NULL")
    live = live.withColumn("span", F.floor(F.col("moment") / span_seconds))
    in_span = Window.partitionBy("droneId", "span").orderBy("moment", "seq")
    moved = ~F.lag("location").over(in_span).eqNullSafe(F.col("location"))
    runs = (live.withColumn("moved", moved.cast("int")).withColumn("run", F.sum("moved").over(in_span))
            .groupBy("droneId", "span", "run").agg(
                F.min(F.struct("moment", "seq")).alias("first"), F.first("location").alias("location"),
                F.max("moment").alias("to_epoch"), F.count(F.lit(1)).alias("messages"),
                F.count("violationCode").alias("violations"))
            .withColumn("last_run", F.max("run").over(Window.partitionBy("droneId", "span"))))
    inner = (F.col("run") > 1) & (F.col("run") < F.col("last_run"))
    drone = Window.partitionBy("droneId").orderBy("span", "run")
    starts = (F.col("run") > 1) | ~F.lag("location").over(drone).eqNullSafe(F.col("location"))
    joined = (runs.where(~inner).withColumn("starts", starts.cast("int")).withColumn("stay", F.sum("starts").over(drone))
              .groupBy("droneId", "stay").agg(
                  F.min("first").alias("first"), F.first("location").alias("location"), F.max("to_epoch").alias("to_epoch"),
                  F.sum("messages").alias("messages"), F.sum("violations").alias("violations")))
    columns = ("droneId", F.col("first.seq").alias("first_seq"), "location", F.col("first.moment").alias("from_epoch"),
               "to_epoch", "messages", "violations")
    return runs.where(inner).select(*columns).unionAll(joined.select(*columns))
