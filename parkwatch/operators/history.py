"""How the statistics of the message table develop from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import ticket_month
from parkwatch.operators.keyed import last_per_key
from parkwatch.schemas import ALERT_CODE

DAY_SECONDS = 86_400


def _current_days(writes: DataFrame, end: int) -> DataFrame:
    """Writes that are the current one of their item at the end of some day, with those days: ``day`` up to before ``until``.

    Days count from the epoch; ``end`` is the one after the last.
    """
    day = F.floor(F.col("ingest_epoch") / DAY_SECONDS) + 1
    newest = last_per_key(writes.withColumn("day", day), ["id", "day"], ["seq"])
    item = Window.partitionBy("id").orderBy("day")
    before = F.max("seq").over(item.rowsBetween(Window.unboundedPreceding, -1))
    newest = newest.withColumn("before", before).where("before IS NULL OR seq > before")
    replaced, expired = F.lead("day").over(item), F.ceil(F.col("ttl") / DAY_SECONDS)
    return newest.withColumn("until", F.least(replaced, expired, F.lit(end))).where("day < until")


def report_history(writes: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """The five statistics at the end of each UTC day that has a write: as_of and the columns of ``summary_report``.

    Each write adds to the counts of its groups on the first day it is current and
    takes off again when it is replaced or expires, so the table is not counted anew
    for each day.
    """
    days = writes.select((F.floor(F.col("ingest_epoch") / DAY_SECONDS) + 1).alias("day")).distinct()
    end = (days.agg(F.max("day")).first()[0] or 0) + 1
    groups = F.array(*[F.struct(F.lit(name).alias("statistic"), value.cast("string").alias("value")) for name, value in (
        ("drone", F.col("droneId")), ("month", F.lpad(ticket_month(F.col("time")).cast("string"), 2, "0")),
        ("violation", F.col("violationCode")))])
    changes = F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    changed = (_current_days(writes, end).select(F.inline(groups), "day", "until").where("value IS NOT NULL")
               .select("statistic", "value", F.inline(changes)).groupBy("statistic", "value", "day").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("statistic", "value").orderBy("day")
    counts = changed.select("statistic", "value", "day", F.sum("n").over(group).alias("n"),
                            F.coalesce(F.lead("day").over(group), F.lit(end)).alias("until")).where("n > 0 AND day < until")
    daily = counts.select("statistic", "value", "n", F.explode(F.sequence("day", F.col("until") - 1)).alias("day"))

    def of(statistic: str) -> Column:
        return F.col("statistic") == statistic

    def winner(statistic: str) -> Column:
        return F.min(F.when(of(statistic), F.struct((-F.col("n")).alias("less"), F.col("value").alias("key")))).alias(statistic)

    report = daily.groupBy("day").agg(
        F.sum(F.when(of("drone"), F.col("n"))).alias("total"),
        F.sum(F.when(of("violation") & (F.col("value") == code), F.col("n"))).alias("alerts"),
        winner("drone"), winner("month"), winner("violation"))
    return days.join(report, "day", "left").select(
        (F.col("day") * DAY_SECONDS).alias("as_of"), F.coalesce("total", F.lit(0)).alias("total_messages"),
        F.coalesce("alerts", F.lit(0)).alias("alert_count"), F.col("drone.key").alias("top_drone"),
        (-F.col("drone.less")).alias("top_drone_count"), F.col("month.key").cast("bigint").alias("top_month"),
        (-F.col("month.less")).alias("top_month_count"), F.col("violation.key").alias("top_violation"),
        (-F.col("violation.less")).alias("top_violation_count"))
