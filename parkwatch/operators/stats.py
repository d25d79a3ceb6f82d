"""Statistics over current messages: totals, alerts, per-key counts and winners.

Every function takes *messages* -- rows with at least ``droneId``, ``time``
and ``violationCode`` -- usually the current items of the message table.
Winners break ties toward the smallest key: months as numbers, text by code
point (Spark compares strings by UTF-8 bytes, which is code point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.dates import any_month, ticket_month
from parkwatch.operators.keyed import with_global_position
from parkwatch.schemas import ALERT_CODE

# SQL over the current items (a view named ``current``) that states what
# ``summary_report`` returns; the tests compare the two.
SUMMARY_REPORT_SQL = """
WITH drones AS (SELECT droneId AS k, count(*) AS n FROM current GROUP BY droneId),
     months AS (SELECT m AS k, count(*) AS n FROM (
                  SELECT CASE WHEN regexp_matches(time, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                              THEN month(try_strptime(time, '%m/%d/%Y')) END AS m
                  FROM current) WHERE m IS NOT NULL GROUP BY m),
     codes  AS (SELECT violationCode AS k, count(*) AS n FROM current
                WHERE violationCode IS NOT NULL GROUP BY violationCode)
SELECT (SELECT count(*) FROM current)::BIGINT AS total_messages,
       (SELECT count(*) FROM current WHERE violationCode = '666')::BIGINT AS alert_count,
       (SELECT k FROM drones ORDER BY n DESC, k LIMIT 1) AS top_drone,
       (SELECT n FROM drones ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_drone_count,
       (SELECT k FROM months ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_month,
       (SELECT n FROM months ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_month_count,
       (SELECT k FROM codes ORDER BY n DESC, k LIMIT 1) AS top_violation,
       (SELECT n FROM codes ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_violation_count
"""


def count_messages(messages: DataFrame) -> DataFrame:
    """All current messages, heartbeats included; 0 on empty input."""
    return messages.agg(F.count(F.lit(1)).alias("n"))


def count_alerts(messages: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Messages whose code equals ``code`` exactly as text ("0666" and NULL do not)."""
    return messages.agg(F.count_if(F.col("violationCode") == F.lit(code)).alias("n"))


def count_by_drone(messages: DataFrame) -> DataFrame:
    """Messages per drone id (ids compared exactly), heartbeats included, all months."""
    return messages.groupBy("droneId").agg(F.count(F.lit(1)).alias("n"))


def count_by_month(messages: DataFrame, include_live: bool = False) -> DataFrame:
    """Messages per month of year, years merged.

    By default only ticket dates (M/D/YYYY) give a month; ``include_live``
    also takes the month named in live drone timestamps.
    """
    month = any_month(F.col("time")) if include_live else ticket_month(F.col("time"))
    return (messages.select(month.alias("month")).where(F.col("month").isNotNull())
                    .groupBy("month").agg(F.count(F.lit(1)).alias("n")))


def count_by_violation(messages: DataFrame) -> DataFrame:
    """Messages per non-null code, compared as text; the empty code counts."""
    return (messages.where(F.col("violationCode").isNotNull())
                    .groupBy("violationCode").agg(F.count(F.lit(1)).alias("n")))


def sort_counts(counts: DataFrame, key: str = "violationCode") -> DataFrame:
    """Counts ordered ascending by n then key, each with its 1-based position ``pos``.

    Positions are computed across range partitions, so no single task has
    to hold every key.
    """
    return with_global_position(counts, ["n", key], "pos").orderBy("pos")


def top_by_count(counts: DataFrame, key: str) -> DataFrame:
    """The row with the largest n, smallest key on ties; no row on empty input.

    ``orderBy(...).limit(1)`` plans as a distributed top-1 (TakeOrderedAndProject).
    """
    return counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(1)


def top_drone(messages: DataFrame) -> DataFrame:
    return top_by_count(count_by_drone(messages), "droneId")


def top_month(messages: DataFrame) -> DataFrame:
    return top_by_count(count_by_month(messages), "month")


def top_violation(messages: DataFrame) -> DataFrame:
    return top_by_count(count_by_violation(messages), "violationCode")


def summary_report(messages: DataFrame, code: str = ALERT_CODE) -> DataFrame:
    """Total, alert count, top drone, top month and top code in one row, from one scan.

    One aggregation over the grouping sets (droneId), (month) and
    (violationCode) counts everything in a single pass with map-side partial
    aggregation; a global aggregate then picks the totals and the winners.
    Empty input gives zero totals and NULL winners.
    """
    keyed = messages.select("droneId", "violationCode",
                            ticket_month(F.col("time")).alias("month"))
    groups = keyed.groupingSets(
        [[F.col("droneId")], [F.col("month")], [F.col("violationCode")]],
        "droneId", "month", "violationCode",
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bit is 1 for each column not grouped: drone set 0b011, month 0b101, code 0b110.
    by_drone, by_month, by_code = F.col("gid") == 3, F.col("gid") == 5, F.col("gid") == 6

    def winner(in_set, key):
        return F.min(F.when(in_set & F.col(key).isNotNull(),
                            F.struct((-F.col("n")).alias("neg_n"), F.col(key).alias("k"))))

    agg = groups.agg(
        F.coalesce(F.sum(F.when(by_drone, F.col("n"))), F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce(F.sum(F.when(by_code & (F.col("violationCode") == F.lit(code)), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("alert_count"),
        winner(by_drone, "droneId").alias("d"),
        winner(by_month, "month").alias("m"),
        winner(by_code, "violationCode").alias("v"),
    )
    return agg.select(
        "total_messages", "alert_count",
        F.col("d.k").alias("top_drone"), (-F.col("d.neg_n")).cast("bigint").alias("top_drone_count"),
        F.col("m.k").cast("bigint").alias("top_month"),
        (-F.col("m.neg_n")).cast("bigint").alias("top_month_count"),
        F.col("v.k").alias("top_violation"),
        (-F.col("v.neg_n")).cast("bigint").alias("top_violation_count"),
    )


def report_lines(report: DataFrame) -> DataFrame:
    """The report as five labelled text lines (line_no 1-5); NULL winners print as 'none'."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("none"))

    lines = F.array(
        F.concat(F.lit("Count total :"), txt("total_messages")),
        F.concat(F.lit("Count alerts: "), txt("alert_count")),
        F.concat(F.lit("Drone of the month: "), txt("top_drone"),
                 F.lit(" with number of detections: "), txt("top_drone_count")),
        F.concat(F.lit("Top month: "), txt("top_month"),
                 F.lit(" with number of infractions: "), txt("top_month_count")),
        F.concat(F.lit("Top violation code: "), txt("top_violation"),
                 F.lit(" with number of detections: "), txt("top_violation_count")),
    )
    return report.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
