"""Where parking tickets were written: streets ranked by tickets, with busiest hour and commonest violation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.session import ensure_checkpoint_dir

# Ticket times such as 0829A or 1253P.
CLOCK_PATTERN = r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z"


def street_key(street: Column) -> Column:
    """A street name without regard to case and spacing."""
    return F.lower(F.trim(F.regexp_replace(street, " +", " ")))


def clock_hour(time: Column) -> Column:
    """Hour 0-23 (BIGINT) of a ticket time, NULL for any other text."""
    hour = time.substr(1, 2).try_cast("bigint") % 12 + F.when(time.endswith("P"), 12).otherwise(0)
    return F.when(time.rlike(CLOCK_PATTERN), hour)


def ticket_hotspots(tickets: DataFrame) -> DataFrame:
    """Per street: tickets, busiest_hour, top_violation and position (1 = most tickets, ties share it).

    Tickets are counted by number, so repeated rows add nothing; ties go to the
    smallest hour and code.  The three counts of a street share one shuffle by
    ticket number, which spreads a street that holds much of the archive.
    """
    rows = tickets.select(street_key(F.col("street_name")).alias("street"), "summons_number",
                          clock_hour(F.col("violation_time")).alias("hour"), F.col("violation_code").alias("code"))
    counts = rows.groupingSets([["street"], ["street", "hour"], ["street", "code"]], "street", "hour", "code").agg(
        F.count_distinct("summons_number").alias("n"),
        F.grouping("hour").alias("any_hour"), F.grouping("code").alias("any_code"))

    def commonest(column: str, other: str) -> Column:
        counted = (F.col(f"any_{column}") == 0) & (F.col(f"any_{other}") == 1) & F.col(column).isNotNull()
        return F.min(F.when(counted, F.struct(-F.col("n"), F.col(column))))[column]

    ensure_checkpoint_dir(tickets.sparkSession)
    streets = counts.groupBy("street").agg(
        F.max("n").alias("tickets"), commonest("hour", "code").alias("busiest_hour"),
        commonest("code", "hour").alias("top_violation")).checkpoint()
    # N tickets give at most sqrt(2 N) different counts, so this table stays small.
    busier = Window.orderBy(F.desc("tickets")).rowsBetween(Window.unboundedPreceding, -1)
    positions = streets.groupBy("tickets").agg(F.count(F.lit(1)).alias("streets")).select(
        "tickets", (F.coalesce(F.sum("streets").over(busier), F.lit(0)) + 1).alias("position"))
    return streets.join(F.broadcast(positions), "tickets").select(
        "street", "tickets", "busiest_hour", "top_violation", "position")
