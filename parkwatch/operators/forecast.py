"""Expected tickets per precinct and month of a coming year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import ticket_month, ticket_year

YEARS = 3


def ticket_forecast(tickets: DataFrame, year: int, years: int = YEARS) -> DataFrame:
    """issuer_precinct, month, usual and forecast for each precinct with a ticket before ``year``.

    ``usual`` is the mean number of tickets in the month over the ``years`` before.
    A single month of one precinct is mostly chance, so the forecast starts from the
    precinct's mean level times the month's share of all tickets, and moves towards
    ``usual`` as far as the two differ by more than chance does over all precincts.
    """
    date = F.col("issue_date")
    dated = (tickets.where("issuer_precinct IS NOT NULL")
             .select("issuer_precinct", "summons_number", ticket_year(date).alias("year"), ticket_month(date).alias("month"))
             .where(F.col("year") < year).distinct())
    recent = F.count_if(F.col("year") >= year - years)
    counts = dated.groupBy("issuer_precinct", "month").agg(recent.alias("n"))
    months = (counts.select("issuer_precinct").distinct()
              .select("issuer_precinct", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))).alias("month")))
    cells = months.join(counts, ["issuer_precinct", "month"], "left").select(
        "issuer_precinct", "month", (F.coalesce("n", F.lit(0)) / years).alias("usual"))
    of_month = F.broadcast(cells.groupBy("month").agg(F.sum("usual").alias("in_month")))  # twelve rows
    total = cells.agg(F.sum("usual")).first()[0] or 1.0
    level = F.sum("usual").over(Window.partitionBy("issuer_precinct")) * F.col("in_month") / total
    cells = cells.join(of_month, "month").withColumn("level", level)
    # Counts vary by chance as much as their mean, and a mean of several years by that share of it.
    chance, difference = cells.agg(F.sum("level") / years, F.sum((F.col("usual") - F.col("level")) ** 2)).first()
    own = max(0.0, 1 - chance / difference) if difference else 0.0
    return cells.select("issuer_precinct", "month", "usual",
                        (F.col("level") + own * (F.col("usual") - F.col("level"))).alias("forecast"))
