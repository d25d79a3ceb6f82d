"""Jobs over the ticket archive: CSV lines (``ticket_lines``) and read rows (``ticket_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.operators import tickets as tk
from parkwatch.schemas import DEFAULT_LOAD_EPOCH
from parkwatch.sinks.console import print_rows
from parkwatch.sources.tables import read_ticket_lines, read_ticket_rows


def scan_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells the loader needs, per data line; files lacking a required header are reported on the console."""
    lines = read_ticket_lines(spark, tables_dir)
    print_rows(tk.ticket_file_rejects(lines))
    return tk.scan_tickets(lines)


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.clean_tickets(read_ticket_rows(spark, tables_dir))


def ticket_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.ticket_rejects(read_ticket_rows(spark, tables_dir))


def tickets_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.tickets_to_messages(tk.clean_tickets(read_ticket_rows(spark, tables_dir)))


def assign_drone_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.assign_drone_id(read_ticket_rows(spark, tables_dir))


def backfill_records(spark: SparkSession, tables_dir: str,
                     load_epoch: int = DEFAULT_LOAD_EPOCH) -> DataFrame:
    """The envelope records the loader sends for the archive, before they are written."""
    return tk.backfill_records(tk.scan_tickets(read_ticket_lines(spark, tables_dir)), load_epoch)


# SQL (DuckDB dialect) stating what the row-level ticket jobs return.

CLEAN_TICKETS_SQL = "SELECT * FROM ticket_rows WHERE street_name IS NOT NULL AND street_name <> ''"

TICKET_REJECTS_SQL = """
SELECT *, CASE WHEN street_name IS NULL THEN 'no street name' ELSE 'empty street name' END AS reason
FROM ticket_rows WHERE street_name IS NULL OR street_name = ''"""

_DRONE_ID_SQL = "CAST(CAST(('0x' || substr(md5(summons_number), 1, 8)) AS UBIGINT) % 100000 AS VARCHAR)"

TICKETS_TO_MESSAGES_SQL = f"""
SELECT summons_number,
       coalesce(house_number, '') || ' ' || street_name AS location,
       coalesce(issue_date, '') AS time,
       {_DRONE_ID_SQL} AS droneId,
       coalesce(violation_code, '') AS violationCode,
       CAST(NULL AS VARCHAR) AS violationImageId
FROM ticket_rows WHERE street_name IS NOT NULL AND street_name <> ''"""

ASSIGN_DRONE_ID_SQL = f"""
SELECT summons_number, {_DRONE_ID_SQL} AS droneId FROM (SELECT DISTINCT summons_number FROM ticket_rows)"""
