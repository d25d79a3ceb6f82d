"""Historical parking tickets: CSV lines to ticket rows, cleaning, and ticket messages.

Ticket CSV files come as lines ``(file_id, line_no, line)``.  Files differ in
column sets and order, so each file's header (line 1) is tokenised once, the
positions of the needed columns are looked up by name, and the small
per-file index table is joined back to the data lines.  A file holding most
of the archive is no problem: the join key is the file, but the index side
is one row per file and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.csv_cells import csv_cells, strip_line_end
from parkwatch.functions.text import ticket_drone_id
from parkwatch.operators.joins import join_small
from parkwatch.schemas import (DEFAULT_LOAD_EPOCH, LEGACY_TICKET_DRONE_ID, TICKET_COLUMNS,
                               TICKET_KEY_HEADER, TICKET_REQUIRED_HEADERS)

# Output column for each CSV header the loader reads.
TICKET_FIELDS = {
    TICKET_KEY_HEADER: "summons_number",
    "Issue Date": "issue_date",
    "Violation Code": "violation_code",
    "House Number": "house_number",
    "Street Name": "street_name",
}

SCANNED_COLUMNS = ("file_id", "line_no", "summons_number", "issue_date", "violation_code",
                   "house_number", "street_name")


def ticket_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the 1-based position of each needed header (0 if absent) and what is missing."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_id", csv_cells(strip_line_end(F.col("line"))).alias("cells"))
    positions = [F.array_position("cells", name).alias(f"_pos_{col}")
                 for name, col in TICKET_FIELDS.items()]
    missing = F.array_compact(F.array(*[
        F.when(F.array_position("cells", name) == 0, F.lit(name)) for name in TICKET_REQUIRED_HEADERS]))
    return header.select("file_id", *positions, missing.alias("missing_headers"))


def scan_ticket_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every file with its header's positions and the line's cells (blank lines skipped)."""
    data = (lines.where(F.col("line_no") > 1)
                 .withColumn("_text", strip_line_end(F.col("line")))
                 .where(F.col("_text") != ""))
    data = data.select("file_id", "line_no", "line", csv_cells(F.col("_text")).alias("_cells"))
    return join_small(data, ticket_headers(lines), "file_id", "left")


def _cell(pos_col: str) -> Column:
    pos = F.col(pos_col)
    value = F.when((pos > 0) & (pos <= F.size("_cells")), F.element_at("_cells", pos.cast("int")))
    return F.nullif(value, F.lit(""))


def _with_fields(scanned: DataFrame) -> DataFrame:
    return scanned.select("*", *[_cell(f"_pos_{col}").alias(col) for col in TICKET_FIELDS.values()])


def scan_tickets(lines: DataFrame) -> DataFrame:
    """Ticket rows from CSV lines, columns found by header name; files lacking a required header give none.

    Cells are untrimmed text, NULL when missing or empty; quoted commas stay
    in their cell; cells beyond the header are ignored.
    """
    rows = _with_fields(scan_ticket_lines(lines))
    return rows.where(F.size("missing_headers") == 0).select(*SCANNED_COLUMNS)


def ticket_file_rejects(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a required column, with the reason."""
    return ticket_headers(lines).where(F.size("missing_headers") > 0).select(
        "file_id", F.concat(F.lit("missing header: "), F.array_join("missing_headers", ", ")).alias("reason"))


def ticket_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank data lines the loader does not send, with the reason."""
    rows = _with_fields(scan_ticket_lines(lines))
    reason = (F.when(F.col("missing_headers").isNull(), F.lit("file has no header line"))
               .when(F.size("missing_headers") > 0,
                     F.concat(F.lit("missing header: "), F.array_join("missing_headers", ", ")))
               .when(F.col("street_name").isNull(), F.lit("no street name")))
    return rows.select("file_id", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def _has_street(street: Column) -> Column:
    return street.isNotNull() & (street != F.lit(""))


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Ticket rows that have a street name; nothing else is validated."""
    return tickets.where(_has_street(F.col("street_name")))


def ticket_rejects(tickets: DataFrame) -> DataFrame:
    """Ticket rows ``clean_tickets`` drops, all columns unchanged, with the reason."""
    dropped = tickets.where(~_has_street(F.col("street_name")))
    reason = F.when(F.col("street_name").isNull(), F.lit("no street name")).otherwise(F.lit("empty street name"))
    return dropped.select(*TICKET_COLUMNS, reason.alias("reason"))


def assign_drone_id(tickets: DataFrame, key: str = "summons_number") -> DataFrame:
    """One row per distinct ticket key with its stable drone id."""
    return tickets.select(key).distinct().select(key, ticket_drone_id(F.col(key)).alias("droneId"))


def ticket_location(house: Column, street: Column) -> Column:
    """House number (missing as empty) + one space + street; a missing number leaves a leading space."""
    return F.concat(F.coalesce(house, F.lit("")), F.lit(" "), street)


def tickets_to_messages(kept: DataFrame) -> DataFrame:
    """Kept ticket rows as messages: no image, stable drone id, empty text for missing cells."""
    return kept.select(
        "summons_number",
        ticket_location(F.col("house_number"), F.col("street_name")).alias("location"),
        F.coalesce(F.col("issue_date"), F.lit("")).alias("time"),
        ticket_drone_id(F.col("summons_number")).alias("droneId"),
        F.coalesce(F.col("violation_code"), F.lit("")).alias("violationCode"),
        F.lit(None).cast("string").alias("violationImageId"),
    )


def ticket_seq(summons: Column) -> Column:
    """The ticket number as a 64-bit integer, NULL if it is not one."""
    return F.when(summons.rlike(r"^[+-]?[0-9]+\z"), summons.try_cast("bigint"))


def _ticket_value(legacy: bool) -> Column:
    drone = (F.lit(LEGACY_TICKET_DRONE_ID) if legacy
             else ticket_drone_id(F.coalesce(F.col("summons_number"), F.lit(""))))
    return F.to_json(F.struct(
        ticket_location(F.col("house_number"), F.col("street_name")).alias("location"),
        F.coalesce(F.col("issue_date"), F.lit("")).alias("time"),
        drone.alias("droneId"),
        F.coalesce(F.col("violation_code"), F.lit("")).alias("violationCode")))


def backfill_split(lines: DataFrame, load_epoch: int = DEFAULT_LOAD_EPOCH,
                   legacy: bool = False) -> DataFrame:
    """Every non-blank data line once, tagged ``output`` = "records" or "rejects".

    Records carry file_id, line_no, seq, ingest_epoch and the JSON value;
    rejects carry the raw line and the reason.  The lines are tokenised and
    joined with their headers once; writing this with
    ``partitionBy("output")`` sends and quarantines the archive in one pass.
    """
    rows = _with_fields(scan_ticket_lines(lines))
    reason = (F.when(F.col("missing_headers").isNull(), F.lit("file has no header line"))
               .when(F.size("missing_headers") > 0,
                     F.concat(F.lit("missing header: "), F.array_join("missing_headers", ", ")))
               .when(~_has_street(F.col("street_name")), F.lit("no street name")))
    kept = reason.isNull()
    return rows.select(
        F.when(kept, F.lit("records")).otherwise(F.lit("rejects")).alias("output"),
        "file_id", "line_no",
        F.when(kept, ticket_seq(F.col("summons_number"))).alias("seq"),
        F.when(kept, F.lit(load_epoch).cast("bigint")).alias("ingest_epoch"),
        F.when(kept, _ticket_value(legacy)).alias("value"),
        F.when(~kept, F.col("line")).alias("line"), reason.alias("reason"))


def backfill_records(scanned: DataFrame, load_epoch: int = DEFAULT_LOAD_EPOCH,
                     legacy: bool = False) -> DataFrame:
    """Envelope records for the kept tickets of ``scan_tickets``: file_id, line_no, seq, ingest_epoch, value.

    ``value`` is compact JSON with keys location, time, droneId, violationCode.
    The legacy loader writes one constant drone id instead of the hash.
    """
    kept = scanned.where(_has_street(F.col("street_name")))
    value = _ticket_value(legacy)
    return kept.select("file_id", "line_no", ticket_seq(F.col("summons_number")).alias("seq"),
                       F.lit(load_epoch).cast("bigint").alias("ingest_epoch"), value.alias("value"))

