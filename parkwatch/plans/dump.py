"""Jobs over the text dump of the message table (``table_dump``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.operators import dump as dp
from parkwatch.plans.stored_table import summary_report_sql_over
from parkwatch.sources.tables import read_table_dump


def scan_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.scan_dump(read_table_dump(spark, tables_dir))


def dump_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.dump_to_table(read_table_dump(spark, tables_dir))


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.dump_rejects(read_table_dump(spark, tables_dir))


def dump_alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.dump_alert_lines(read_table_dump(spark, tables_dir))


# SQL (DuckDB dialect) stating what the dump jobs return.

SCAN_DUMP_SQL = "SELECT line_no, value FROM table_dump"

DUMP_ALERT_LINES_SQL = "SELECT line_no, value FROM table_dump WHERE contains(value, 'violationCode={S: 666,}')"

_ATTRS_SQL = r"""
WITH p AS (
  SELECT line_no, value,
         regexp_extract_all(value, '(\w+)=\{([SN]): (.*?),\}', 1) AS names,
         regexp_extract_all(value, '(\w+)=\{([SN]): (.*?),\}', 3) AS vals
  FROM table_dump),
q AS (
  SELECT *, len(names) AS n, len(list_distinct(names)) AS nd FROM p),
items AS (
  SELECT line_no, value, n, nd, names,
         vals[list_position(names, 'id')] AS id,
         vals[list_position(names, 'location')] AS location,
         vals[list_position(names, 'time')] AS time,
         vals[list_position(names, 'droneId')] AS droneId,
         vals[list_position(names, 'violationCode')] AS violationCode,
         vals[list_position(names, 'violationImageId')] AS violationImageId,
         CASE WHEN regexp_matches(vals[list_position(names, 'ttl')], '^[+-]?[0-9]+$')
              THEN TRY_CAST(vals[list_position(names, 'ttl')] AS BIGINT) END AS ttl
  FROM q),
accepted AS (
  SELECT line_no, id, location, time, droneId, violationCode, violationImageId, ttl FROM items
  WHERE n > 0 AND n = nd AND list_contains(names, 'id') AND list_contains(names, 'droneId')
    AND list_contains(names, 'location') AND list_contains(names, 'time'))
"""

DUMP_TO_TABLE_SQL = _ATTRS_SQL + "SELECT * FROM accepted"

DUMP_REJECTS_SQL = _ATTRS_SQL + """
SELECT line_no, value FROM table_dump WHERE line_no NOT IN (SELECT line_no FROM accepted)"""

RECOVER_TABLE_FROM_DUMP_SQL = _ATTRS_SQL + """
SELECT line_no AS seq, CAST(NULL AS BIGINT) AS ingest_epoch, id, location, time, droneId, violationCode,
       violationImageId, ttl
FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1"""

DUMP_ALERTS_SQL = _ATTRS_SQL + "SELECT * FROM accepted WHERE violationCode = '666'"

DUMP_SUMMARY_REPORT_SQL = summary_report_sql_over(RECOVER_TABLE_FROM_DUMP_SQL)
