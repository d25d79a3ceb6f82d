"""Jobs over the stored message table (``stored_writes``) in a table folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the table is
read once and resolved to its current items on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.operators import stats, table
from parkwatch.schemas import ALERT_CODE
from parkwatch.sources.tables import read_stored_writes

# Example moment for the jobs that expire items: 2024-03-09T16:00:00Z.
EXAMPLE_AS_OF = 1_710_000_000


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.latest_by_key(read_stored_writes(spark, tables_dir))


def _current_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.stored_to_messages(_current(spark, tables_dir))


def scan_message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.scan_message_table(read_stored_writes(spark, tables_dir))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def expire_messages(spark: SparkSession, tables_dir: str, as_of: int = EXAMPLE_AS_OF) -> DataFrame:
    return table.expire_messages(_current(spark, tables_dir), as_of)


def stored_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current_messages(spark, tables_dir)


def with_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.with_month(_current(spark, tables_dir))


def count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_messages(_current_messages(spark, tables_dir))


def count_alerts(spark: SparkSession, tables_dir: str, code: str = ALERT_CODE) -> DataFrame:
    return stats.count_alerts(_current_messages(spark, tables_dir), code)


def count_by_drone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_by_drone(_current_messages(spark, tables_dir))


def count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_by_month(_current_messages(spark, tables_dir))


def count_by_month_include_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_by_month(_current_messages(spark, tables_dir), include_live=True)


def count_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_by_violation(_current_messages(spark, tables_dir))


def sort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sort_counts(stats.count_by_violation(_current_messages(spark, tables_dir)))


def top_drone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_drone(_current_messages(spark, tables_dir))


def top_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_month(_current_messages(spark, tables_dir))


def top_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_violation(_current_messages(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five statistics of the current message table (the flagship report)."""
    return stats.summary_report(_current_messages(spark, tables_dir))


def summary_report_as_of(spark: SparkSession, tables_dir: str, as_of: int = EXAMPLE_AS_OF) -> DataFrame:
    """The five statistics over the items still live at ``as_of``."""
    live = table.expire_messages(_current(spark, tables_dir), as_of)
    return stats.summary_report(table.stored_to_messages(live))


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.change_feed(read_stored_writes(spark, tables_dir))


def change_feed_with_expiry(spark: SparkSession, tables_dir: str, as_of: int = EXAMPLE_AS_OF) -> DataFrame:
    return table.change_feed_with_expiry(read_stored_writes(spark, tables_dir), as_of)


def replay_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.replay_change_feed(table.change_feed(read_stored_writes(spark, tables_dir)))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.key_collisions(read_stored_writes(spark, tables_dir))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect, over a view named ``stored_writes``) stating what the
# jobs above return.  The tests run both and compare.

CURRENT_ITEMS_SQL = """
SELECT seq, ingest_epoch, id, location, time, droneId, violationCode, violationImageId, ttl
FROM stored_writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

TICKET_MONTH_SQL = """CASE WHEN regexp_matches(time, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
  THEN month(try_strptime(time, '%m/%d/%Y')) END"""

LIVE_MONTH_SQL = """CASE WHEN regexp_matches(time,
  '^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ [0-9]{4}$')
  THEN nullif(coalesce(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                     split_part(time, ' ', 2)), 0), 0) END"""

_WITH_CURRENT = f"WITH current AS ({CURRENT_ITEMS_SQL})\n"

SCAN_MESSAGE_TABLE_SQL = """
SELECT seq, ingest_epoch, id, location, time, droneId, violationCode, violationImageId, ttl
FROM stored_writes"""

LATEST_BY_KEY_SQL = CURRENT_ITEMS_SQL

EXPIRE_MESSAGES_SQL = _WITH_CURRENT + f"""
SELECT * FROM current WHERE ttl IS NULL OR ttl > {EXAMPLE_AS_OF}"""

STORED_TO_MESSAGES_SQL = _WITH_CURRENT + """
SELECT seq, location, time, droneId, violationCode, CAST(NULL AS VARCHAR) AS violationImageId FROM current"""

WITH_MONTH_SQL = _WITH_CURRENT + f"""
SELECT seq, id, month FROM (SELECT seq, id, CAST({TICKET_MONTH_SQL} AS BIGINT) AS month FROM current)
WHERE month IS NOT NULL"""

COUNT_MESSAGES_SQL = _WITH_CURRENT + "SELECT count(*)::BIGINT AS n FROM current"

COUNT_ALERTS_SQL = _WITH_CURRENT + "SELECT count(*)::BIGINT AS n FROM current WHERE violationCode = '666'"

COUNT_BY_DRONE_SQL = _WITH_CURRENT + "SELECT droneId, count(*)::BIGINT AS n FROM current GROUP BY droneId"

COUNT_BY_MONTH_SQL = _WITH_CURRENT + f"""
SELECT month, count(*)::BIGINT AS n FROM (SELECT CAST({TICKET_MONTH_SQL} AS BIGINT) AS month FROM current)
WHERE month IS NOT NULL GROUP BY month"""

COUNT_BY_MONTH_INCLUDE_LIVE_SQL = _WITH_CURRENT + f"""
SELECT month, count(*)::BIGINT AS n
FROM (SELECT CAST(coalesce({TICKET_MONTH_SQL}, {LIVE_MONTH_SQL}) AS BIGINT) AS month FROM current)
WHERE month IS NOT NULL GROUP BY month"""

COUNT_BY_VIOLATION_SQL = _WITH_CURRENT + """
SELECT violationCode, count(*)::BIGINT AS n FROM current WHERE violationCode IS NOT NULL GROUP BY violationCode"""

SORT_COUNTS_SQL = f"""
WITH counts AS ({COUNT_BY_VIOLATION_SQL})
SELECT violationCode, n, row_number() OVER (ORDER BY n, violationCode)::BIGINT AS pos FROM counts"""

TOP_DRONE_SQL = f"WITH c AS ({COUNT_BY_DRONE_SQL}) SELECT droneId, n FROM c ORDER BY n DESC, droneId LIMIT 1"

TOP_MONTH_SQL = f"WITH c AS ({COUNT_BY_MONTH_SQL}) SELECT month, n FROM c ORDER BY n DESC, month LIMIT 1"

TOP_VIOLATION_SQL = (f"WITH c AS ({COUNT_BY_VIOLATION_SQL}) "
                     "SELECT violationCode, n FROM c ORDER BY n DESC, violationCode LIMIT 1")


def _report_over(current_sql: str) -> str:
    return f"""
WITH current AS ({current_sql}),
     drones AS (SELECT droneId AS k, count(*) AS n FROM current GROUP BY droneId),
     months AS (SELECT m AS k, count(*) AS n
                FROM (SELECT {TICKET_MONTH_SQL} AS m FROM current) WHERE m IS NOT NULL GROUP BY m),
     codes AS (SELECT violationCode AS k, count(*) AS n FROM current
               WHERE violationCode IS NOT NULL GROUP BY violationCode)
SELECT (SELECT count(*) FROM current)::BIGINT AS total_messages,
       (SELECT count(*) FROM current WHERE violationCode = '666')::BIGINT AS alert_count,
       (SELECT k FROM drones ORDER BY n DESC, k LIMIT 1) AS top_drone,
       (SELECT n FROM drones ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_drone_count,
       (SELECT k FROM months ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_month,
       (SELECT n FROM months ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_month_count,
       (SELECT k FROM codes ORDER BY n DESC, k LIMIT 1) AS top_violation,
       (SELECT n FROM codes ORDER BY n DESC, k LIMIT 1)::BIGINT AS top_violation_count"""


SUMMARY_REPORT_SQL = _report_over(CURRENT_ITEMS_SQL)

def summary_report_sql_over(current_sql: str) -> str:
    """The five statistics (DuckDB SQL) over the rows of ``current_sql``."""
    return _report_over(current_sql)


SUMMARY_REPORT_AS_OF_SQL = _report_over(
    f"SELECT * FROM ({CURRENT_ITEMS_SQL}) WHERE ttl IS NULL OR ttl > {EXAMPLE_AS_OF}")

_IMAGE_SQL = ("{'id': id, 'location': location, 'time': time, 'droneId': droneId, "
              "'violationCode': violationCode, 'violationImageId': violationImageId, 'ttl': ttl}")

CHANGE_FEED_SQL = f"""
WITH w AS (SELECT id, seq, {_IMAGE_SQL} AS new,
                  lag({_IMAGE_SQL}) OVER (PARTITION BY id ORDER BY seq) AS old
           FROM stored_writes)
SELECT id, seq, CASE WHEN old IS NULL THEN 'INSERT' ELSE 'MODIFY' END AS op, old, new
FROM w WHERE old IS NULL OR old IS DISTINCT FROM new"""

CHANGE_FEED_WITH_EXPIRY_SQL = CHANGE_FEED_SQL + f"""
UNION ALL
SELECT id, seq, 'REMOVE' AS op, {_IMAGE_SQL} AS old, NULL AS new
FROM ({CURRENT_ITEMS_SQL}) WHERE ttl IS NOT NULL AND ttl <= {EXAMPLE_AS_OF}"""

REPLAY_CHANGE_FEED_SQL = f"""
SELECT new.id AS id, new.location AS location, new.time AS time, new.droneId AS droneId,
       new.violationCode AS violationCode, new.violationImageId AS violationImageId, new.ttl AS ttl
FROM ({CHANGE_FEED_SQL}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""

REPORT_LINES_SQL = f"""
WITH r AS ({SUMMARY_REPORT_SQL})
SELECT 1::BIGINT AS line_no, 'Count total :' || total_messages AS line FROM r
UNION ALL SELECT 2, 'Count alerts: ' || alert_count FROM r
UNION ALL SELECT 3, 'Drone of the month: ' || top_drone || ' with number of detections: ' || top_drone_count FROM r
UNION ALL SELECT 4, 'Top month: ' || top_month || ' with number of infractions: ' || top_month_count FROM r
UNION ALL SELECT 5, 'Top violation code: ' || top_violation || ' with number of detections: '
                    || top_violation_count FROM r"""

KEY_COLLISIONS_SQL = """
SELECT id, writes, messages FROM (
  SELECT id, count(*)::BIGINT AS writes,
         count(DISTINCT {'l': location, 't': time, 'd': droneId, 'c': violationCode, 'i': violationImageId})::BIGINT
           AS messages
  FROM stored_writes GROUP BY id) WHERE messages > 1"""
