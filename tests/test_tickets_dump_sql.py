"""Ticket and dump jobs equal their SQL statements, on clean and on odd data."""

import pytest

from parkwatch.plans import dump as dump_jobs
from parkwatch.plans import pipelines
from parkwatch.plans import stored_table
from parkwatch.plans import tickets as ticket_jobs

from .sql_parity import assert_same_rows

JOBS = [
    (ticket_jobs.clean_tickets, ticket_jobs.CLEAN_TICKETS_SQL),
    (ticket_jobs.ticket_rejects, ticket_jobs.TICKET_REJECTS_SQL),
    (ticket_jobs.tickets_to_messages, ticket_jobs.TICKETS_TO_MESSAGES_SQL),
    (ticket_jobs.assign_drone_id, ticket_jobs.ASSIGN_DRONE_ID_SQL),
    (dump_jobs.scan_dump, dump_jobs.SCAN_DUMP_SQL),
    (dump_jobs.dump_to_table, dump_jobs.DUMP_TO_TABLE_SQL),
    (dump_jobs.dump_alert_lines, dump_jobs.DUMP_ALERT_LINES_SQL),
    (pipelines.recover_table_from_dump, dump_jobs.RECOVER_TABLE_FROM_DUMP_SQL),
    (pipelines.dump_alerts, dump_jobs.DUMP_ALERTS_SQL),
    (pipelines.dump_summary_report, dump_jobs.DUMP_SUMMARY_REPORT_SQL),
    (pipelines.write_message_table, stored_table.LATEST_BY_KEY_SQL),
    (pipelines.compact_message_table, stored_table.LATEST_BY_KEY_SQL),
    (pipelines.report_lines, stored_table.REPORT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same_rows(job(spark, tables), tables, sql)


def test_dump_rejects_are_the_other_lines(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(dump_jobs.dump_rejects(spark, tables).select("line_no", "value"), tables,
                         dump_jobs.DUMP_REJECTS_SQL)
