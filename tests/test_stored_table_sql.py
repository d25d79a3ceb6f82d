"""Every stored-table job equals its SQL statement, on clean and on odd data."""

import pytest

from parkwatch.plans import stored_table as st

from .sql_parity import assert_same_rows

JOBS = [
    ("scan_message_table", st.SCAN_MESSAGE_TABLE_SQL),
    ("latest_by_key", st.LATEST_BY_KEY_SQL),
    ("expire_messages", st.EXPIRE_MESSAGES_SQL),
    ("stored_to_messages", st.STORED_TO_MESSAGES_SQL),
    ("with_month", st.WITH_MONTH_SQL),
    ("count_messages", st.COUNT_MESSAGES_SQL),
    ("count_alerts", st.COUNT_ALERTS_SQL),
    ("count_by_drone", st.COUNT_BY_DRONE_SQL),
    ("count_by_month", st.COUNT_BY_MONTH_SQL),
    ("count_by_month_include_live", st.COUNT_BY_MONTH_INCLUDE_LIVE_SQL),
    ("count_by_violation", st.COUNT_BY_VIOLATION_SQL),
    ("sort_counts", st.SORT_COUNTS_SQL),
    ("top_drone", st.TOP_DRONE_SQL),
    ("top_month", st.TOP_MONTH_SQL),
    ("top_violation", st.TOP_VIOLATION_SQL),
    ("summary_report", st.SUMMARY_REPORT_SQL),
    ("summary_report_as_of", st.SUMMARY_REPORT_AS_OF_SQL),
    ("change_feed", st.CHANGE_FEED_SQL),
    ("change_feed_with_expiry", st.CHANGE_FEED_WITH_EXPIRY_SQL),
    ("replay_change_feed", st.REPLAY_CHANGE_FEED_SQL),
    ("key_collisions", st.KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_same_rows(getattr(st, name)(spark, tables), tables, sql)
