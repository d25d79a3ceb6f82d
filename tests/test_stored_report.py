from pyspark.sql import functions as F

from parkwatch.operators import messages as msg
from parkwatch.operators import stats, table
from parkwatch.schemas import STORED_ROW

from .fixtures import envelopes

REPORT_COLUMNS = ["total_messages", "alert_count", "top_drone", "top_drone_count", "top_month",
                  "top_month_count", "top_violation", "top_violation_count"]


def _writes(spark, paired=True):
    return msg.to_stored_writes(msg.decode_messages(envelopes(spark)), paired=paired)


def _report(writes):
    row = stats.summary_report(table.stored_to_messages(table.latest_by_key(writes))).collect()
    assert len(row) == 1
    return tuple(row[0])


def test_paired_report(spark):
    assert _report(_writes(spark)) == (9, 1, "7", 3, 5, 2, "671", 2)


def test_independent_report(spark):
    assert _report(_writes(spark, paired=False)) == (9, 2, "7", 3, 5, 2, "21", 3)


def test_empty_report(spark):
    empty = spark.createDataFrame([], STORED_ROW)
    assert _report(empty) == (0, 0, None, None, None, None, None, None)
    assert stats.top_drone(table.stored_to_messages(empty)).count() == 0


def test_ties_go_to_smallest_key(spark):
    writes = _writes(spark).where(F.col("seq").isin(8, 10))
    report = _report(writes)
    assert (report[2], report[4]) == ("9", 6)


def test_report_equals_its_parts(spark):
    current = table.stored_to_messages(table.latest_by_key(_writes(spark, paired=False)))
    report = stats.summary_report(current).collect()[0]
    assert report.total_messages == stats.count_messages(current).collect()[0].n
    assert report.alert_count == stats.count_alerts(current).collect()[0].n
    assert (report.top_drone, report.top_drone_count) == tuple(stats.top_drone(current).collect()[0])
    assert (report.top_month, report.top_month_count) == tuple(stats.top_month(current).collect()[0])
    assert (report.top_violation, report.top_violation_count) == tuple(stats.top_violation(current).collect()[0])


def test_report_is_one_scan(spark):
    plan = stats.summary_report(table.stored_to_messages(table.latest_by_key(_writes(spark))))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Expand") == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_expiry_after_resolution(spark):
    current = table.latest_by_key(_writes(spark))
    live = table.expire_messages(current, 1_432_005)
    assert sorted(r.seq for r in live.collect()) == [6, 7, 8, 9, 10]
    assert table.expire_messages(current, None).count() == 9


def test_change_feed_and_replay(spark):
    writes = _writes(spark)
    feed = table.change_feed(writes).collect()
    ops = sorted((r.op, r.seq) for r in feed)
    assert ops.count(("MODIFY", 5)) == 1 and len([o for o in ops if o[0] == "INSERT"]) == 9
    replayed = sorted(map(tuple, table.replay_change_feed(table.change_feed(writes)).collect()))
    current = sorted(map(tuple, table.latest_by_key(writes).select(
        "id", "location", "time", "droneId", "violationCode", "violationImageId", "ttl").collect()))
    assert replayed == current


def test_identical_rewrite_is_no_change_and_latest_is_idempotent(spark):
    row = (1, 10, "k", "loc", "t", "d", None, None, 5)
    again = (2, 11, "k", "loc", "t", "d", None, None, 5)
    heartbeat = (3, 12, "k", "loc", "t", "d", None, None, None)
    writes = spark.createDataFrame([row, again, heartbeat], STORED_ROW)
    feed = sorted((r.seq, r.op) for r in table.change_feed(writes).collect())
    assert feed == [(1, "INSERT"), (3, "MODIFY")]
    doubled = writes.unionByName(writes).repartition(5)
    assert sorted(map(tuple, table.latest_by_key(doubled).collect())) == [heartbeat]


def test_month_rules(spark):
    times = ["5/3/2017", "05/03/2017", "02/29/2016", "02/29/2017", "02/30/2017", "13/01/2016",
             "2017-05-03", " 5/3/2017", "5/3/2017\n", "Sun Apr 12 14:03:22 CEST 2020", "sun apr 12 14:03:22 CEST 2020"]
    rows = [(i, 0, f"k{i}", "l", t, "d", None, None, None) for i, t in enumerate(times)]
    current = spark.createDataFrame(rows, STORED_ROW)
    months = {r.seq: r.month for r in table.with_month(current).collect()}
    assert months == {0: 5, 1: 5, 2: 2}
    live = {r.month: r.n for r in stats.count_by_month(current, include_live=True).collect()}
    assert live == {5: 2, 2: 1, 4: 1}


def _demo_traffic(spark, code_base, modulus):
    # Made-up drone traffic: drone i sends one message with an image and code base + i mod modulus.
    rows = [(i, 1_000 + i, f"{i}_Sun Apr 12 14:{i // 60:02d}:{i % 60:02d} CEST 2020", "75001 Paris",
             f"Sun Apr 12 14:{i // 60:02d}:{i % 60:02d} CEST 2020", str(i), str(code_base + i % modulus),
             str(i), 1_432_000 + i) for i in range(1, 101)]
    return spark.createDataFrame(rows, STORED_ROW)


def test_demo_traffic_ties_and_no_month(spark):
    report = _report(_demo_traffic(spark, 666, 10))
    assert report == (100, 10, "1", 1, None, None, "666", 10)
    legacy = table.stored_to_messages(table.latest_by_key(_demo_traffic(spark, 42, 5)))
    assert stats.count_alerts(legacy, "42").collect()[0].n == 20
    assert tuple(stats.top_violation(legacy).collect()[0]) == ("42", 20)
