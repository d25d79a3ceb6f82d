"""Inputs that once stopped a job: very long cells, line breaks in values, and tables without valid rows."""

import datetime

import pytest

from parkwatch.functions.csv_cells import csv_cells
from parkwatch.operators import dump
from parkwatch.plans import pipelines
from parkwatch.sinks.console import console_sink
from parkwatch.streaming.notify import LogNotifier, read_notification_log


def test_long_quoted_cell(spark):
    cell = 'x""y,' * 20_000
    row = spark.createDataFrame([(f'1,"{cell}",2',)], "line string").select(csv_cells("line").alias("c")).first()
    assert row.c == ["1", cell.replace('""', '"'), "2"]


def test_line_breaks_in_dump_values(spark):
    value = "{id={S: 7_t,}, droneId={S: 7,}, location={S: a\rb\u2028c,}, time={S: t,}"
    assert dump.dump_to_table(spark.createDataFrame([(1, value)], "line_no long, value string")).first().location == \
        "a\rb\u2028c"


@pytest.mark.parametrize("bad", [[], ["not json"]])
def test_report_without_valid_rows(spark, tmp_path, bad):
    spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(bad)],
                          "seq long, ingest_epoch long, partition_key string, value string").write.parquet(
        f"{tmp_path}/wire_messages.parquet")
    spark.createDataFrame(list(enumerate(bad)), "line_no long, value string").write.parquet(
        f"{tmp_path}/table_dump.parquet")
    for job in (pipelines.wire_to_report, pipelines.dump_summary_report):
        report = job(spark, str(tmp_path)).collect()
        assert len(report) == 1 and report[0].total_messages == 0
    assert pipelines.dump_alerts(spark, str(tmp_path)).count() == 0


def test_replayed_alerts_are_logged_once(spark, tmp_path):
    alerts = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, seq long, body string")
    log = f"file:{tmp_path}/log"
    assert read_notification_log(spark, log).count() == 0
    for parts in (1, 2):
        alerts.repartition(parts, "id").foreachPartition(LogNotifier(log))
    assert sorted(map(tuple, read_notification_log(spark, log).collect())) == [("a", 1, "x"), ("b", 2, "y")]


def test_console_prints_every_row(spark, capsys):
    console_sink(spark.range(50))
    assert capsys.readouterr().out.split() == [str(i) for i in range(50)]
