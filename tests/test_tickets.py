import json

from parkwatch.operators import tickets as tk
from parkwatch.schemas import TICKET_ROW

from .fixtures import (TICKET_CSV, TICKET_CSV_HEADER_ONLY, TICKET_CSV_NO_STREET, TICKET_CSV_REORDERED,
                       csv_lines)


def _scan(spark, files):
    return {(r.file_id, r.line_no): r for r in tk.scan_tickets(csv_lines(spark, files)).collect()}


def test_scan_resolves_columns_by_header_and_quoting(spark):
    rows = _scan(spark, {"a.csv": TICKET_CSV, "b.csv": TICKET_CSV_REORDERED})
    assert len(rows) == 11
    assert rows[("a.csv", 4)].house_number is None and rows[("a.csv", 4)].street_name == "Cedar Rd"
    assert rows[("a.csv", 5)].house_number is None and rows[("a.csv", 5)].street_name is None
    assert rows[("a.csv", 8)].street_name == "Elm St, North"
    assert rows[("a.csv", 10)].violation_code is None and rows[("a.csv", 10)].street_name == "Gum Way"
    mill = rows[("b.csv", 2)]
    assert (mill.summons_number, mill.street_name, mill.violation_code, mill.issue_date) == \
        ("10", 'The "Old" Mill', "0666", "1/2/2018")
    assert ("b.csv", 3) not in rows  # blank line skipped
    assert rows[("b.csv", 4)].issue_date == "02/30/2017"


def test_files_without_required_header_or_rows_give_nothing(spark):
    lines = csv_lines(spark, {"n.csv": TICKET_CSV_NO_STREET, "h.csv": TICKET_CSV_HEADER_ONLY})
    assert tk.scan_tickets(lines).count() == 0
    rejected = {r.file_id: r.reason for r in tk.ticket_file_rejects(lines).collect()}
    assert rejected == {"n.csv": "missing header: Street Name"}


def test_backfill_keeps_rows_with_street_and_builds_messages(spark):
    scanned = tk.scan_tickets(csv_lines(spark, {"a.csv": TICKET_CSV}))
    records = {r.seq: json.loads(r.value) for r in tk.backfill_records(scanned, 99).collect()}
    assert sorted(records) == [1, 2, 3, 7, 8, 9]
    assert records[3]["location"] == " Cedar Rd"
    assert records[7]["location"] == "9 Elm St, North"
    assert records[9]["violationCode"] == ""
    assert records[8]["time"] == "not a date"
    assert list(records[2]) == ["location", "time", "droneId", "violationCode"]
    legacy = tk.backfill_records(scanned, legacy=True).collect()
    assert {json.loads(r.value)["droneId"] for r in legacy} == {"123droneID"}


def test_line_rejects_and_kept_cover_every_data_line(spark):
    lines = csv_lines(spark, {"a.csv": TICKET_CSV, "n.csv": TICKET_CSV_NO_STREET})
    kept = tk.backfill_records(tk.scan_tickets(lines)).count()
    rejected = tk.ticket_line_rejects(lines).collect()
    assert kept + len(rejected) == 9 + 1
    assert all(r.reason for r in rejected)


def test_drone_id_is_stable_and_in_range(spark):
    rows = [("8000000000",) + (None,) * 11, ("8000000000",) + (None,) * 11, ("x",) + (None,) * 11]
    tickets = spark.createDataFrame(rows, TICKET_ROW)
    ids = {r.summons_number: r.droneId for r in tk.assign_drone_id(tickets).collect()}
    assert len(ids) == 2
    # md5("x") = 9dd4e461268c8034f5c8564e155c67a6 and 0x9dd4e461 = 2647975009
    assert ids["x"] == str(2647975009 % 100000)
    assert all(0 <= int(v) < 100000 and str(int(v)) == v for v in ids.values())


def test_clean_and_rejects_partition_the_input(spark):
    rows = [(str(i),) + (None,) * 8 + (street,) + (None, "f") for i, street in
            enumerate(["Oak", None, "", "  ", "Oak"])]
    tickets = spark.createDataFrame(rows, TICKET_ROW)
    kept = tk.clean_tickets(tickets).collect()
    rejected = tk.ticket_rejects(tickets).collect()
    assert [r.summons_number for r in kept] == ["0", "3", "4"]
    assert sorted(r.summons_number for r in rejected) == ["1", "2"]
    messages = tk.tickets_to_messages(tk.clean_tickets(tickets)).collect()
    assert {m.location for m in messages} == {" Oak", "   "}
    assert all(m.violationCode == "" and m.time == "" and m.violationImageId is None for m in messages)


def test_csv_files_on_disk_match_line_scan(spark, tmp_path):
    files = {"a.csv": TICKET_CSV, "b.csv": TICKET_CSV_REORDERED.replace("\r\n", "\n"),
             "n.csv": TICKET_CSV_NO_STREET, "h.csv": TICKET_CSV_HEADER_ONLY}
    for name, text in files.items():
        (tmp_path / name).write_text(text + "\n", encoding="utf-8")
    from parkwatch.sources.ticket_files import read_ticket_files

    rows, skipped = read_ticket_files(spark, str(tmp_path / "*.csv"))
    got = sorted((r.file_id.rsplit("/", 1)[1],) + tuple(r)[1:] for r in rows.collect())
    want = sorted((r.file_id,) + tuple(r)[2:] for r in tk.scan_tickets(csv_lines(spark, files)).collect())
    assert got == want
    assert [(f.rsplit("/", 1)[1], reason) for f, reason in skipped] == [("n.csv", "missing header: Street Name")]
