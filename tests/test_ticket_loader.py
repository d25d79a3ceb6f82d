"""Ticket files on disk go to the message stream once, with an account of every line."""

from parkwatch.operators import tickets as tk
from parkwatch.plans.streams import load_ticket_files

from .fixtures import TICKET_CSV, TICKET_CSV_HEADER_ONLY, TICKET_CSV_NO_STREET, TICKET_CSV_REORDERED, csv_lines

FILES = {"a b+%41.csv": TICKET_CSV, "2018/c.csv": TICKET_CSV_REORDERED, "none.csv": TICKET_CSV_NO_STREET,
         "empty.csv": TICKET_CSV_HEADER_ONLY}
REPORT = [("2018/c.csv", True, 2, 2, 0), ("a b+%41.csv", True, 9, 6, 3), ("empty.csv", True, 0, 0, 0),
          ("none.csv", False, 1, 0, 1)]


def _write(folder, name):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(FILES[name].encode("utf-8") + b"\n")


def _load(spark, folder, out):
    report = sorted(map(tuple, load_ticket_files(spark, str(folder), str(out)).collect()))
    sent = spark.read.parquet(f"{out}/lines/output=records").select("file_id", "line_no", "seq", "ingest_epoch", "value")
    return report, sorted(map(tuple, sent.collect()))


def test_files_are_loaded_once(spark, tmp_path):
    folder, out = tmp_path / "archive", tmp_path / "out"
    for name in ("a b+%41.csv", "none.csv", "empty.csv"):
        _write(folder, name)
    report, sent = _load(spark, folder, out)
    assert report == REPORT[1:] and len(sent) == 6
    assert _load(spark, folder, out) == (report, sent)
    _write(folder, "2018/c.csv")
    report, sent = _load(spark, folder, out)
    assert report == REPORT
    expected = tk.backfill_records(tk.scan_tickets(csv_lines(spark, FILES)))
    assert sent == sorted(map(tuple, expected.collect()))


def test_line_numbers_across_blocks(spark, tmp_path):
    """A file that is read in many blocks keeps its line numbers."""
    (tmp_path / "archive").mkdir()
    rows = [f"{i},05/03/2017,21,{i},Alder St" for i in range(2, 3000)]
    (tmp_path / "archive" / "long.csv").write_text("\n".join([TICKET_CSV_HEADER_ONLY, *rows]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        report, sent = _load(spark, tmp_path / "archive", tmp_path / "out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert report == [("long.csv", True, 2998, 2998, 0)]
    assert [(line, seq) for _, line, seq, _, _ in sent] == [(i, i) for i in range(2, 3000)]


def test_folder_without_files(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    assert load_ticket_files(spark, str(tmp_path / "archive"), str(tmp_path / "out")).collect() == []
