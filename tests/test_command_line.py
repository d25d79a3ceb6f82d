"""The whole way from files on disk, through the command line."""

from parkwatch.__main__ import main
from parkwatch.streaming.tables import read_batches

from .fixtures import DUMP_LINES, TICKET_CSV, TICKET_CSV_REORDERED


def test_tickets_from_files_to_table_with_a_restart(spark, tmp_path, capsys):
    archive, stream, table = tmp_path / "archive", tmp_path / "stream", tmp_path / "table"
    archive.mkdir()

    def load_and_store():
        main(["load_ticket_files", str(archive), str(stream)])
        main(["consume", "table", f"{stream}/lines/output=records", str(table), "--until-caught-up"])
        return sorted(r.seq for r in read_batches(spark, str(table), "message_table").collect())

    (archive / "a.csv").write_text(TICKET_CSV + "\n")
    assert load_and_store() == [1, 2, 3, 7, 8, 9]
    assert "a.csv" in capsys.readouterr().out
    (archive / "b.csv").write_text(TICKET_CSV_REORDERED + "\n")
    assert load_and_store() == [1, 2, 3, 7, 8, 9, 10, 11]
    capsys.readouterr()
    main(["purge", str(table), "--as-of", "4000000000"])
    assert read_batches(spark, str(table), "message_table").count() == 0
    assert "message_table" in capsys.readouterr().out


def test_dump_file(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("\n".join(DUMP_LINES) + "\n")
    main(["recover_dump_file", str(tmp_path / "dump.txt"), str(tmp_path / "recovered"), "--out", str(tmp_path / "items")])
    assert sorted(r.droneId for r in spark.read.parquet(str(tmp_path / "items")).collect()) == ["7", "8", "9"]
