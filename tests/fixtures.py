"""Small hand-made inputs with the odd cases each job must handle."""

from __future__ import annotations

from pyspark.sql import SparkSession

from parkwatch.schemas import DUMP_LINE, ENVELOPE, STORED_ROW, TICKET_LINE

TICKET_CSV = """Summons Number,Issue Date,Violation Code,House Number,Street Name,Note
1,05/03/2017,21,10,Alder St,a
2,05/04/2017,14,22,Birch Ave,b
3,06/01/2017,21,,Cedar Rd,c
4,06/02/2017,38
5,06/03/2017,38,7,,
6,06/04/2017,38,7,,d
7,07/01/2017,21,9,"Elm St, North",e
8,not a date,46,3,Fir Ln
9,07/02/2017,,5,Gum Way,f,extra"""

# Same tickets with columns in another order, a carriage return, a blank line and doubled quotes.
TICKET_CSV_REORDERED = (
    'Street Name,Violation Code,Summons Number,House Number,Issue Date\r\n'
    '"The ""Old"" Mill",0666,10,12,1/2/2018\r\n'
    '\r\n'
    'Pine Rd,21,11,,02/30/2017'
)

TICKET_CSV_NO_STREET = "Summons Number,Issue Date,Violation Code,House Number,Street\n20,05/03/2017,21,10,Oak St"

TICKET_CSV_HEADER_ONLY = "Summons Number,Issue Date,Violation Code,House Number,Street Name"

WIRE_LINES = [
    '{"location":"Pier 4","time":"Sun Apr 12 14:03:22 CEST 2020","droneId":"7","violationCode":"666","violationImageId":"12"}',
    '{"location":"Pier 4","time":"Sun Apr 12 14:03:23 CEST 2020","droneId":"7"}',
    '{"location":"Pier 5","time":"Sun Apr 12 14:03:24 CEST 2020","droneId":"7","violationCode":"671","violationImageId":"13"}',
    '{"location":"Dock 1","time":"Sun Apr 12 14:03:25 CEST 2020","droneId":"8","violationCode":"666","violationImageId":"14"}',
    '{"location":"Dock 2","time":"Sun Apr 12 14:03:25 CEST 2020","droneId":"8","violationCode":"671","violationImageId":"15"}',
    '{"location":"10 Alder St","time":"05/03/2017","droneId":"900","violationCode":"21"}',
    '{"location":"22 Birch Ave","time":"5/4/2016","droneId":"901","violationCode":"21","violationImageId":null}',
    '{"location":"3 Fir Ln","time":"06/01/2017","droneId":"902","violationCode":"21","extra":true}',
    '{"location":"5 Gum Way","time":"02/30/2017","droneId":"903","violationCode":"666"}',
    '{"location":"Dock 3","time":"07/01/2017","droneId":"9","violationCode":"42","violationImageId":"16"}',
    '{"location":"Dock 3","time":"07/01/2017"}',
    '{"location":"Dock 3","time":"07/01/2017","droneId":"9","violationCode":666}',
    'not json',
]

DUMP_LINES = [
    "{violationCode={S: 666,}, droneId={S: 7,}, violationImageId={S: 12,}, location={S: Pier 4,}, "
    "time={S: 05/03/2017,}, id={S: 7_05/03/2017,}, ttl={N: 1432001,}",
    "{violationCode={S: 671,}, droneId={S: 8,}, violationImageId={S: 15,}, location={S: Dock 2,}, "
    "time={S: 05/04/2017,}, id={S: 8_05/04/2017,}, ttl={N: 1432002,}}",
    "{droneId={S: 9,}, location={S: Gate: B, east,}, time={S: 05/05/2017,}, id={S: 9_05/05/2017,}, "
    "ttl={N: 1432003,}}",
    "junk",
]


def csv_lines(spark: SparkSession, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, TICKET_LINE)


def envelopes(spark: SparkSession, lines=WIRE_LINES):
    return spark.createDataFrame([(i, 1_000_000 + i, v) for i, v in enumerate(lines, start=1)], ENVELOPE)


def dump_lines(spark: SparkSession, lines=DUMP_LINES):
    return spark.createDataFrame(list(enumerate(lines, start=1)), DUMP_LINE)


def stored(spark: SparkSession, rows):
    return spark.createDataFrame(rows, STORED_ROW)
