"""Command line: run a job over a table folder, load or recover files, or start a consumer.

    python -m parkwatch summary_report /data/tables
    python -m parkwatch wire_to_report /data/tables --out /data/report
    python -m parkwatch load_ticket_files /data/archive /data/stream
    python -m parkwatch recover_dump_file /data/dump.txt /data/recovered
    python -m parkwatch consume alerts /data/stream/lines/output=records /data/alerts --from-newest
    python -m parkwatch purge /data/table

A consumer runs until it is stopped.  It keeps its progress in
``<out>/checkpoint``, so the same command goes on where it stopped.  Other
jobs that write put their output under ``spark.checkpoint.dir`` (pass it with
``--conf`` to spark-submit).
"""

from __future__ import annotations

import argparse
import inspect
import time

from pyspark.sql import DataFrame, SparkSession

from parkwatch.plans import dump, monitoring, pipelines, stored_table, stream_batch, streams, tickets
from parkwatch.streaming import consumers, expiry
from parkwatch.streaming.notify import LogNotifier
from parkwatch.streaming.sources import read_message_stream, read_topic_records
from parkwatch.streaming.tables import BatchTables, unused_folders

JOB_MODULES = (stored_table, stream_batch, tickets, dump, pipelines, streams, monitoring)

FILE_JOBS = {"load_ticket_files": streams.load_ticket_files, "recover_dump_file": pipelines.recover_dump_file}

CONSUMERS = {"alerts": consumers.run_alert_consumer, "table": consumers.run_storage_consumer,
             "upserts": consumers.run_upsert_consumer, "changes": consumers.run_change_feed_consumer,
             "statistics": consumers.run_statistics_consumer}
TOPIC_CONSUMERS = {"topic_alerts": consumers.run_topic_alert_consumer, "topic_table": consumers.run_topic_storage_consumer}


def _jobs() -> dict:
    """The public functions of the job modules that take a session and a table folder."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__ \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                jobs.setdefault(name, fn)
    return jobs


def _parser(jobs: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parkwatch", description="Parking-violation jobs on Spark.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in sorted([*jobs, *FILE_JOBS]):
        command = commands.add_parser(name)
        for argument in ("source", "target") if name in FILE_JOBS else ("tables_dir",):
            command.add_argument(argument)
        command.add_argument("--rows", type=int, default=20, help="rows to print")
        command.add_argument("--out", help="write the whole result to this new Parquet folder instead of printing it")
    consume = commands.add_parser("consume", help="start a consumer of the message stream")
    consume.add_argument("consumer", choices=sorted(CONSUMERS | TOPIC_CONSUMERS))
    consume.add_argument("source", help="stream folder, topic or stream name")
    consume.add_argument("target", help="folder for output and progress")
    consume.add_argument("--format", default="parquet", help="parquet, kafka or another connector")
    consume.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="connector option")
    consume.add_argument("--column", action="append", default=[], metavar="NAME=SQL",
                         help="SQL expression for a record column (see read_message_stream)")
    consume.add_argument("--from-newest", action="store_true",
                         help="at the first start, leave out the records that are there already")
    consume.add_argument("--until-caught-up", action="store_true", help="stop after the records available now")
    purge = commands.add_parser("purge", help="delete expired items from the message table of a stopped storage consumer")
    purge.add_argument("target", help="output folder of the consumer")
    purge.add_argument("--as-of", type=int, default=int(time.time()), help="epoch seconds, now by default")
    return parser


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take expired items out of the table, and print the folders that can be removed."""
    expiry.purge_expired(BatchTables(spark, args.target), args.as_of)
    for folder in unused_folders(spark, args.target):
        print(folder)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    pairs = [dict(pair.split("=", 1) for pair in given) for given in (args.option, args.column)]
    if args.consumer in TOPIC_CONSUMERS:
        records = read_topic_records(spark, args.source, args.format, options=pairs[0])
    else:
        records = read_message_stream(spark, args.source, args.format, options=pairs[0], columns=pairs[1])
    more = {"notifier": LogNotifier(f"{args.target}/notifications")} if args.consumer == "alerts" else {}
    (CONSUMERS | TOPIC_CONSUMERS)[args.consumer](
        records, args.target, f"{args.target}/checkpoint", until_caught_up=args.until_caught_up,
        from_newest=args.from_newest, **more).awaitTermination()


def _finish(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def main(arguments: list[str] | None = None) -> None:
    jobs = _jobs()
    args = _parser(jobs).parse_args(arguments)
    spark = SparkSession.builder.appName(f"parkwatch-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.job == "consume":
        _consume(spark, args)
    elif args.job == "purge":
        _purge(spark, args)
    elif args.job in FILE_JOBS:
        _finish(FILE_JOBS[args.job](spark, args.source, args.target), args)
    else:
        _finish(jobs[args.job](spark, args.tables_dir), args)


if __name__ == "__main__":
    main()
