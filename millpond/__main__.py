"""CLI entry point: ``python -m millpond OPERATION [TOPIC] --inputs FOLDER --lake PATH --checkpoints PATH``."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence

from millpond import operations, session
from millpond.model import MESSAGES_PER_BATCH, TOPICS
from millpond.sources.inputs import Inputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operation and write its full report to Parquet or stdout."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millpond").setLevel(logging.INFO)
    spark = session.start(f"millpond {options['operation']}")
    report_path = options.pop("report")
    try:
        report = operations.run(Inputs(spark, options.pop("inputs")), **options)
    except operations.InvalidRequest as error:
        parser.error(str(error))
    if report is not None and report_path:
        report.write.parquet(report_path)
    elif report is not None:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(report.columns)
        writer.writerows(report.toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:<13}{job.__doc__}" for name, job in operations.OPERATIONS.items()
    )
    parser = argparse.ArgumentParser(
        prog="millpond",
        description="Keep a lake of current tables from feeds of change notices.",
        epilog="\n".join(["operations:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("operation", choices=operations.OPERATIONS)
    parser.add_argument("topic", nargs="?", choices=TOPICS)
    parser.add_argument(
        "--inputs",
        required=True,
        metavar="FOLDER",
        help="the folder of the input tables",
    )
    parser.add_argument(
        "--lake", dest="lake_base", metavar="PATH", help="the base path of the lake"
    )
    parser.add_argument(
        "--checkpoints",
        dest="checkpoint_base",
        metavar="PATH",
        help="the base path of checkpoints",
    )
    parser.add_argument(
        "--database",
        default="default",
        metavar="NAME",
        help="where the catalog names the tables",
    )
    parser.add_argument(
        "--report",
        metavar="PATH",
        help="write the report to this new Parquet folder, not the screen",
    )

    ingestion = parser.add_argument_group("ingestion")
    source = ingestion.add_mutually_exclusive_group()
    source.add_argument(
        "--kafka",
        dest="kafka_servers",
        metavar="HOST:PORT",
        help="follow the topic on these brokers",
    )
    source.add_argument(
        "--feed-folder",
        metavar="FOLDER",
        help="follow Parquet files of messages, one per batch",
    )
    source.add_argument(
        "--follow", action="store_true", help="follow the archived feed as it grows"
    )
    ingestion.add_argument(
        "--messages-per-batch", type=int, default=MESSAGES_PER_BATCH, metavar="N"
    )
    ingestion.add_argument(
        "--partition-by",
        nargs="*",
        metavar="COLUMN",
        help="for new tables of cases or forms",
    )
    ingestion.add_argument(
        "--replace-rows",
        action="store_true",
        help="clear the fields that a record has lost",
    )
    ingestion.add_argument(
        "--retryable",
        action="store_true",
        help="keep a waiting list for the operation retry",
    )
    ingestion.add_argument(
        "--ordering", choices=operations.ORDERINGS, default="deletes-last"
    )
    ingestion.add_argument(
        "--strict", action="store_true", help="stop at a malformed notice"
    )
    ingestion.add_argument(
        "--instances",
        type=int,
        default=1,
        metavar="N",
        help="how many instances share the types",
    )
    ingestion.add_argument(
        "--instance",
        type=int,
        default=0,
        metavar="N",
        help="which of them this is, from 0",
    )
    ingestion.add_argument(
        "--maintain-every",
        type=float,
        metavar="SECONDS",
        help="also run maintenance this often",
    )

    maintenance = parser.add_argument_group("maintenance")
    maintenance.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="per partition; by default its size decides",
    )
    retention_help = f"for old versions; by default 0, or {operations.LIVE_RETENTION_HOURS} during ingestion"
    maintenance.add_argument(
        "--retention-hours", type=float, metavar="HOURS", help=retention_help
    )
    return parser


if __name__ == "__main__":
    main()
