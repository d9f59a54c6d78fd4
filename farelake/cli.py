"""Command-line interface. Run with ``python -m farelake``, or pass ``farelake/__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.jobs.lake import CORE_LAYERS, LAYER_DEPENDENCIES, Lake
from farelake.operators.holidays import LEAD_DAYS
from farelake.plans.catalog import all_queries
from farelake.session import build_session
from farelake.streaming.aggregate_jobs import (
    CleaningAuditJob,
    CustomerStateJob,
    DailySalesJob,
)
from farelake.streaming.append_jobs import BronzeAppendJob

STREAMS = {
    "bronze": BronzeAppendJob,
    "cleaning_audit": CleaningAuditJob,
    "daily_sales": DailySalesJob,
    "customer_state": CustomerStateJob,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="Analytics for bus-ticket purchase logs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    build = subparsers.add_parser(
        "build", help="build the layers of a lake, keeping those that are finished"
    )
    build.add_argument("lake", help="output folder")
    build.add_argument(
        "--export", help="CSV file or folder; needed for the bronze layer"
    )
    build.add_argument(
        "--calendar",
        help="Parquet table of holidays; by default Brazil's statutory ones",
    )
    build.add_argument(
        "--layers", nargs="+", choices=list(LAYER_DEPENDENCIES), default=CORE_LAYERS
    )
    build.add_argument(
        "--test-size", type=int, help="rows in the test split; by default a fifth"
    )
    build.add_argument(
        "--val-size", type=int, help="rows in the val split; by default a tenth"
    )
    build.add_argument(
        "--lead-days",
        type=int,
        default=LEAD_DAYS,
        help="days before a holiday that count towards it",
    )
    build.add_argument(
        "--force", action="store_true", help="build finished layers again too"
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of input tables"
    )
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="folder with purchases.parquet and the other input tables"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default a preview is shown",
    )

    stream = subparsers.add_parser(
        "stream", help="start or resume a stream over arriving purchases"
    )
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "landing", help="folder in which the feed's Parquet files arrive"
    )
    stream.add_argument(
        "root", help="folder for the stream's progress, state and table"
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; by default catch up once',
    )

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(
        spark,
        options.lake,
        options.export,
        options.calendar,
        options.test_size,
        options.val_size,
        options.lead_days,
    )
    built_layers = lake.run(options.layers, options.force)
    for name in options.layers:
        print(
            f"{name:<12}{'built' if name in built_layers else 'kept':<7}{lake.current(name).path('')}"
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAMS[options.name](spark, options.root).start(
        options.landing, options.every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    handler = {"build": _build, "query": _run_query, "stream": _run_stream}[
        options.command
    ]
    handler(build_session(options.master), options)
