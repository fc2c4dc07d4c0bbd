"""Run moodtape's jobs and queries. Tables are Parquet paths, and timestamps are ISO 8601 in UTC."""

import argparse
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from moodtape import workspace
from moodtape.cli import jobs, models, results, streams
from moodtape.cli.arguments import Command
from moodtape.jobs.upvote_report import UpvoteReportError
from moodtape.schemas import SchemaError
from moodtape.session import build_session

COMMANDS = [
    member
    for module in (jobs, streams, models, results)
    for member in vars(module).values()
    if isinstance(member, Command)
]

# These errors have self-explanatory messages, so they are reported without a traceback.
_INPUT_ERRORS = (FileNotFoundError, SchemaError, UpvoteReportError)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodtape", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(command=command)
        for add_argument in command.arguments:
            add_argument(subparser)
    return parser


@contextmanager
def _session(name: str) -> Iterator[SparkSession]:
    """Yield the active session or a command-scoped one. Remove intermediate tables on exit."""
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(f"moodtape {name}")
    try:
        yield spark
    finally:
        workspace.cleanup_temp_folders()
        if active_session is None:
            spark.stop()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodtape").setLevel(logging.INFO)
    session = _session(args.command.name) if args.command.needs_spark else nullcontext()
    try:
        with session as spark:
            args.command.run(spark, args)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"moodtape {args.command.name}: {error}") from error
