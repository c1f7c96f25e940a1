"""Command-line interface: `python -m zonecast <command> --data <folder> --output <folder>`."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from zonecast.extraction.portals import PORTALS, Portals, apply_portal_overrides
from zonecast.jobs import (
    crawl,
    dashboard,
    ingestion,
    merges,
    reporting,
    scoring,
    streams,
    training,
    workspaces,
)
from zonecast.jobs.locations import Locations
from zonecast.operators.tuning import GRID_STEP, MIN_HISTORY_ROWS
from zonecast.queries.catalog import QUERIES
from zonecast.session import build_session
from zonecast.sources.datasets import MissingColumnsError
from zonecast.sources.tables import replace_table

_JOBS: dict[str, Callable[..., DataFrame]] = {
    "fetch": crawl.run_fetch,
    "decode-pdfs": crawl.run_pdf_decoding,
    "ingest": ingestion.run_ingestion,
    "tune": scoring.run_tuning,
    "score": scoring.run_scoring,
    "refresh": scoring.run_monthly_refresh,
    "dashboard": dashboard.run_dashboard,
    "backfill": scoring.run_backfill,
    "score-workspaces": workspaces.run_workspace_scoring,
    "tune-workspaces": workspaces.run_workspace_tuning,
    "refresh-workspaces": workspaces.run_workspace_refresh,
    "quarantine": reporting.run_quarantine,
    "forecast": training.run_roi_forecast,
    "fair-prices": training.run_fair_prices,
    "segment": training.run_segmentation,
    "merge": merges.run_merge,
    "stream": streams.run_stream,
}
# Input errors are reported with a message instead of a stack trace.
_INPUT_ERRORS = (
    FileNotFoundError,
    NotADirectoryError,
    MissingColumnsError,
    ingestion.EmptyDatasetError,
    ingestion.UnfinishedWriteError,
)
_LOCATION_NAMES = [field.name for field in dataclasses.fields(Locations)]


def _parse_location(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if name not in _LOCATION_NAMES or not path:
        choices = ", ".join(_LOCATION_NAMES)
        raise argparse.ArgumentTypeError(f"give NAME=PATH, with one of: {choices}")
    return name, path


def _portals(path: str) -> Portals:
    try:
        return apply_portal_overrides(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonecast", description="Rank city zones by growth."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_subcommand(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of landed tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for all outputs"
        )
        return subparser

    job_parsers = {
        name: add_subcommand(name, _get_docstring_summary(job))
        for name, job in _JOBS.items()
    }
    for name, subparser in job_parsers.items():
        subparser.add_argument(
            "--at",
            type=_parse_location,
            action="append",
            metavar="NAME=PATH",
            help="use another path for one input or output",
        )
        if "portals" in inspect.signature(_JOBS[name]).parameters:
            subparser.add_argument(
                "--portals",
                type=_portals,
                default=PORTALS,
                help="a JSON file of portal profiles",
            )
    job_parsers["score"].add_argument(
        "--ingest", action="store_true", help="ingest first"
    )
    job_parsers["score"].add_argument(
        "--tune", action="store_true", help="learn new weights first"
    )
    job_parsers["score"].add_argument(
        "--min-span",
        type=float,
        default=0.0,
        help="relative range of a signal that is just noise",
    )
    job_parsers["tune"].add_argument(
        "--step", type=float, default=GRID_STEP, help="of the weight grid"
    )
    job_parsers["tune"].add_argument(
        "--min-rows", type=int, default=MIN_HISTORY_ROWS, help="per city"
    )
    job_parsers["backfill"].add_argument(
        "--month", type=date.fromisoformat, help="any day, as yyyy-mm-dd"
    )
    job_parsers["merge"].add_argument("name", choices=merges.MERGES)
    job_parsers["stream"].add_argument("name", choices=streams.STREAMS)
    job_parsers["stream"].add_argument(
        "--every", help="keep running at this interval, e.g. '5 minutes'"
    )
    query_parser = add_subcommand("query", "Run a named query and store its rows.")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    subparsers.add_parser("list", help="Name the queries and say what each returns.")
    return parser


def _run_command(
    spark: SparkSession, command: str, data: str, output: str, **options
) -> DataFrame:
    if command == "query":
        name = options["name"]
        return replace_table(QUERIES[name](spark, data), f"{output}/queries/{name}")
    locations = dataclasses.replace(
        Locations.under(data, output), **dict(options.pop("at") or ())
    )
    result = _JOBS[command](spark, locations, **options)
    return scoring.score_summary(result) if command in ("score", "refresh") else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, which writes its full result, and print a preview."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:30}{_get_docstring_summary(q)}\n" for name, q in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)
    try:
        result = _run_command(build_session(), **vars(args))
        sys.stdout.write("Preview of the stored result:\n")
        result.show(truncate=40)
    except _INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"{parser.prog}: No data at {error.getMessageParameters()['path']}\n"
        )
