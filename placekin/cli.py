"""Command-line interface: run a job from its configuration file, or write the result of a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placekin.config import JobConfig
from placekin.jobs.adjacency import build_adjacency
from placekin.jobs.metrics import store_metrics
from placekin.jobs.partial import resume_source_files
from placekin.jobs.scoring import score_source_files
from placekin.jobs.sync import sync_bucket
from placekin.plans import (
    analytics,
    audits,
    feeds,
    networks,
    peer_lists,
    preparation,
    scores,
)
from placekin.session import build_session
from placekin.sinks.revisions import RevisedTables
from placekin.streaming.refresh import refresh_adjacency, refresh_scores

JOBS = {
    "score": score_source_files,
    "resume": resume_source_files,
    "refresh": refresh_scores,
    "sync": sync_bucket,
    "metrics": store_metrics,
    "adjacency": build_adjacency,
    "refresh-adjacency": refresh_adjacency,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`placekin.plans`, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            preparation,
            scores,
            peer_lists,
            networks,
            analytics,
            audits,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placekin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        subparsers.add_parser(name, help=_get_docstring_summary(job)).add_argument(
            "config", help="the job's INI file"
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a data folder and write its result as Parquet."
    )
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    query_parser.add_argument("data_dir", help="the folder with the Parquet tables")
    query_parser.add_argument("output", help="the folder to create")
    subparsers.add_parser("queries", help="List the queries.")
    compact_parser = subparsers.add_parser(
        "compact", help="Gather the current rows of a job's results in one revision."
    )
    compact_parser.add_argument(
        "results",
        help="the results folder of 'resume', 'refresh', 'sync' or 'refresh-adjacency'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in get_named_queries().items():
            print(f"{name:32}{_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placekin").setLevel(logging.INFO)
    spark = build_session(f"placekin {args.command}")
    if args.command == "query":
        get_named_queries()[args.name](spark, args.data_dir).write.parquet(args.output)
    elif args.command == "compact":
        RevisedTables(spark, args.results).compact()
    else:
        JOBS[args.command](spark, JobConfig.read(spark, args.config))
