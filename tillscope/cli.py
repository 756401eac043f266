"""Command-line interface with one subcommand per job that modifies a store, and ``query`` for everything else."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.catalog import find_queries
from tillscope.jobs.association import run_association
from tillscope.jobs.bootstrap import bootstrap
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.evaluation import run_evaluation
from tillscope.jobs.intake import intake_folder
from tillscope.jobs.load import load_csv_folder
from tillscope.jobs.merge import merge_rows
from tillscope.jobs.outliers import CONTAMINATION, run_outlier_detection
from tillscope.jobs.refresh import refresh
from tillscope.jobs.release import release_rows
from tillscope.jobs.segmentation import run_segmentation
from tillscope.operators.rules import METRICS
from tillscope.plans.baskets import MIN_CONFIDENCE, MIN_SUPPORT
from tillscope.session import session_builder
from tillscope.sources.csv_export import read_export
from tillscope.sources.store import Store, open_store


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = _run(session_builder(f"tillscope {args.command}").getOrCreate(), args)
    if result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))


def _run(spark: SparkSession, args: argparse.Namespace) -> dict | None:
    if args.command == "bootstrap":
        load_fn = partial(
            load_csv_folder, args.folder, free_form_dates=args.free_form_dates
        )
        return {"changed": bootstrap(spark, args.store, load_fn)}
    store = (
        Store(spark, args.store)
        if args.command in ("load", "intake")
        else open_store(spark, args.store)
    )
    match args.command:
        case "load":
            load_csv_folder(args.folder, store, args.free_form_dates, args.quarantine)
            return store.document(REPORT_FILE)
        case "intake":
            return {
                "files": [
                    row.asDict()
                    for row in intake_folder(args.folder, store).toLocalIterator()
                ]
            }
        case "merge":
            raw_df, unreadable = read_export(spark, args.folder)
            return {
                "changed": merge_rows(raw_df, store, args.free_form_dates, unreadable)
            }
        case "refresh":
            raw_df, unreadable = read_export(spark, args.folder)
            return {
                "changed": refresh(
                    raw_df, store, args.dashboard, args.free_form_dates, unreadable
                )
            }
        case "release":
            return {"released": release_rows(store, args.free_form_dates)}
        case "rules":
            return {
                "run_id": run_association(
                    store, args.min_support, args.metric, args.threshold, args.request
                )
            }
        case "segments":
            return {
                "run_id": run_segmentation(
                    store, args.k, args.scan, args.seed, args.request
                )
            }
        case "outliers":
            return {
                "run_id": run_outlier_detection(
                    store, args.contamination, args.seed, args.request
                )
            }
        case "evaluate":
            return run_evaluation(store)
    query = find_queries()[args.name]
    result_df = query(
        spark,
        store,
        **dict(_parse_argument(query, argument) for argument in args.settings),
    )
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(args.rows, truncate=False)
    return None


def _parse_argument(
    query: Callable[..., DataFrame], argument: str
) -> tuple[str, object]:
    """Parse a ``name=value`` query argument.

    String parameters, such as IDs, stay strings even if they look numeric. Other values and ``null`` are parsed as JSON.
    """
    name, _, raw_value = argument.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
        )
    is_string = "str" in parameters[name].annotation.split(" | ")
    return name, (
        raw_value if is_string and raw_value != "null" else json.loads(raw_value)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Clean, mine and query retail sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("store", help="the store's folder")
        return subparser

    load_parser = add_command(
        "load", "replace the sales tables with a cleaned CSV export"
    )
    merge_parser = add_command("merge", "merge a CSV export into the sales tables")
    bootstrap_parser = add_command(
        "bootstrap", "load, mine and evaluate, unless the store is ready"
    )
    refresh_parser = add_command(
        "refresh", "merge a CSV export, mine again, evaluate and publish the dashboard"
    )
    intake_parser = add_command(
        "intake",
        "take in CSV files by their header names, with control totals per file",
    )
    release_parser = add_command(
        "release",
        "move rows with plainly typed dates from the quarantine into the sales tables",
    )
    for subparser in (
        load_parser,
        merge_parser,
        bootstrap_parser,
        refresh_parser,
        intake_parser,
    ):
        subparser.add_argument("folder", help="the folder of CSV files")
    for subparser in (
        load_parser,
        merge_parser,
        bootstrap_parser,
        refresh_parser,
        release_parser,
    ):
        subparser.add_argument(
            "--free-form-dates",
            action="store_true",
            help="read all hand-typed dates that can be read",
        )
    load_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="keep the rejected rows, so that they can be released",
    )
    refresh_parser.add_argument(
        "--dashboard", help="the snapshot's folder; by default 'dashboard' in the store"
    )

    rules_parser = add_command(
        "rules", "record a run of frequent sets and association rules"
    )
    rules_parser.add_argument("--min-support", type=float, default=MIN_SUPPORT)
    rules_parser.add_argument("--metric", choices=METRICS, default="confidence")
    rules_parser.add_argument("--threshold", type=float, default=MIN_CONFIDENCE)
    segments_parser = add_command("segments", "record a run of customer segments")
    segments_parser.add_argument(
        "--k",
        type=int,
        help="the number of segments; by default the best of two to eight",
    )
    segments_parser.add_argument(
        "--scan",
        action="store_true",
        help="report two to eight segments even if --k is given",
    )
    outliers_parser = add_command("outliers", "record a run of outlier scores")
    outliers_parser.add_argument("--contamination", type=float, default=CONTAMINATION)
    for subparser in (segments_parser, outliers_parser):
        subparser.add_argument("--seed", type=int, default=42)
    for subparser in (rules_parser, segments_parser, outliers_parser):
        subparser.add_argument(
            "--request", help="a key under which the run is recorded at most once"
        )
    add_command("evaluate", "summarise the latest run of each miner")

    query_parser = add_command("query", "run a query, export or stream by name")
    query_parser.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query_parser.add_argument("settings", nargs="*", metavar="parameter=value")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    query_parser.add_argument(
        "--save",
        help="write the whole result to this new folder instead of printing it",
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    subparsers.add_parser("list", help="name and describe the queries")
    return parser
