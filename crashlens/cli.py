"""Command-line interface: ``python -m crashlens <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens import storage
from crashlens.jobs import ingest, training
from crashlens.jobs.loading import load_csv
from crashlens.jobs.reporting import build_report
from crashlens.plans import QUERY_AREAS
from crashlens.plans.experiments import run_full_study
from crashlens.session import build_session
from crashlens.sources.download import ACCIDENTS, CODEBOOK, Download
from crashlens.sources.portal import Portal, download_resources
from crashlens.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_optional_table,
    table,
    table_path,
    write_table,
)


def download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the named resources, or those in resource_list, into api_pages. Fails if incomplete."""
    requested = [(name, ACCIDENTS, year) for year, name in args.resource]
    latest_year = max((year for year, _ in args.resource), default=0)
    requested += [(name, CODEBOOK, latest_year) for name in args.codebook]
    if len({name for name, _, _ in requested}) < len(requested) or not (
        requested or args.input
    ):
        raise SystemExit(
            "Name each resource once, or give a folder with a resource_list"
        )
    if requested:
        resources_df = create_local_table(spark, requested, SCHEMAS["resource_list"])
        resources_df = write_table(
            resources_df, table_path(args.output, "resource_list")
        )
    else:
        resources_df = table(spark, args.input, "resource_list")
    config = Portal(args.url, page_size=args.page_size, connections=args.connections)
    downloaded = download_resources(
        resources_df, config, table_path(args.output, "api_pages")
    )
    incomplete_df = downloaded.completeness().where("NOT is_complete")
    if n_incomplete := incomplete_df.count():
        incomplete_df.show(truncate=False)
        raise SystemExit(
            f"Incomplete resources: {n_incomplete}. Run again to fetch the rest."
        )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate a CSV file or folder, quarantine bad records and write the rest to accidents."""
    return load_csv(spark, args.input, args.output).select(
        "file", "n_kept", "n_rejected"
    )


def ingest_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert api_pages into the codebook, yearly and combined CSV files."""
    ingest.ingest(Download.in_folder(spark, args.input), args.output)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare the seven models, and save the best one."""
    return training.train_and_compare(
        _load_accidents(spark, args),
        args.output,
        specs=read_optional_table(spark, args.input, "model_specs"),
        source=args.input,
        resume=args.resume,
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the source tables for the five report figures."""
    if args.training:
        comparison_df = training.to_run_history(
            training.read_comparison(spark, args.training)
        )
    else:
        comparison_df = read_optional_table(spark, args.input, "model_comparisons")
    specs_df = read_optional_table(spark, args.input, "model_specs")
    build_report(_load_accidents(spark, args), comparison_df, specs_df, args.output)


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run ingest, training and report, resuming from the first unfinished stage."""
    return run_full_study(spark, args.input, args.output)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score new_accidents with a saved model."""
    scored = training.score_with_saved_model(
        args.model, table(spark, args.input, "new_accidents")
    )
    write_table(scored, table_path(args.output, "scores"))


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query from crashlens.plans, and write its result to <name>.parquet."""
    query_fn = discover_queries()[args.name]
    writes_files = "output_dir" in inspect.signature(query_fn).parameters
    options = {"output_dir": f"{args.output}/{args.name}"} if writes_files else {}
    return write_table(
        query_fn(spark, args.input, **options), table_path(args.output, args.name)
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        importlib.import_module(f"crashlens.plans.{area}") for area in QUERY_AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_accidents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load ``accidents``, falling back to a combined CSV (the input itself or ingest's output)."""
    is_csv = args.input.endswith(".csv")
    csv_path = args.input if is_csv else f"{args.input}/{ingest.COMBINED_FOLDER}"
    has_table = storage.exists(spark, table_path(args.input, "accidents"))
    if has_table or not storage.exists(spark, csv_path):
        return table(spark, args.input, "accidents")
    return ingest.load_combined(
        spark, csv_path, storage.generate_temp_path(spark, "accidents")
    )


def _yearly_resource(text: str) -> tuple[int, str]:
    year, _, resource_id = text.partition("=")
    if not (year.isdecimal() and resource_id):
        raise argparse.ArgumentTypeError(f"{text!r} is not YEAR=ID")
    return int(year), resource_id


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "crashlens", description="Road-accident severity analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job, **input_options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="folder of input tables", **input_options)
        subparser.add_argument("output", help="folder to write to")
        subparser.set_defaults(job=job)
        return subparser

    download_cmd = add_job("download", download, nargs="?")
    repeated = {"action": "append", "default": []}
    download_cmd.add_argument(
        "--resource", type=_yearly_resource, metavar="YEAR=ID", **repeated
    )
    download_cmd.add_argument("--codebook", metavar="ID", **repeated)
    download_cmd.add_argument(
        "--url", required=True, help="with {resource_id}, {limit} and {offset}"
    )
    download_cmd.add_argument("--page-size", type=int, default=Portal.page_size)
    download_cmd.add_argument("--connections", type=int, default=Portal.connections)
    add_job("ingest", ingest_pages)
    add_job("load", load)
    train_cmd = add_job("train", train)
    train_cmd.add_argument(
        "--resume", action="store_true", help="keep the split and finished models"
    )
    add_job("report", report).add_argument(
        "--training", help="output folder of a train job to chart"
    )
    add_job("study", study)
    add_job("score", score).add_argument(
        "--model", required=True, help="such as <training>/best_model"
    )
    add_job("query", query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashlens").setLevel(logging.INFO)
    summary_df = args.job(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if summary_df is not None:
        summary_df.show(truncate=False)
