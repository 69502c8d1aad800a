"""Command-line entry point: ``python -m crashlens.llm <query> IN OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crashlens.llm import queries
from crashlens.session import build_session
from crashlens.sources.tables import table_path, write_table

QUERIES = (
    queries.url_verdicts,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.source_mix,
    queries.formatted_chats,
    queries.token_round_trip,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "crashlens.llm", description="Preparing training text."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("input", help="folder of input tables")
        subparser.add_argument(
            "output", help="folder in which <query>.parquet is written"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    write_table(
        args.query(spark, args.input), table_path(args.output, args.query.__name__)
    )


if __name__ == "__main__":
    main()
