"""Run one corpus query: ``python -m tallychain.llm NAME TABLES [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallychain.llm import queries
from tallychain.session import create_session
from tallychain.storage.scratch import scratch_scope

QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.license_notices,
    queries.source_mix,
    queries.token_counts,
    queries.token_round_trip,
    queries.formatted_chats,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and show its first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tallychain.llm")
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument("--output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = spark or create_session(f"tallychain {args.query.__name__}")
    with scratch_scope(spark):
        result = args.query(spark, args.tables)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
