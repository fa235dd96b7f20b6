"""CLI for the text queries: ``python -m shelfmart.llm <query> --input <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmart.llm import queries
from shelfmart.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and print its first rows or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shelfmart.llm", description="Prepare text for training."
    )
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument(
        "--input", required=True, help="a folder with one <table>.parquet per table"
    )
    parser.add_argument("--output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = QUERIES[args.query](spark, args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
