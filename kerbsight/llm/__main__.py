"""Run a text operator over a folder of tables, or convert a folder of ARC files."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbsight.execution import tidy_step
from kerbsight.llm.queries import QUERIES
from kerbsight.llm.web_archives import convert_arc_to_warc
from kerbsight.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m kerbsight.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in QUERIES.items():
        query_parser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        query_parser.add_argument(
            "--save", help="new folder to write the result to as Parquet"
        )
    convert_parser = subparsers.add_parser(
        "convert", help="Convert ARC files to WARC files, and report on each."
    )
    convert_parser.add_argument(
        "--arc", required=True, help="folder of .arc and .arc.gz files"
    )
    convert_parser.add_argument(
        "--warc", required=True, help="folder for the .warc.gz files"
    )
    convert_parser.add_argument(
        "--save", help="new folder to write the report to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"kerbsight {args.command}"
    )
    with tidy_step(spark):
        if args.command == "convert":
            result = convert_arc_to_warc(spark, args.arc, args.warc)
        else:
            result = QUERIES[args.command](spark, args.data)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
