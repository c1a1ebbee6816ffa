"""CLI entry point: ``python -m hectagrid.llm REPORT DATA OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from hectagrid.llm import queries
from hectagrid.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="hectagrid.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in queries.REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).splitlines()[0]
        )
        subparser.add_argument(
            "data", help="folder of documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
