"""Command-line interface for the corpus operators: ``python -m scoreline.llm QUERY CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from scoreline.llm.queries import QUERIES
from scoreline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a corpus folder and write the result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="scoreline.llm", description="Every path may be an object-store address."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        command.add_argument(
            "corpus", help="folder with one <table>.parquet per input table"
        )
        command.add_argument("output", help="a new Parquet folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"scoreline-{args.query.__name__}"), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
