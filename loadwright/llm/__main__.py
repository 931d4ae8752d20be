"""Run one corpus operator on a dataset folder: ``python -m loadwright.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from loadwright.llm import queries
from loadwright.session import get_session
from loadwright.sinks.tables import open_table
from loadwright.workspace import intermediates_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loadwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "data_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument(
                "output",
                help="the table to replace: a catalog name, or a path with a slash",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = get_session()
    with intermediates_scope(spark):
        open_table(spark, args.output).replace(args.query(spark, args.data_dir))


if __name__ == "__main__":
    main()
