"""Run a corpus operator with its default settings on a data directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rayfold.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m rayfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if not name.startswith("_") and list(inspect.signature(query).parameters) == [
            "spark",
            "data_dir",
        ]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir")
            subparser.add_argument("output")
    args = parser.parse_args(argv)
    args.query(
        SparkSession.builder.appName("rayfold").getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
