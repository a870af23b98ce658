"""Run one of the named corpus queries from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from headway.llm import queries
from headway.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv`` and show the result or write it to a new Parquet directory."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name
        for name, query in functions
        if query.__module__ == queries.__name__ and not name.startswith("_")
    ]
    parser = argparse.ArgumentParser(prog="headway.llm", description=queries.__doc__)
    parser.add_argument("name", choices=query_names)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds documents.parquet and the others",
    )
    parser.add_argument("--output-path")
    args = parser.parse_args(argv)
    result_df = getattr(queries, args.name)(build_session(), args.tables)
    if args.output_path:
        result_df.write.parquet(args.output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
