"""Run one corpus query over a directory of Parquet tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playmetrics.llm.queries import all_queries
from playmetrics.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    query_help = "\n".join(
        f"  {name:27}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="playmetrics.llm",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](start_session(args.local), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
