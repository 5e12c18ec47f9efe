"""`python -m eventweir.llm QUERY TABLES OUTPUT` runs one corpus query and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from eventweir.llm import queries
from eventweir.session import build_session
from eventweir.sources.files import to_json, write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m eventweir.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "tables", help="a folder with one <table>.parquet per table"
            )
            subparser.add_argument(
                "output",
                help="a new folder: `result`, and `files` if the query writes any",
            )
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    writes_files = "output_dir" in inspect.signature(arguments.query).parameters
    options = {"output_dir": f"{arguments.output}/files"} if writes_files else {}
    result = arguments.query(build_session(), arguments.tables, **options)
    print(to_json({"rows": write_parquet(result, f"{arguments.output}/result").count}))


if __name__ == "__main__":
    main()
