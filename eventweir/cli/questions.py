"""Commands for querying a warehouse or a directory of exported tables."""

from __future__ import annotations

import argparse
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventweir.cli.common import DONE, AddCommand, Arguments, report_result, utc_time
from eventweir.queries.catalog import all_queries, create_views
from eventweir.sources.files import write_parquet
from eventweir.sources.warehouse import open_tables


def add_commands(add_command: AddCommand) -> None:
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those listed below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {fn.__doc__.splitlines()[0]}"
        for name, fn in all_queries().items()
    )
    query_parser.add_argument(
        "keywords",
        nargs="*",
        type=_parse_query_parameter,
        metavar="KEY=VALUE",
        help="such as now=2025-03-15",
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")

    for parser in (query_parser, sql_parser):
        parser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else its head is shown",
        )


def _query(spark: SparkSession, arguments: Arguments) -> int:
    """Run a named query."""
    return _output_result(
        all_queries()[arguments.name](
            spark, arguments.folder, **dict(arguments.keywords)
        ),
        arguments,
    )


def _sql(spark: SparkSession, arguments: Arguments) -> int:
    """Run a Spark SQL statement against the tables."""
    create_views(open_tables(spark, arguments.folder).existing())
    return _output_result(spark.sql(arguments.statement), arguments)


def _parse_query_parameter(text: str) -> tuple[str, int | datetime | str]:
    name, _, value = text.partition("=")
    for parse in (int, utc_time):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _output_result(df: DataFrame, arguments: Arguments) -> int:
    if arguments.output:
        return report_result(
            {
                "rows": write_parquet(df, arguments.output).count,
                "output": arguments.output,
            }
        )
    df.show(truncate=False)
    return DONE
